"""Duplicate texts, passages and near duplicates against brute force, on rows made up for the tests."""

import random
import re
from collections import defaultdict

import pytest

from social_stream.llm import exact_dedup, jaccard_join, suffix_dedup

SCHEMA = "doc_id long, text string, keep_id string"
ODD = [(1, None, "x"), (2, "", "x"), (3, "Same Text", "x"), (4, "same text", "x"), (4, "same text", "x"),
       (None, "same text", "x"), (5, "É É", "x"), (6, "é é", "x"), (7, "ab" * 60_000, "x"),
       (8, "ab" * 60_000, "x"), (9, "ab" * 59_999 + "cd", "x")]


def test_exact_copies(spark):
    docs = spark.createDataFrame(ODD, SCHEMA)
    got = exact_dedup.mark_copies(docs).collect()
    assert len(got) == len(ODD)
    groups = defaultdict(list)
    for r in got:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        groups[folded].append(r)
    for rows in groups.values():
        largest = max((r.doc_id for r in rows if r.doc_id is not None), default=None)
        assert {(r.keep_id, r.group_size) for r in rows} == {(largest, len(rows))}
        assert [r.doc_id for r in rows if r.kept] == [largest]
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_suffix_order():
    draw = random.Random(7)
    for _ in range(200):
        texts = [bytes(draw.choice(b"aab") for _ in range(draw.randrange(12))) for _ in range(4)]
        order = list(zip(*suffix_dedup.suffix_order(texts)))
        assert sorted(order) == [(k, i) for k, t in enumerate(texts) for i in range(len(t))]
        assert [texts[k][i:] for k, i in order] == sorted(t[i:] for t in texts for i in range(len(t)))


def without_repeats(docs, length):
    """Kept bytes by id, window by window."""
    first, kept = {}, {}
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first.setdefault(data[i:i + length], doc_id) < doc_id:
                gone[i:i + length] = b"\1" * length
        kept[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return kept


@pytest.mark.parametrize("common", [256, 2])
def test_repeated_passages(spark, monkeypatch, common):
    monkeypatch.setattr(suffix_dedup, "COMMON", common)
    draw = random.Random(5)
    passages = ["".join(draw.choice("abcdé ") for _ in range(draw.randrange(45, 120)))
                for _ in range(6)]
    docs = [(i, "".join(draw.choice(passages)[draw.randrange(9):] + str(draw.random())
                        for _ in range(draw.randrange(5)))) for i in range(40)]
    docs += [(40, None), (41, ""), (42, passages[0] * 3), (43, "a" * 300), (44, "a" * 90)]
    got = suffix_dedup.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: bytes(r.kept) for r in got.collect()} == without_repeats(docs, 50)
    assert suffix_dedup.remove_repeats(
        spark.createDataFrame([], "doc_id long, text string")).count() == 0


def grams(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(spark):
    draw = random.Random(11)
    words = [f"w{i}" for i in range(500)]
    docs = []
    for _ in range(15):
        text = [draw.choice(words) for _ in range(draw.randrange(3, 160))]
        for _ in range(draw.randrange(1, 12)):
            docs.append((len(docs), " ".join(text)))
            text = [draw.choice(words) if draw.random() < 0.01 else w for w in text]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (1003, docs[0][1].upper()), docs[3]]
    got = jaccard_join.near_duplicate_classes(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert len(got) == len(docs)
    sets = {i: grams(t) for i, t in docs}
    linked = {(a, b) for a in sets for b in sets if sets[a] and sets[b]
              and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    least = {i: i for i in sets}
    for _ in sets:
        for a, b in linked:
            least[a] = min(least[a], least[b])
    assert {r.doc_id: r.class_id for r in got} == least
    texts = {i: " ".join(re.findall(r"\w+", (t or "").lower())) for i, t in docs}
    for r in got:
        assert r.n_links == len({texts[b] for a, b in linked if a == r.doc_id} - {texts[r.doc_id]})


@pytest.mark.parametrize("rows", [jaccard_join.BUCKET_ROWS, 4])
def test_near_duplicates_that_share_a_passage_with_many_texts(spark, monkeypatch, rows):
    monkeypatch.setattr(jaccard_join, "BUCKET_ROWS", rows)
    draw = random.Random(11)
    docs, pairs = [], []

    def add(passage, more):
        docs.append((len(docs), " ".join(passage + [f"w{draw.randrange(10**9)}" for _ in range(more)])))
        return docs[-1][0]

    for _ in range(15):
        passage = [f"w{draw.randrange(10**9)}" for _ in range(100)]
        for _ in range(150):
            add(passage, 250)
        pairs.append((add(passage, 40), add(passage, 40)))
    got = {r.doc_id: r for r in jaccard_join.near_duplicate_classes(
        spark.createDataFrame(docs, "doc_id long, text string"), similarity=0.5).collect()}
    assert [(a, b) for a, b in pairs if got[b].class_id != a or got[b].n_links != 1] == []


def test_links_of_long_near_duplicates_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_GRAMS", 60)
    docs = []
    for k in range(0, 40, 2):
        text = " ".join(f"w{k}x{i}" for i in range(100))
        docs += [(k, text), (k + 1, text + " more")]
    got = jaccard_join.near_duplicate_classes(
        spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in got} == {(i, i - i % 2, 1) for i, _ in docs}


def test_repeated_passages_of_odd_rows(spark):
    passage = "".join(chr(97 + i * i % 26) + str(i) for i in range(40))
    docs = [(1, passage, 7), (None, passage, 7), (None, None, 7), (2, passage + "!", 7), (3, passage, 7),
            (3, passage, 7), (4, "x" * 49, 7), (5, "ab" * 60_000, 7), (6, "ab" * 60_000 + "c", 7)]
    got = suffix_dedup.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string, block int"))
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in got.collect())
    assert kept == sorted([(0, ""), (0, passage), (1, passage), (2, "!"), (3, ""), (3, ""), (4, "x" * 49),
                           (5, "ab" * 60_000), (6, "c")])
