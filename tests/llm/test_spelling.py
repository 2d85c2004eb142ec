"""Spelling variants against brute force, on words made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from social_stream.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def by_brute_force(counts, ratio=5):
    result = {}
    for word, n in counts.items():
        near = [w for w in counts if abs(len(w) - len(word)) < 2 and one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if near and counts[best] >= ratio * n else None
        result[word] = (form, n, len(near), counts[form] if form else None)
    for word in result:
        root = word
        while result[root][0]:
            root = result[root][0]
        result[word] += (root,)
    return result


@pytest.mark.parametrize("letters,longest", [("ab", 9), ("abcé語𝄞", 5)])
def test_variants_equal_brute_force(spark, letters, longest, monkeypatch):
    monkeypatch.setattr(spelling, "TOGETHER", 7)
    monkeypatch.setattr(spelling, "HELD", 50)
    draw = random.Random(6)
    words = {"".join(draw.choice(letters) for _ in range(draw.randrange(longest + 1))) for _ in range(500)}
    words |= {"a" * 3000, "a" * 3001, "a" * 1000 + "b" + "a" * 1999}
    counts = {w: 7 ** draw.randrange(5) for w in sorted(words)}
    rows = [(w, n, "x") for w, n in counts.items()] + [(None, 3, "x")]
    table = spark.createDataFrame(rows, "word string, n long, root string")
    got = {r.word: (r.form, r.n, r.n_near, r.form_n, r.root) for r in spelling.group_variants(table).collect()}
    assert got == by_brute_force(counts)
    assert any(r[4] != r[0] and r[0] for r in got.values())
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_repeated_words_add_up(spark):
    table = spark.createDataFrame([("colour", 3), ("colour", 4), ("color", 1)], "word string, n long")
    got = {r.word: (r.root, r.n) for r in spelling.group_variants(table).collect()}
    assert got == {"colour": ("colour", 7), "color": ("colour", 1)}


def test_words_of_texts(spark):
    texts = spark.createDataFrame([("Ünder THE Éa_b1c",), (None,), ("",)], "text string")
    runs = texts.select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    assert sorted(r.word for r in runs.collect()) == sorted(["Ünder", "the", "Éa", "b", "c"])
    many = runs.unionByName(runs).where("length(word) > 1")
    counted = spelling.count_words(many, min_length=3, min_count=2).collect()
    assert sorted(map(tuple, counted)) == [("the", 2), ("Ünder", 2)]
