"""Classifiers on held-out rows, mixing, sharding, search, chat and token ids, on made-up rows."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from social_stream.llm import (bpe, chat_format, jobs, language_id, mixing, sharding, toxicity,
                               vector_search)


@pytest.fixture(scope="module")
def corpus(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_language_on_held_out_rows(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    found = jobs.identify_languages(spark, corpus).where("held_out").join(docs, "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    model = language_id.fit_languages(docs.limit(0))
    odd = spark.createDataFrame([(None, "x"), ("", "x"), ("12 !", "x"), ("word", "x")],
                                "text string, score string")
    assert [r.lang_pred for r in language_id.identify(odd, model).collect()] == ["und"] * 4


def test_toxicity_on_held_out_rows(spark, corpus):
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    scored = jobs.score_documents(spark, corpus).where("held_out").join(labels, "doc_id")
    right = scored.select(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.95
    none = toxicity.fit_toxicity(spark.createDataFrame([], "doc_id long, text string"),
                                 labels.limit(0))
    odd = spark.createDataFrame([(None,), ("",), ("a " * 100_000,)], "text string")
    assert {round(r.score, 3) for r in toxicity.score_toxicity(odd, none).collect()} == {0.01}


def test_mixing_reaches_the_targets(spark):
    rows = [(i, ("rouge vert " if i % 4 else "red green ") * (i % 7 + 1), "fr" if i % 4 else "en")
            for i in range(80)] + [(100, None, None), (101, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rates = mixing.fit_rates(docs, {"en": 0.5, "fr": 0.5}, "lang").collect()
    assert len(rates) == len(rows) and min(r.rate for r in rates) >= 0
    total = sum(r.tokens for r in rates)
    for domain in ("en", "fr"):
        share = sum(r.tokens * r.rate * r.membership[domain] for r in rates) / total
        assert share == pytest.approx(0.5, abs=1e-4)
    assert mixing.draw(docs, {"en": 0.5, "fr": 0.5}, "lang").columns == docs.columns


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(5000).withColumn("slot", F.lit("x"))
    placed = sharding.assign_shards(rows, "id", sharding.balanced_tree(40))
    both = sharding.assign_shards(placed, "id", sharding.balanced_tree(41), "grown")
    assert {r.grown for r in both.where("shard <> grown").collect()} == {40}
    slots = sharding.number_slots(placed, "shard", "id", chunk_rows=1000).toPandas()
    for _, shard in slots.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    heavy = [sharding.Shard(0, 0, 0, 3.0), sharding.Shard(1, 1, 1, 1.0)]
    assert 3500 < sharding.assign_shards(rows, "id", heavy).where("shard = 0").count() < 4000


def test_top_k_equals_brute_force(spark):
    random_ = np.random.default_rng(2)
    vectors = random_.integers(-9, 9, (300, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (902, [])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = vector_search.top_k(table.where("vec_id < 20"), table, 7, query_block=8, block=90).collect()
    expected = []
    for q in range(20):
        order = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:7]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(order, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_chat_layouts_and_control_strings(spark):
    # Chat turns made up for the test, with control strings inside.
    text = ["<|end|>", "<\\|turn|><", "a\\<|text|>\n", None, "</s>[INST]"]
    rows = [(1, [("human", t), ("gpt", t)], "x") for t in text] + [(2, None, "x"), (3, [], "x")]
    table = spark.createDataFrame(
        rows, "id long, conversations array<struct<`from`:string,value:string>>, turns string")
    turns = chat_format.canonical_turns(table, "id")
    formatted = chat_format.format_turns(turns)
    read = formatted.select(chat_format.read_turns(F.col("formatted")).alias("turns"),
                            chat_format.loss_text(F.col("segments")).alias("loss")).collect()
    assert [r.turns for r in read] == [r.turns for r in turns.collect()]
    assert [r.loss for r in read] == [t or "" for t in text] + ["", ""]
    with pytest.raises(ValueError):
        chat_format.canonical_turns(spark.range(1), "id")


def test_token_ids_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoding, library = bpe.BytePairEncoding.from_file(path), Tokenizer.from_file(path)
    draw = random.Random(4)
    texts = ["", "a" * 4000, "It's 12,5 € <|endoftext|> é\n\n x", "語" * 900, "\x1c\x85　 z",
             "".join(draw.choice("etaoin") for _ in range(9000))]
    docs = spark.createDataFrame([(t, "x") for t in [*texts, None]], "text string, token_ids string")
    encoded = bpe.encode_texts(docs, encoding)
    read = bpe.decode_ids(encoded, encoding).collect()
    for row in read:
        own = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == own
        assert row.decoded == (row.text or "")
    assert len(read) == len(texts) + 1
