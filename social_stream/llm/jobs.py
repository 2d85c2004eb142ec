"""Corpus jobs over a folder of Parquet tables: each applies one operator to its whole table.

They return ids, decisions and digests, which are small enough to compare or to join back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from social_stream.llm import (bpe, chat_format, exact_dedup, fill_middle, jaccard_join, language_id,
                               mixing, sharding, suffix_dedup, toxicity, url_filter, vector_search)
from social_stream.llm.labelled_sample import held_out
from social_stream.sources.tables import read_table

SHARDS = 40
#: Share of all words that each language is to have in the corpus.
TARGET_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}

#: Parts of the web that are wanted or not, whatever their templates' record.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents have the same text, and which row of each group stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    digest = F.sha2(exact_dedup.fold_ascii(F.col("text")), 256)
    marked = exact_dedup.mark_copies(docs.withColumn("text_sha256", digest))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, its slot there, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = sharding.assign_shards(docs, "doc_id", sharding.balanced_tree(SHARDS))
    placed = sharding.number_slots(placed, "shard", "doc_id")
    return sharding.assign_shards(placed, "doc_id", sharding.balanced_tree(SHARDS + 1),
                                  name="grown_shard")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the formatted text and its loss mask."""
    turns = chat_format.canonical_turns(conversations, "conv_id")
    formatted = chat_format.format_turns(turns)
    read = formatted.select(
        F.col("id").alias("conv_id"), chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.loss_text(F.col("segments")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    model = language_id.fit_languages(docs.where(~F.col("held_out")))
    return language_id.identify(docs, model, keep=["doc_id", "held_out"])


def fit_document_toxicity(spark: SparkSession, root: str) -> toxicity.FactorizationMachine:
    """A toxicity model of the labelled documents outside the held-out fifth."""
    labels = read_table(spark, root, "labels").select("doc_id", "toxic")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return toxicity.fit_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    scored = toxicity.score_toxicity(docs, fit_document_toxicity(spark, root),
                                     keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def tokenizer(folder: str | None = None) -> bpe.BytePairEncoding:
    """The vocabulary in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return bpe.BytePairEncoding.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    encoding = tokenizer()
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode_texts(docs, encoding, keep=["doc_id"]).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.joined(F.col("token_ids")), 256).alias("ids_sha256"), "token_ids")
    decoded = bpe.decode_ids(encoded, encoding, keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` best matches of every twentieth embedding among all others, by integer score."""
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"),
        F.forall("embedding", vector_search.is_finite).alias("usable"))
    vectors = vectors.where("usable").select("vec_id", "vector")
    return vector_search.top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors, k)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicate texts of every document, and its number of links."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return jaccard_join.near_duplicate_classes(docs)


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The sampling rate of every document that brings the languages to their target weights."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return mixing.fit_rates(docs, TARGET_WEIGHTS, domain="lang")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the passages of 50 bytes that an earlier one has."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    left = suffix_dedup.remove_repeats(docs)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    """How every document was rearranged to train infilling, and digests of it and of the restored text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    made = fill_middle.fill_in_middle(docs, keep=["doc_id"])
    return made.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_middle.restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether the url of every page is allowed, and the rule or path template that decided."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).drop("url")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the toxicity model does not reject."""
    scored = toxicity.score_toxicity(docs.select(F.struct("*").alias("doc"), "text"),
                                     fit_document_toxicity(spark, root), keep=["doc"])
    return scored.where(F.col("score") < 0.5).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def apply_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents drawn at the rates that bring the languages to their target weights."""
    return mixing.draw(docs, TARGET_WEIGHTS, domain="lang")


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' columns and their token ids."""
    return bpe.encode_texts(docs, tokenizer())
