"""Near-duplicate texts: a self-join on the Jaccard similarity of their word n-grams.

Candidates come from several tables of MinHash values. Texts that share a prefix of their values in a
table meet in a bucket; the prefix is as long as the target recall over all tables allows. In a bucket,
the signatures of all pairs are compared, so that a passage which many texts hold hides no match. A
crowded bucket is cut into chunks, and each chunk meets itself and every other one.

Candidates are verified on their exact n-gram sets. Texts that candidate links connect are compared
with each other in blocks of limited size, each pair once, and a block returns a count of links per
text and a spanning forest, never the pairs. Texts with the same words in the same order are compared
once and counted as copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from social_stream.llm.components import connected_components
from social_stream.llm.text_bytes import SpanHasher, add_columns, bytes_of, mix, words
from social_stream.session import materialize

TABLES, DEPTH = 16, 8
STEP = np.uint64(0xD6E8FEB86659FD93)
BUCKET_ROWS, BLOCK_ROWS, BLOCK_GRAMS = 256, 128, 250_000


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix with which a pair of this similarity meets in some table often enough."""
    for length in range(DEPTH, 1, -1):
        if 1 - (1 - similarity**length) ** TABLES >= recall:
            return length
    return 1


def word_grams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all word n-grams, where each text's begin, and a hash of each text's words in order.

    A text with fewer than ``n`` words has one gram of all its words; one without words has none."""
    data, offsets = bytes_of(texts)
    starts, ends = words(data, offsets)
    word = SpanHasher(data)(starts, ends)
    first = np.searchsorted(starts, offsets)
    count = np.diff(first)
    text = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(word)) - first[text]
    grams = word.copy()
    for k in range(1, n):
        following = np.zeros_like(word)
        following[:-k or None] = word[k:]
        inside = place + k < count[text]
        grams = np.where(inside, mix(grams * STEP + following), grams)
    whole = place + np.minimum(n, count[text]) <= count[text]
    order = np.zeros(len(texts), np.uint64)
    np.add.at(order, text, mix(word + mix(place.astype(np.uint64) * STEP)))
    begins = np.append(0, np.cumsum(np.bincount(text[whole], minlength=len(texts))))
    return grams[whole], begins, mix(order)


def signatures(grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """``TABLES * DEPTH`` MinHash values per text."""
    found = np.full((len(begins) - 1, TABLES * DEPTH), 0xFFFFFFFF, np.uint32)
    some = np.diff(begins) > 0
    if len(grams):
        low = (grams >> np.uint64(32)).astype(np.uint32)
        factors = mix(np.arange(1, TABLES * DEPTH + 1, dtype=np.uint64) * STEP).astype(np.uint32)
        for k, factor in enumerate(factors | np.uint32(1)):
            found[some, k] = np.minimum.reduceat(low * factor, begins[:-1][some])
    return found


def _binary(rows: np.ndarray) -> pa.Array:
    """Rows of a matrix as binary values."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows), [
        None, pa.py_buffer(np.arange(len(rows) + 1, dtype=np.int32) * width), pa.py_buffer(rows)])


def _described(docs: DataFrame, n: int) -> DataFrame:
    """The signature's values, and a sketch of their last bytes, which is enough to compare texts."""
    def describe(texts: pa.Array) -> list[pa.Array]:
        grams, begins, order = word_grams(texts, n)
        found = signatures(grams, begins)
        return [pa.array(order.view(np.int64)), pa.array(np.diff(begins).astype(np.int32)),
                _binary(found.astype(">u4")), _binary(found.astype(np.uint8))]

    return add_columns(docs, F.lower(F.coalesce(F.col("text"), F.lit(""))),
                       "words long, grams int, signature binary, sketch binary", describe, keep=["id", "node"])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Sorted rows in tables that never end within a group of equal ``key``."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        keys = table.column(key).to_numpy()
        changes = np.flatnonzero(keys[1:] != keys[:-1])
        last = int(changes[-1]) + 1 if len(changes) else 0
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None and len(rest):
        yield rest


def _candidates(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Edges ``a, b`` that connect texts which may be similar enough."""
    shortest = prefix_length(similarity, recall)
    # The share of equal MinHash values estimates the similarity with this standard deviation.
    least = similarity - 4 * (similarity * (1 - similarity) / (TABLES * DEPTH)) ** 0.5
    prefixes = F.transform(F.sequence(F.lit(0), F.lit(TABLES - 1)), lambda t: F.xxhash64(
        t, F.substring("signature", t * (4 * DEPTH) + 1, F.lit(4 * shortest))))
    rows = texts.where("grams > 0").select("node", F.explode(prefixes).alias("prefix"))
    shared = rows.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / BUCKET_ROWS).cast("long")
    met = rows.join(shared, "prefix").select(
        "node", "prefix", F.pmod(F.xxhash64("node", "prefix"), chunks).alias("chunk"),
        F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
    bucket = F.xxhash64("prefix", F.least("chunk", "other"), F.greatest("chunk", "other"))
    met = met.select("node", bucket.alias("bucket"),
                     F.signum(F.col("chunk") - F.col("other")).cast("int").alias("side"))
    met = (met.join(texts.select("node", "sketch"), "node")
           .repartition("bucket").sortWithinPartitions("bucket", "side", "node"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "bucket"):
            bucket, node, side = (table.column(c).to_numpy() for c in ("bucket", "node", "side"))
            values = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8)
            values = values.reshape(len(table), -1).T
            edges = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
            root = np.arange(len(table))
            for lo, hi in zip(edges[:-1], edges[1:]):
                # A chunk that meets itself has side 0 only; two chunks have the sides -1 and 1.
                left, right = lo + np.searchsorted(side[lo:hi], [1, 0])
                one, two = (np.ascontiguousarray(v) for v in (values[:, lo:left], values[:, right:hi]))
                equal = (one[:, :, None] == two[:, None, :]).view(np.uint8).sum(0, dtype=np.uint8)
                linked = np.zeros((hi - lo, hi - lo), bool)
                linked[:left - lo, right - lo:] = equal >= least * len(one)
                root[lo:hi] = lo + _least_connected(linked | linked.T)
            found = root != np.arange(len(table))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[found]), pa.array(node[root[found]])], names=["a", "b"])

    return met.mapInArrow(link, "a long, b long").where("a <> b").distinct()


def _least_connected(linked: np.ndarray) -> np.ndarray:
    """The first row that each row is connected with, by a symmetric matrix of links."""
    root = np.arange(len(linked))
    while True:
        lower = np.minimum(root, np.where(linked, root, len(linked)).min(1))
        if (lower == root).all():
            return root
        root = lower


def _compare(nodes: np.ndarray, side: np.ndarray, sets: list[np.ndarray],
             similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each text and the smallest node it is connected with, for sorted nodes, over the pairs of
    this group: all pairs of a block that meets itself (side 0), or those between two blocks (sides -1
    and 1), of which one may be empty."""
    sizes = np.array([len(s) for s in sets])
    gram, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(place) > 1
    taken = shared[place]
    owner, place = owner[taken], (np.cumsum(shared) - 1)[place[taken]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    for start in range(0, int(shared.sum()), 8192):
        lo, hi = np.searchsorted(place, [start, start + 8192])
        part = np.zeros((len(sets), 8192), np.float32)
        part[owner[lo:hi], place[lo:hi] - start] = 1
        common += part @ part.T
    union = sizes[:, None] + sizes[None, :] - common
    linked = common >= similarity * union - 1e-6
    np.fill_diagonal(linked, False)
    linked &= side[:, None] * side[None, :] <= 0
    return linked.sum(1), nodes[_least_connected(linked)]


def _links(docs: DataFrame, texts: DataFrame, candidates: DataFrame, n: int,
           similarity: float) -> DataFrame:
    """``node, links, root``: partial counts of exact links, and edges that connect linked texts."""
    groups = materialize(connected_components(candidates).join(
        texts.select("node", "grams"), "node").distinct(), "candidate-groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("rows"),
                                            F.sum("grams").alias("grams"))
    blocks = F.ceil(F.greatest(F.col("rows") / BLOCK_ROWS, F.col("grams") / BLOCK_GRAMS))
    placed = groups.select("node", "component").join(
        sizes.select("component", blocks.cast("int").alias("blocks")), "component")
    block = F.pmod(F.xxhash64("node", F.lit("block")), F.col("blocks")).cast("int")
    placed = placed.select("node", "component", "blocks", block.alias("block"))

    def sets(texts: pa.Array) -> list[pa.Array]:
        grams, begins, _ = word_grams(texts, n)
        own = [np.unique(grams[a:b]).tobytes() for a, b in zip(begins[:-1], begins[1:])]
        return [pa.array(own, pa.binary())]

    # ``placed`` grows with the corpus, so it is never broadcast, however small it is today.
    read = docs.select("node", "text").join(placed.hint("merge"), "node")
    read = add_columns(read, F.lower("text"), "grams binary", sets,
                       keep=["node", "component", "blocks", "block"])
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = read.select("node", "component", "block", "grams", other.alias("other"))
    pair = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    side = F.signum(F.col("block") - F.col("other")).cast("int")
    met = (met.select(pair.alias("pair"), "node", side.alias("side"), "grams")
           .repartition("pair").sortWithinPartitions("pair", "node"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pair"):
            pair, node, side = (table.column(c).to_numpy() for c in ("pair", "node", "side"))
            grams = table.column("grams")
            edges = np.flatnonzero(np.concatenate(([True], pair[1:] != pair[:-1], [True])))
            for lo, hi in zip(edges[:-1], edges[1:]):
                own, first = np.unique(node[lo:hi], return_index=True)
                own_sets = [np.frombuffer(grams[int(lo + i)].as_py(), np.uint64) for i in first]
                links, root = _compare(own, side[lo:hi][first], own_sets, similarity)
                some = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[some]), pa.array(links[some].astype(np.int64)),
                     pa.array(root[some])], names=["node", "links", "root"])

    return met.mapInArrow(compare, "node long, links long, root long")


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           n: int = 5, similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """``id_column, class_id, n_links, n_copies`` for every row of ``docs``.

    Two texts are linked when the sets of their lower-case word ``n``-grams have a Jaccard similarity
    of at least ``similarity``. Linked texts and copies form a class, directly or over others, and
    ``class_id`` is the smallest id in it. ``n_links`` counts the other different texts that the row's
    text is linked with; ``n_copies`` counts the rows with the same words in the same order, the row
    itself included. A pair that is just similar enough is found with probability ``recall`` or more.

    Null and empty texts, and texts without words, are in a class of their own. Rows that repeat both
    id and text get the same result. Other columns are ignored.
    """
    return _classes(_identified(docs, id_column, text_column), n, similarity, recall).select(
        F.col("id").alias(id_column), "class_id", "n_links", "n_copies")


def _identified(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.xxhash64(id_column, text_column).alias("node"))


def _classes(docs: DataFrame, n: int, similarity: float, recall: float) -> DataFrame:
    described = materialize(_described(docs, n), "signatures")
    described = described.withColumn("words", F.when(F.col("grams") > 0, F.col("words"))
                                     .otherwise(F.col("node")))
    copies = materialize(described.groupBy("words", "grams").agg(
        F.min("node").alias("first"), F.min("id").alias("least_id"),
        F.count(F.lit(1)).alias("n_copies")), "copies")
    texts = described.join(copies.select(F.col("first").alias("node")), "node", "left_semi")
    found = materialize(_links(docs, texts, _candidates(texts, similarity, recall), n, similarity),
                        "links")
    counts = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    members = copies.join(classes.join(counts, "node"), copies["first"] == F.col("node"), "left")
    members = materialize(members.select(
        "words", "grams", "least_id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "first").alias("component")), "classes")
    least = members.groupBy("component").agg(F.min("least_id").alias("class_id"))
    members = members.join(least, "component").select("words", "grams", "class_id", "n_links",
                                                      "n_copies", "component")
    return described.select("id", "node", "words", "grams").join(members, ["words", "grams"])


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         n: int = 5, similarity: float = 0.8, recall: float = 0.995) -> DataFrame:
    """``docs`` with one row of each class of near duplicates, the one with the smallest id.

    Rows that repeat both id and text stay or go together; remove exact copies first."""
    classes = _classes(_identified(docs, id_column, text_column), n, similarity, recall)
    kept = classes.groupBy("component").agg(F.min(F.struct("id", "node"))["node"].alias("node"))
    rows = docs.select(F.struct("*").alias("doc"),
                       F.xxhash64(id_column, text_column).alias("node"))
    return rows.join(kept.hint("merge"), "node", "left_semi").select("doc.*")
