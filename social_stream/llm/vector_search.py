"""Exact top-k search by inner product with vector-approximation files.

Every dimension is cut into a few cells, and a vector is approximated by its cells. A query and the
cells' borders give a bound that the vector's score cannot pass. Exact vectors are then read from the
best bound down, until the kth score found is above all bounds that are left.

Queries and candidates are dealt to blocks. Each block of queries meets each block of candidates in a
task of its own, which returns at most k matches per query; the best k of all blocks are the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

CELLS = 16
RESULT = "query_id long, vec_id long, score long"


def is_finite(x: Column) -> Column:
    """False for null, NaN and infinite components."""
    return F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))


def cell_borders(vectors: np.ndarray) -> np.ndarray:
    """``CELLS + 1`` borders per dimension, so that each cell holds about as many vectors."""
    return np.quantile(vectors, np.linspace(0, 1, CELLS + 1), axis=0, method="nearest")


def approximate(vectors: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The cell of each component, one byte each."""
    cells = np.empty(vectors.shape, np.uint8)
    for d in range(vectors.shape[1]):
        cells[:, d] = np.searchsorted(borders[1:-1, d], vectors[:, d], "right")
    return cells


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> pd.DataFrame:
    """The ``k`` best candidates of one block for each query; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    borders = cell_borders(vectors)
    cells = approximate(vectors, borders)
    dimensions = np.arange(vectors.shape[1])
    low = borders[cells, dimensions].astype(np.float64)
    high = borders[cells + 1, dimensions].astype(np.float64)
    found = []
    for start in range(0, len(queries), 256):
        part, part_ids = queries[start:start + 256], query_ids[start:start + 256]
        wide = part.astype(np.float64)
        bound = np.maximum(wide, 0) @ high.T + np.minimum(wide, 0) @ low.T
        bound[part_ids[:, None] == ids[None, :]] = -np.inf
        found += [_refine(q, i, b, ids, vectors, k) for q, i, b in zip(part, part_ids, bound)]
    return pd.concat(found, ignore_index=True)


def _refine(query: np.ndarray, query_id: int, bound: np.ndarray, ids: np.ndarray,
            vectors: np.ndarray, k: int) -> pd.DataFrame:
    """Read exact vectors from the best bound down until no other can be among the best ``k``."""
    possible = int(np.isfinite(bound).sum())
    read = min(possible, 4 * k)
    while True:
        nearest = (np.argpartition(-bound, read - 1)[:read] if 0 < read < len(bound)
                   else np.flatnonzero(np.isfinite(bound)))
        scores = vectors[nearest] @ query
        best = np.lexsort((ids[nearest], -scores))[:k]
        if read >= possible:
            break
        rest = bound.copy()
        rest[nearest] = -np.inf
        # Bounds are sums of floats: half a unit covers their rounding, as scores are integers.
        if len(best) == k and scores[best[-1]] > rest.max() + 0.5:
            break
        least = scores[best[-1]] - 0.5 if len(best) == k else -np.inf
        read = min(possible, max(2 * read, int((bound >= least).sum())))
    return pd.DataFrame({"query_id": query_id, "vec_id": ids[nearest][best], "score": scores[best]})


def top_k(queries: DataFrame, vectors: DataFrame, k: int, id_column: str = "vec_id",
          vector: str = "vector", query_block: int = 4096, block: int = 8192) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` highest inner products of each query.

    Vectors are arrays of integers. Rows with the query's own id are no candidates; ties go to the
    smaller id. Queries with fewer than ``k`` candidates get them all. Null vectors and ids take no
    part, nor do vectors with a null component, and only vectors of the query's length are compared.
    A repeated candidate row counts as often as it is there.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_column).cast("long").alias("id"),
                           F.col(vector).cast("array<long>").alias("vector")).where(
            F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))

    queries, vectors = usable(queries), usable(vectors)
    query_blocks = max(1, -(-queries.count() // query_block))
    vector_blocks = max(1, -(-vectors.count() // block))

    def dealt(rows: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
                .withColumn(other, everywhere).withColumn("size", F.size("vector")))

    keys = ("size", "query_block", "vector_block")

    def search(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(v):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return search_block(q["id"].to_numpy(), np.stack(q["vector"].to_list()),
                            v["id"].to_numpy(), np.stack(v["vector"].to_list()), k)

    q = dealt(queries, "query_block", query_blocks, "vector_block", vector_blocks)
    v = dealt(vectors, "vector_block", vector_blocks, "query_block", query_blocks)
    matches = q.groupBy(*keys).cogroup(v.groupBy(*keys)).applyInPandas(search, RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
