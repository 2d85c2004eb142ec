"""Exact duplicate texts by distributed most-significant-digit radix partitioning.

Texts are split into groups by successive runs of bytes, starting at the first. A group that is
down to one text leaves at once; a group whose texts have ended holds copies. Texts are compared by
their bytes alone, so equality needs no digest.

Texts of different length cannot be equal, so the length is the first digit. The later digits are
runs of bytes that grow geometrically: nearly all texts are alone after the first run, and copies
of any length are confirmed in a few rounds. Every split is a count per (group, digit), combined
before the shuffle, that is joined back to the rows. The rows of a text with very many copies meet in
one partition of that join, which adaptive execution splits where it is much larger than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_stream.session import materialize, release

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and nothing else changed; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                first_digit: int = 32, growth: int = 16) -> DataFrame:
    """``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when they are identical after lower-casing A-Z; a null text counts as empty.
    Of equal texts, the row with the largest id is kept (``kept``) and gives the others their
    ``keep_id``. Exactly one row of a group is kept, also where rows repeat as a whole or ids are
    null (a null id is the smallest; a group with only null ids has a null ``keep_id``). An empty
    table gives an empty result. Input columns named like a result column are replaced.

    ``first_digit`` is the number of bytes compared in the first round and ``growth`` the factor
    from one round's digit to the next; they change the cost, never the result.
    """
    added = ("keep_id", "group_size", "kept")
    others = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in added]
    return _mark(docs, id_column, text_column, first_digit, growth).select(*others, *added)


def _mark(docs: DataFrame, id_column: str, text_column: str, first_digit: int = 32,
          growth: int = 16) -> DataFrame:
    """``row, keep_id, group_size, kept``, where ``row`` holds the columns of ``docs``.

    Both joins shuffle: their smaller side grows with the corpus, however small it is today."""
    folded = fold_ascii(F.col("row").getField(text_column)).cast("binary")
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.octet_length(folded).alias("size"),
        F.substring(folded, 1, first_digit).alias("digit"))
    shared = (rows.groupBy("size", "digit").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    # The row numbers only have to be distinct, and are fixed once the table is written.
    marked = materialize(
        rows.join(shared.hint("merge"), ["size", "digit"], "left")
        .select("row", "size", (F.col("n") > 1).alias("shared"),
                F.monotonically_increasing_id().alias("number")), "exact-rows")

    identity = F.col("row").getField(id_column)
    copies = _radix_rounds(marked.where("shared").select(
        "size", identity.alias("id"), "number", folded.alias("rest")), first_digit, growth)
    best = copies.groupBy("group").agg(F.max(F.struct("id", "number")).alias("best"),
                                       F.count(F.lit(1)).alias("members"))
    member = copies.join(best, "group").select("number", "best", "members")
    result = marked.join(member.hint("merge"), "number", "left")
    alone = F.col("members").isNull()
    return result.select(
        "row", F.when(alone, identity).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("members", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("best.number") == F.col("number"))).alias("kept"))


def _radix_rounds(rows: DataFrame, first_digit: int, growth: int) -> DataFrame:
    """``group, id, number`` of the rows whose text has a copy among ``rows``."""
    state = rows.select(F.col("size").cast("long").alias("group"), "id", "number", "rest")
    width, done, written = first_digit, None, None
    while True:
        split = state.select("group", "id", "number",
                             F.substring("rest", 1, width).alias("digit"),
                             F.expr(f"substring(rest, {width + 1})").alias("rest"))
        groups = (split.groupBy("group", "digit")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("number").alias("next")).where("n > 1"))
        split = materialize(
            split.join(groups, ["group", "digit"])
            .select(F.col("next").alias("group"), "id", "number", "rest"), "exact-round")
        if written is not None:
            release(written)
        written = split
        ended = F.octet_length("rest") == 0
        finished = split.where(ended).select("group", "id", "number")
        state = split.where(~ended)
        if state.isEmpty():
            return finished if done is None else done.unionByName(finished)
        finished = materialize(finished, "exact-groups")
        done = finished if done is None else done.unionByName(finished)
        width *= growth


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row has too; the largest id of each group stays."""
    return _mark(docs, id_column, text_column).where("kept").select("row.*")
