"""Assignment of rows to shards by a hierarchical weighted hash tree.

Shards hang under racks and racks under regions. A row descends the tree: at each level every
child draws a hash of the row's key and of its own name, scaled by its weight, and the best draw
wins. A child's draw depends on nothing but the key, its name and its weight. When a weight changes,
a row therefore moves only into or out of the subtree whose weight changed, and a subtree wins rows
in proportion to its weight.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: where the shard stands and its share of the rows."""

    number: int
    region: int
    rack: int
    weight: float = 1.0


def balanced_tree(shards: int, shards_per_rack: int = 5, racks_per_region: int = 2) -> list[Shard]:
    """Equal shards in racks and regions that are filled one after the other.

    Where ``shards`` fills all regions, one more shard opens a region of its own. Then the rows that
    move all go to the new shard.
    """
    per_region = shards_per_rack * racks_per_region
    return [Shard(n, n // per_region, n // shards_per_rack) for n in range(shards)]


def _children(weights: dict[int, float]) -> Column:
    return F.array(*[F.struct(F.lit(child).alias("child"), F.lit(float(weight)).alias("weight"))
                     for child, weight in sorted(weights.items())])


def _winner(key: Column, level: str, children: Column) -> Column:
    """The child with the best draw: ln(u) / weight with u uniform in (0, 1), largest wins."""
    def draw(node: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), node["child"]), 11)
        u = (bits.cast("double") + 0.5) / float(1 << 53)
        return F.struct((F.log(u) / node["weight"]).alias("draw"), node["child"].alias("child"))

    return F.array_max(F.transform(children, draw))["child"]


def assign_shards(rows: DataFrame, key: str, tree: list[Shard], name: str = "shard") -> DataFrame:
    """``rows`` with the number of each row's shard in column ``name``, which replaces one so named.

    The key's value alone decides: equal keys share a shard, null keys too. Shards without a positive
    weight get no rows.
    """
    regions: dict[int, float] = defaultdict(float)
    racks: dict[int, dict[int, float]] = defaultdict(lambda: defaultdict(float))
    leaves: dict[int, dict[int, float]] = defaultdict(dict)
    for s in tree:
        if s.weight > 0:
            regions[s.region] += s.weight
            racks[s.region][s.rack] += s.weight
            leaves[s.rack][s.number] = s.weight
    if not regions:
        raise ValueError("the tree has no shard with a positive weight")

    def below(parents: dict[int, dict[int, float]], parent: str) -> Column:
        table = F.create_map(*[x for p, w in parents.items() for x in (F.lit(p), _children(w))])
        return table[F.col(parent)]

    value = F.col("row").getField(key)
    placed = (rows.select(F.struct("*").alias("row"))
              .withColumn("region", _winner(value, "region", _children(regions)))
              .withColumn("rack", _winner(value, "rack", below(racks, "region")))
              .withColumn("shard", _winner(value, "shard", below(leaves, "rack"))))
    return placed.select(*[F.col("row").getField(c).alias(c) for c in rows.columns if c != name],
                         F.col("shard").cast("int").alias(name))


def number_slots(rows: DataFrame, shard: str, key: str, chunk_rows: int = 1_000_000,
                 name: str = "slot") -> DataFrame:
    """``rows`` with each row's position within its shard, from 0 and without gaps.

    A shard grows with the data, so it is numbered in chunks: rows are dealt to chunks by a hash of
    the key, counted, and numbered from their chunk's start. A chunk has about ``chunk_rows`` rows
    even where one shard holds all rows.
    """
    chunks = max(1, -(-rows.count() // chunk_rows))
    dealt = rows.select(F.struct("*").alias("row"), F.col(shard).alias("shard"),
                        F.xxhash64(key).alias("hash"))
    dealt = dealt.withColumn("chunk", F.pmod("hash", F.lit(chunks)))
    counts = dealt.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("n"))
    before = (Window.partitionBy("shard").orderBy("chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("shard", "chunk",
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("shard", "chunk").orderBy("hash")
    numbered = dealt.withColumn("position", F.row_number().over(inside) - 1)
    return (numbered.join(starts, ["shard", "chunk"])
            .select(*[F.col("row").getField(c).alias(c) for c in rows.columns if c != name],
                    (F.col("start") + F.col("position")).cast("long").alias(name)))
