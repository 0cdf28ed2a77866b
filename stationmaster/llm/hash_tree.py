"""Sharding by a weighted hash tree of regions, racks and shards.

A row descends from the root: at each level every child draws a number from a hash of the row's key and
the child's name, scaled by the child's weight, and the best draw wins.  A child's share is thus its
share of its siblings' weights, and no table of placements is needed.  Raising a weight only draws rows
towards that child: rows leave or enter a subtree only if a weight on its path changes.

`grown` adds a shard as a region of its own, so that the new shard only takes rows and none move between
the others.  A shard added to an existing rack raises the weights of its rack and region, and then rows
also enter the other shards of that rack or region; the rest of the tree stays as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationmaster.llm.text import let


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: where it stands, its number and its weight."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def layout(shards: int, regions: int = 5, racks: int = 2) -> list[Shard]:
    """`shards` equal shards numbered from 0, dealt evenly over regions and the racks in them."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    return [Shard(f"region{i % regions}", f"rack{i // regions % racks}", i) for i in range(shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(f"region-of-{number}", "rack0", number, weight)]


def _draw(key: Column, children: dict[str, float], level: str) -> Column:
    """Name of the child with the best weighted draw.

    -ln(u) / weight with u uniform in (0, 1) is smallest at a child with probability weight / sum of weights.
    """
    def one(name: str, weight: float) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(u) / F.lit(weight)).alias("at"), F.lit(name).alias("name"))

    if len(children) == 1:
        return F.lit(next(iter(children)))
    return F.least(*[one(n, w) for n, w in sorted(children.items())])["name"]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number of `key`: an expression over the row alone.  A NULL key is a key like any other."""
    live = [s for s in tree if s.weight > 0]
    if not live:
        raise ValueError("no shard has a positive weight")
    regions: dict[str, dict[str, dict[str, float]]] = {}
    for s in live:
        regions.setdefault(s.region, {}).setdefault(s.rack, {})[str(s.number)] = s.weight

    def chosen(name: Column, options: dict[str, Column]) -> Column:
        (first, body), *rest = options.items()
        out = F.when(name == first, body)
        for option, other in rest:
            out = out.when(name == option, other)
        return out

    racks = {
        r: let(
            _draw(key, {k: sum(leaves.values()) for k, leaves in inside.items()}, r),
            lambda rack, r=r, inside=inside: chosen(rack, {k: _draw(key, leaves, f"{r}/{k}") for k, leaves in inside.items()}),
        )
        for r, inside in regions.items()
    }
    weights = {r: sum(w for leaves in inside.values() for w in leaves.values()) for r, inside in regions.items()}
    return let(_draw(key, weights, ""), lambda region: chosen(region, racks)).cast("int")


def place(docs: DataFrame, tree: list[Shard], key: str = "doc_id", slices: int = 256) -> DataFrame:
    """Every row with `shard` and `slot`, its position in the shard, counted from 0 without gaps.

    Slots follow `key` within each of `slices` hashed parts of a shard, so numbering a shard takes many
    tasks.  Part sizes come from a scan of the key alone; the table of their offsets has at most shards *
    slices rows.  Equal keys share a shard and get slots of their own; an empty table stays empty.
    """
    def parts(df: DataFrame) -> DataFrame:
        return df.withColumn("shard", shard_of(F.col(key), tree)).withColumn("_part", F.pmod(F.xxhash64(F.col(key), F.lit("slice")), F.lit(slices)).cast("int"))

    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts(docs.select(key)).groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = offsets.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("shard", "_part").orderBy(F.col(key))
    numbered = parts(docs).withColumn("_at", F.row_number().over(inside))
    return (
        numbered.join(F.broadcast(offsets), ["shard", "_part"])
        .withColumn("slot", F.col("_offset") + F.col("_at") - F.lit(1).cast("bigint"))
        .drop("_part", "_at", "_offset")
    )
