"""Mixing sources to target weights by a budget that flows down a tree.

The tree has one level per grouping column (for example domain, language, source).  A token budget
starts at the root.  Each node splits what it gets among its children by weight, but no child gets more
than its subtree can give (its tokens times `max_epochs`); what one child cannot take goes to its
siblings by weight.  So a shortage is made good among siblings first, and reaches a more distant branch
only when a whole subtree is used up.

A leaf's share is then taken as passes over its documents, each in an order of its own drawn from the
seed: whole passes first, then the beginning of one more, up to the budget.  A document belongs to that
beginning if the tokens ahead of it in the order do not use up the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationmaster.session import ensure_checkpoint_dir

#: Parts of a pass: only the part in which the budget ends is put in order row by row.
_PARTS = 4096


def _split(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Share `_given` of each parent among its children: min(capacity, level * weight), one level per parent.

    Children are looked at from the soonest full on; those that fill up before the level is reached get
    their capacity, the others share the rest by weight.
    """
    group = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    order = group.orderBy(F.col("_capacity") / F.col("_weight"), "_child")
    upto, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    full = F.coalesce(F.sum("_capacity").over(upto), F.lit(0.0))
    level = (F.col("_given") - full) / F.sum("_weight").over(after)
    x = nodes.withColumn("_level", level).withColumn("_fills", F.col("_capacity") <= F.col("_level") * F.col("_weight"))
    # The first child that does not fill up fixes the level for itself and all later ones.
    settled = F.min(F.when(~F.col("_fills"), F.struct(F.col("_capacity") / F.col("_weight"), "_child", "_level"))).over(group)["_level"]
    return x.withColumn("_settled", settled).withColumn(
        "_given", F.when(F.col("_settled").isNull(), F.col("_capacity")).otherwise(F.least("_capacity", F.greatest(F.lit(0.0), F.col("_settled") * F.col("_weight"))))
    ).drop("_level", "_fills", "_settled")


def leaf_budgets(
    supply: DataFrame, levels: Sequence[str], weights: dict[tuple[str, ...], float], budget: float | None = None,
    share: float = 0.5, max_epochs: float = 4.0,
) -> DataFrame:
    """Tokens to take from each leaf: `levels`, `tokens` (its supply) and `_given`.

    `supply` has one row per leaf with its `tokens`.  `weights` maps a path from the root, such as
    ("prose", "en"), to the weight of that node among its siblings; others weigh 1, and 0 leaves a node
    out.  Without `budget`, `share` of all tokens is the budget.
    """
    def weight(depth: int) -> Column:
        out = F.lit(1.0)
        for path, w in weights.items():
            if len(path) == depth:
                here = F.lit(True)
                for c, v in zip(levels, path, strict=False):
                    here = here & F.col(c).eqNullSafe(F.lit(v))
                out = F.when(here, F.lit(float(w))).otherwise(out)
        return out

    leaves = supply.withColumn("_room", F.col("tokens") * F.lit(float(max_epochs)))
    for depth in range(1, len(levels) + 1):  # a node left out has no room, and so has all that is below it
        leaves = leaves.withColumn("_room", F.when(weight(depth) > 0, F.col("_room")).otherwise(0.0))
    total = Window.partitionBy(F.lit(0))
    wanted = F.lit(float(budget)) if budget is not None else F.sum("tokens").over(total) * F.lit(float(share))
    x = leaves.withColumn("_given", F.least(wanted, F.sum("_room").over(total)))
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[: depth - 1])
        nodes = x.groupBy(*path).agg(F.sum("_room").alias("_capacity"), F.max("_given").alias("_given")).where("_capacity > 0")
        nodes = _split(nodes.withColumn("_weight", weight(depth)).withColumn("_child", F.col(path[-1])), parent)
        nodes = nodes.select(*[F.col(c).alias(f"_n_{c}") for c in path], F.col("_given").alias("_share"))
        on = [x[c].eqNullSafe(nodes[f"_n_{c}"]) for c in path]
        x = x.join(nodes, on, "left").drop(*[f"_n_{c}" for c in path])
        x = x.withColumn("_given", F.coalesce("_share", F.lit(0.0))).drop("_share")
    return x.drop("_room")


def mix(
    docs: DataFrame, levels: Sequence[str], tokens: Column, weights: dict[tuple[str, ...], float] | None = None,
    key: str = "doc_id", budget: float | None = None, share: float = 0.5, max_epochs: float = 4.0, seed: int = 0,
) -> DataFrame:
    """`key`, `levels`, `n_tokens` and `epochs`, how many times the document is taken, for every document.

    0 means that it is left out.  Only these narrow columns are kept between the steps, never the texts.
    NULL is a group of its own at any level.  Documents without tokens cost nothing and are taken with
    every pass begun.  Rows repeating a key are taken alike.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    narrow = docs.select(F.col(key), *levels, F.coalesce(tokens, F.lit(0)).cast("bigint").alias("n_tokens")).checkpoint()
    supply = narrow.groupBy(*levels).agg(F.sum("n_tokens").cast("double").alias("tokens"))
    plan = leaf_budgets(supply, levels, weights or {}, budget, share, max_epochs)
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("_given") / F.col("tokens") + F.lit(1e-9))).otherwise(F.when(F.col("_given") > 0, 1).otherwise(0))
    plan = plan.withColumn("_passes", passes.cast("int"))
    plan = plan.withColumn("_rest", F.greatest(F.lit(0.0), F.col("_given") - F.col("_passes") * F.col("tokens")))
    plan = plan.select(*[F.col(c).alias(f"_l_{c}") for c in levels], "_passes", "_rest").checkpoint()
    on = [narrow[c].eqNullSafe(plan[f"_l_{c}"]) for c in levels]
    at = F.xxhash64(F.lit(seed), F.col("_passes"), F.col(key))
    x = narrow.join(plan, on).withColumn("_at", at).withColumn("_part", F.pmod(F.shiftright("_at", 32), F.lit(_PARTS)).cast("int"))
    leaf = [f"_l_{c}" for c in levels]
    before = Window.partitionBy(*leaf).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = x.where("_rest > 0").groupBy(*leaf, "_part", "_rest").agg(F.sum("n_tokens").alias("_n"))
    parts = parts.withColumn("_ahead", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    last = parts.where("_ahead < _rest").groupBy(*leaf).agg(F.max("_part").alias("_end"), F.max("_ahead").alias("_used"))
    last = last.select(*[F.col(c).alias(f"_e{c}") for c in leaf], "_end", "_used")
    x = x.join(last, [x[c].eqNullSafe(last[f"_e{c}"]) for c in leaf], "left")
    # Rows before the last part are in, rows after it are out; only the last part needs its rows in order.
    edge = x.where("_part = _end")
    inside = Window.partitionBy(*leaf).orderBy("_at", key).rowsBetween(Window.unboundedPreceding, -1)
    edge = edge.withColumn("_more", (F.col("_used") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)) < F.col("_rest")).cast("int"))
    others = x.where("_end is null or _part != _end").withColumn("_more", F.when(F.col("_part") < F.col("_end"), 1).otherwise(0))
    out = edge.unionByName(others)
    return out.select(key, *levels, "n_tokens", (F.col("_passes") + F.col("_more")).cast("int").alias("epochs"))
