"""Walking an adjacency-list tree from its roots by pointer jumping.

Every node keeps an ancestor pointer, the name path from just below that
ancestor down to itself, and the distance to it.  Each round replaces the
pointer by the ancestor's own pointer and prepends the ancestor's path, so
distances double and a tree of depth D is resolved in about log2(D) + 1
rounds of one join each, instead of D rounds.  A node is resolved once its
pointer reaches a root.

Unreachable nodes drop out without a depth limit: a pointer to a missing
parent is dropped at once, and since the depths along a reachable chain are
contiguous, a round that resolves no node proves every remaining node sits in
or below a cycle.  Each round's state is checkpointed, so lineage stays short
and a lost executor only recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def walk_tree(
    nodes: DataFrame,
    node: str = "route_id",
    parent: str = "parent_route_id",
    name: str = "route_name",
    separator: str = " > ",
) -> DataFrame:
    """Every node reachable from a root (NULL parent) with its name path and depth (root 0).

    Output: the input columns plus `path` and `depth`.  A NULL name makes its
    path and every path below it NULL.
    """
    cols = nodes.columns
    state = nodes.select(
        *cols,
        F.col(parent).alias("_anc"),
        F.col(name).alias("path"),
        F.when(F.col(parent).isNull(), 0).otherwise(1).alias("depth"),
        F.col(parent).isNull().alias("_done"),
    ).checkpoint(eager=True)
    done = state.where("_done").count()
    while True:
        todo = state.where(~F.col("_done"))
        look = state.select(
            F.col(node).alias("_a"),
            F.col("_anc").alias("_a_anc"),
            F.col("path").alias("_a_path"),
            F.col("depth").alias("_a_depth"),
            F.col("_done").alias("_a_done"),
        )
        jumped = (
            todo.join(look, todo["_anc"] == look["_a"])
            .select(
                *cols,
                F.col("_a_anc").alias("_anc"),
                F.concat(F.col("_a_path"), F.lit(separator), F.col("path")).alias("path"),
                (F.col("depth") + F.col("_a_depth")).alias("depth"),
                F.col("_a_done").alias("_done"),
            )
        )
        state = state.where("_done").unionByName(jumped).checkpoint(eager=True)
        now_done = state.where("_done").count()
        if now_done == done:
            break
        done = now_done
    return state.where("_done").select(*cols, "path", F.col("depth").cast("int").alias("depth"))


def route_tree(routes: DataFrame) -> DataFrame:
    """Reachable routes with path, depth and two-space indentation per level, by path."""
    t = walk_tree(routes)
    return t.select(
        "route_id",
        "route_name",
        "parent_route_id",
        "route_level",
        F.col("path").alias("route_path"),
        F.col("depth").cast("int").alias("depth"),
        F.repeat(F.lit("  "), F.col("depth")).alias("indentation"),
    ).orderBy(F.col("route_path").asc_nulls_first())


def route_levels(routes: DataFrame) -> DataFrame:
    """Level of every reachable route (roots 0); the stored level is ignored."""
    t = walk_tree(routes.select("route_id", "route_name", "parent_route_id"))
    return t.select(
        "route_id", "route_name", "parent_route_id", F.col("depth").cast("int").alias("level")
    ).orderBy("level", "route_name")
