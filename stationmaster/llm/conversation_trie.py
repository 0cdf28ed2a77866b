"""The prefix trie of a table of conversations: which openings are shared, by how many, and what that saves.

Every distinct sequence of first turns is a node; below a textless root each turn is one step.  An engine
that keeps what it has computed for a prefix pays for a node once, not once for each of its conversations.

1. A turn becomes a 127-bit hash of role and text, so a conversation is a short list of numbers.
2. Conversations are dealt out in the order of their lists, ties by id, so a shard holds neighbours and equal
   ones are spread over several shards.
3. A shard pads its lists to matrices of `WIDTH` columns and sorts them by `lexsort`.  Comparing each row with
   the one before and carrying differences to the right marks where nodes start, and one `reduceat` over all
   cells, ordered by depth, sums up the nodes of every depth.
4. Only nodes on the path between two shards can have members in both.  Their parts are added up at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationmaster.llm.hashing import mixed
from stationmaster.llm.text import whole, words
from stationmaster.session import ensure_checkpoint_dir

#: Columns of a matrix; longer conversations take several, one after the other.
WIDTH = 64
#: Up to so many nodes that several shards share are sent to every task; more are joined by a shuffle.
SENT_NODES = 500_000

_NODE = "struct<a: bigint, b: bigint>"
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SCHEMA = f"node {_NODE}, parent {_NODE}, depth bigint, conv_id bigint, parent_conv_id bigint, {', '.join(f'{c} bigint' for c in _SUMS)}, shared boolean, parent_shared boolean, ends array<bigint>"


def _paths(turns: DataFrame, conv: str, turn: str, role: str, text: str, also: DataFrame | None) -> DataFrame:
    """`conv` and `path`, the hashes and word counts of its turns in order after one zero for the root."""
    r, t = whole(role), whole(text)
    step = F.struct(
        F.col(turn).alias("turn"), r.alias("role"), F.shiftrightunsigned(F.xxhash64(r, t), 1).alias("a"), F.xxhash64(F.lit(1), t, r).alias("b"),
        F.size(words(t)).cast("bigint").alias("n"),
    )
    rows = turns.select(F.col(conv).cast("bigint").alias("conv"), step.alias("step"))
    if also is not None:
        rows = rows.unionByName(also.select(F.col(conv).cast("bigint").alias("conv")), allowMissingColumns=True)
    steps = rows.where("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("step")).alias("s"))
    numbers = lambda a, b, n: F.struct(a.alias("a"), b.alias("b"), n.alias("n"))
    zero = F.lit(0).cast("bigint")
    return steps.select("conv", F.concat(F.array(numbers(zero, zero, zero)), F.transform("s", lambda x: numbers(x["a"], x["b"], x["n"]))).alias("path"))


def _matrix(flat: np.ndarray, begin: np.ndarray, size: np.ndarray, start: int, width: int) -> np.ndarray:
    """Entries `start` and following of each list, one list a row, padded with -1."""
    at = start + np.arange(width)
    inside = at < size[:, None]
    return np.where(inside, flat[np.where(inside, begin[:, None] + at, 0)], -1)


def _sorted_lists(a: np.ndarray, b: np.ndarray, begin: np.ndarray, size: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the lists, a list before its extensions and equal ones by id, and how many entries each shares with the one before."""
    order = np.argsort(ids, kind="stable")
    starts = range(0, int(size.max()), WIDTH)
    for start in reversed(starts):  # the later entries first: each sort keeps the order among equals
        longer = size[order] > start
        rows = order[longer]
        width = min(WIDTH, int(size[rows].max()) - start)
        x, y = (_matrix(v, begin[rows], size[rows], start, width) for v in (a, b))
        keys = np.stack([y, x], axis=2).reshape(len(rows), -1).T.reshape(width, 2, -1)[::-1].reshape(2 * width, -1)
        order = np.concatenate([order[~longer], rows[np.lexsort(keys)]])
    shared = np.zeros(len(order), dtype=np.int64)
    tied = np.arange(1, len(order))
    for start in starts:
        tied = tied[(shared[tied] == start) & (np.minimum(size[order[tied]], size[order[tied - 1]]) > start)]
        if not len(tied):
            break
        rows, before = order[tied], order[tied - 1]
        width = min(WIDTH, int(size[rows].max()) - start)
        differ = np.zeros((len(tied), width), dtype=bool)
        for v in (a, b):
            differ |= _matrix(v, begin[rows], size[rows], start, width) != _matrix(v, begin[before], size[before], start, width)
        same = (~np.logical_or.accumulate(differ, axis=1)).sum(axis=1)
        shared[tied] = np.minimum(start + same, np.minimum(size[rows], size[before]))
    return order, shared


def shard_nodes(ids: np.ndarray, begin: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray, n: np.ndarray, before: int = 0, after: int = 0) -> pa.RecordBatch:
    """All nodes of some conversations, given as lists of turns that start at `begin` of `a`, `b` and `n`.

    `before` and `after` say how many entries the first and the last list share with the conversations that
    precede and follow these in order.  Sums of a node then add up over all shards that hold members of it.
    """
    order, shared = _sorted_lists(a, b, begin, size, ids)
    ids, begin, size = ids[order], begin[order], size[order]
    shared[0] = before
    rows = len(ids)
    # All entries in one line, list after list.
    row = np.repeat(np.arange(rows), size)
    first = np.cumsum(size) - size
    depth = np.arange(len(row)) - first[row]
    take = begin[row] + depth
    a, b, n = a[take], b[take], n[take]
    hashes = []
    for v, seed in ((a, 0x9E3779B97F4A7C15), (b, 0xC2B2AE3D27D4EB4F)):
        step = mixed(v.view(np.uint64) + (depth.astype(np.uint64) + np.uint64(1)) * np.uint64(seed))
        line = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(step)])
        hashes.append((line[1:] ^ line[first[row]]).view(np.int64))  # of the whole path up to here

    opens = depth >= shared[row]  # no conversation before this one has come here
    last = depth == size[row] - 1
    leaf = np.append(shared[1:], after) < size  # the next one neither equals nor extends it
    again = np.concatenate([[0], np.cumsum(np.where(opens, 0, n))])
    stop = (first + size)[row]
    sums = {
        "n_convs": np.ones(len(row), dtype=np.int64),
        "n_children": np.where(last, False, np.append(opens[1:], False)).astype(np.int64),
        "n_leaves": leaf[row].astype(np.int64),
        "saved_tokens": again[stop] - again[np.arange(len(row))],
    }
    outside = (row == 0) & (depth < before) | (row == rows - 1) & (depth < after)

    cells = np.argsort(depth, kind="stable")  # depth by depth; inside each, members of a node are neighbours
    starts = np.flatnonzero((opens | (row == 0))[cells])
    node = np.empty(len(row), dtype=np.int64)
    node[cells] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(cells))))
    head = cells[starts]
    parent = np.where(depth[head] > 0, node[head - 1], 0)
    top = depth[head] == 0
    conv = np.minimum.reduceat(ids[row][cells], starts)
    across = np.logical_or.reduceat(outside[cells], starts)
    ends = np.add.reduceat(last[cells].astype(np.int32), starts)
    path = [h[head] for h in hashes]
    pair = lambda x, y, mask=None: pa.StructArray.from_arrays([pa.array(x), pa.array(y)], names=["a", "b"], mask=mask)
    columns = {
        "node": pair(*path), "parent": pair(*(p[parent] for p in path), pa.array(top)), "depth": pa.array(depth[head]),
        "conv_id": pa.array(conv), "parent_conv_id": pa.array(conv[parent], mask=top),
        **{name: pa.array(np.add.reduceat(v[cells], starts)) for name, v in sums.items()},
        "shared": pa.array(across), "parent_shared": pa.array(across[parent] & ~top),
        "ends": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(ends)]).astype(np.int32)), pa.array(ids[row][cells][last[cells]])),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _common(x: list, y: list) -> int:
    """How many first entries two lists share."""
    return next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))


def prefix_trie(
    turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    also: DataFrame | None = None, shard_turns: int = 500_000,
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the conversations that end at each.

    Nodes have `node` and `parent` (128-bit names), `depth`, `conv_id` (their smallest member), `parent_conv_id`,
    `n_convs`, `n_children`, `n_leaves` (childless nodes from here on) and `saved_tokens`: over all nodes from
    here on, the words of their last turn times the members beside the first.  The root has no parent.

    The second table has `node`, `part` and `conv_ids`, rising lists of the conversations that have no further turn;
    a node with very many has several rows, to be read in the order of `part`.

    Turns go by `turn`, NULL first; equal ones by role, then by a hash of the text.  NULL roles and texts are
    read as empty.  Ids must be integers; turns without one are left out.  The ids in `also` count as conversations even
    without a turn.  Without any conversation both tables are empty.  One conversation must fit into a task, at 40
    bytes a turn; groups of equal or similar ones may have any size.
    """
    spark = turns.sparkSession
    ensure_checkpoint_dir(spark)
    paths = _paths(turns, conv, turn, role, text, also).checkpoint()
    total = paths.agg(F.sum(F.size("path"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // shard_turns))
    dealt = paths.repartitionByRange(shards, "path", "conv").withColumn("shard", F.spark_partition_id()).checkpoint()
    # Two conversations for each shard come to the driver: its first and its last.
    edge = F.struct("path", "conv")
    edges = dealt.groupBy("shard").agg(F.min(edge).alias("low"), F.max(edge).alias("high")).orderBy("shard").collect()
    common = [0, *(_common(x["high"]["path"], y["low"]["path"]) for x, y in zip(edges, edges[1:])), 0]
    borders = {e["shard"]: (common[i], common[i + 1]) for i, e in enumerate(edges)}

    def nodes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks() if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        lists = table.column("path").combine_chunks()
        flat = lists.flatten()
        size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        numbers = [flat.field(i).to_numpy(zero_copy_only=False) for i in range(3)]
        ids = table.column("conv").to_numpy()
        found = shard_nodes(ids, np.cumsum(size) - size, size, *numbers, *borders[table.column("shard")[0].as_py()])
        for start in range(0, len(found), 10_000):
            yield found.slice(start, 10_000)

    parts = dealt.mapInArrow(nodes_of, _SCHEMA).checkpoint()
    nodes = parts.drop("ends")
    joined = nodes.where("shared").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _SUMS]).checkpoint()
    top = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("_first"))
    if sum(common) <= SENT_NODES:  # no fewer than there are shared nodes
        top = F.broadcast(top)
    # A parent that several shards share may have its smallest member in another one.
    inner = nodes.where("not shared and not parent_shared").drop("shared", "parent_shared")
    border = nodes.where("not shared and parent_shared").drop("shared", "parent_shared", "parent_conv_id").unionByName(joined)
    border = border.join(top, "parent", "left").withColumnRenamed("_first", "parent_conv_id")
    ends = parts.where(F.size("ends") > 0).select("node", F.col("ends")[0].alias("part"), F.col("ends").alias("conv_ids"))
    return inner.unionByName(border), ends
