"""Applying an ordered insert/update/delete feed to a keyed table.

The feed carries a unique `seq` (repeated deliveries are identical rows with
the same seq) and full after-images.  Rules, in trigger order:

1. Repeated deliveries count once.  Inserts without a key get new keys above
   every key of the table and the feed, in seq order.
2. Inserts are derived (for example an age from the birth date) and then
   row-level checks run; a failing change is rejected with its reason.
3. Whether the key exists before a change is the outcome of its latest
   earlier insert or delete (an insert always leaves the key present,
   accepted or not, and a delete always leaves it absent), or, lacking one,
   whether the table has it.  That is one `last(..., ignorenulls)` over the
   key's earlier changes.  An insert on a present key is rejected as a
   duplicate; an update or delete of an absent key is ignored.
4. The image before an accepted change is the image of the key's previous
   accepted change, else the table row.  Updates may derive values from it.
5. The final row of a key is the image of its last accepted change, or
   nothing if that is a delete; keys without accepted changes keep their row.

The per-key scans run over the feed range-partitioned on (key, seq), so a
key with a very large number of changes is spread over many tasks (see
`operators.ordering.carry_last`).  The table is only touched through a semi
join on the feed's keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationmaster.operators.ordering import carry_last, positions, stage
from stationmaster.operators.rules import DELETE, DUPLICATE_KEY, INSERT, UPDATE

# New keys start here unless the data already reaches it, so numbers given
# to keyless inserts do not depend on how the feed is split into batches.
RESERVED_KEY_BASE = 1 << 62

ACCEPTED, REJECTED, IGNORED = "accepted", "rejected", "ignored"


@dataclass(frozen=True)
class ChangeSpec:
    """How one table takes changes."""

    key: str
    columns: tuple[str, ...]
    # Reason column for the change rows after insert derivation (NULL passes).
    row_reason: Callable[[], Column]
    # Derived columns of INSERT rows, computed before the checks.
    derive_insert: Callable[[], dict[str, Column]] | None = None
    # Derived columns of accepted UPDATE rows; may read the old image `_old`.
    derive_update: Callable[[], dict[str, Column]] | None = None
    number_keys: bool = False


@dataclass
class ChangeResult:
    state: DataFrame  # the table after the feed
    changes: DataFrame  # every distinct change: seq, op, key, status, reason, _old, _new, _base, changed_by, changed_at
    accepted: DataFrame
    rejected: DataFrame


def distinct_changes(feed: DataFrame) -> DataFrame:
    """Repeated deliveries (equal seq) count once."""
    return feed.dropDuplicates(["seq"])


def number_new_keys(feed: DataFrame, key: str, floor: Column | int, offset: int = 0) -> DataFrame:
    """Give keyless INSERTs the keys floor + offset, floor + offset + 1, ... in seq order."""
    keyless = (F.col("op") == INSERT) & F.col(key).isNull()
    todo = feed.where(keyless)
    done = feed.where(~F.coalesce(keyless, F.lit(False)))
    numbered = positions(todo, [F.col("seq").asc()]).withColumn(
        key, (F.lit(floor) + F.lit(offset) + F.col("_pos") - F.lit(1)).cast(T.LongType())
    ).drop("_pos")
    return done.unionByName(numbered)


def key_floor(table: DataFrame, feed: DataFrame, key: str) -> Column:
    """Smallest key usable for new rows: above every key of the table and the feed."""
    top = table.agg(F.max(key).alias("_t")).select("_t", feed.agg(F.max(key)).scalar().alias("_f")).first()
    m = max(top["_t"] or 0, top["_f"] or 0)
    return max(RESERVED_KEY_BASE, int(m) + 1)


def apply_changes(
    table: DataFrame,
    feed: DataFrame,
    spec: ChangeSpec,
    new_key_floor: int | None = None,
    new_key_offset: int = 0,
) -> ChangeResult:
    key, cols = spec.key, list(spec.columns)
    image_cols = [key] + cols
    f = distinct_changes(feed)
    if spec.number_keys:
        floor = new_key_floor if new_key_floor is not None else key_floor(table, f, key)
        f = number_new_keys(f, key, floor, new_key_offset)
    if spec.derive_insert is not None:
        f = _derive_inserts(f, spec.derive_insert, cols)
    f = f.withColumn("_reason", spec.row_reason())

    keys = f.where(F.col("_reason").isNull() & F.col(key).isNotNull()).select(key).distinct()
    base = table.join(keys, key, "left_semi").select(key, F.struct(*image_cols).alias("_base"))
    v = f.join(base, key, "left")

    # Rows in (key, seq) order over range partitions: a key with many changes spans many tasks.
    v = stage(v, [F.col(key).asc_nulls_first(), F.col("seq").asc()])
    valid = F.col("_reason").isNull()
    op = F.col("op")
    v = carry_last(v, key, {"_last_io": F.when(valid & op.isin(INSERT, DELETE), op)})
    last_io = F.col("_last_io")
    present = F.when(last_io.isNull(), F.col("_base").isNotNull()).otherwise(last_io == INSERT)
    v = v.withColumn("_present", present)
    status = (
        F.when(~valid, F.lit(REJECTED))
        .when(F.col(key).isNull(), F.lit(IGNORED))
        .when(op == INSERT, F.when(F.col("_present"), F.lit(REJECTED)).otherwise(F.lit(ACCEPTED)))
        .when(op.isin(UPDATE, DELETE), F.when(F.col("_present"), F.lit(ACCEPTED)).otherwise(F.lit(IGNORED)))
        .otherwise(F.lit(IGNORED))
    )
    v = v.withColumn("status", status).withColumn(
        "reject_reason",
        F.when(~valid, F.col("_reason")).when(F.col("status") == REJECTED, F.lit(DUPLICATE_KEY)),
    )
    ok = F.col("status") == ACCEPTED
    after = F.when(op == DELETE, F.lit(None)).otherwise(F.struct(*image_cols))
    v = carry_last(v, key, {"_prev": F.when(ok, F.struct(F.lit(True).alias("x"), after.alias("img")))})
    v = v.withColumn(
        "_old",
        F.when(op == INSERT, F.lit(None)).otherwise(
            F.when(F.col("_prev").isNull(), F.col("_base")).otherwise(F.col("_prev")["img"])
        ),
    )
    if spec.derive_update is not None:
        v = _derive_updates(v, spec.derive_update, cols)
    v = v.withColumn("_new", F.when(op == DELETE, F.lit(None)).otherwise(F.struct(*image_cols)))
    # The last accepted change of each key: an aggregate, joined back on the key.
    last_ok = v.where(ok & F.col(key).isNotNull()).groupBy(key).agg(F.max("seq").alias("_last_ok"))
    v = v.join(last_ok, key, "left").withColumn("_final", ok & (F.col("seq") == F.col("_last_ok")))

    changes = v.select(
        "seq", "op", key, "status", "reject_reason", "_old", "_new", "_base", "changed_by", "changed_at", "_final"
    )
    accepted = changes.where(F.col("status") == ACCEPTED)
    rejected = changes.where(F.col("status") == REJECTED).select("seq", "op", key, "reject_reason")
    final = accepted.where("_final")
    kept = table.join(final.select(key), key, "left_anti")
    state = kept.select(*image_cols).unionByName(
        final.where(F.col("_new").isNotNull()).select(*[F.col(f"_new.{c}").alias(c) for c in image_cols])
    )
    return ChangeResult(state=state, changes=changes, accepted=accepted, rejected=rejected)


def _derive_inserts(f: DataFrame, derive: Callable[[], dict[str, Column]], cols: list[str]) -> DataFrame:
    is_ins = F.col("op") == INSERT
    for c, e in derive().items():
        f = f.withColumn(c, F.when(is_ins, e).otherwise(F.col(c)))
    return f


def _derive_updates(v: DataFrame, derive: Callable[[], dict[str, Column]], cols: list[str]) -> DataFrame:
    is_upd = (F.col("op") == UPDATE) & (F.col("status") == ACCEPTED)
    for c, e in derive().items():
        v = v.withColumn(c, F.when(is_upd, e).otherwise(F.col(c)))
    return v
