"""Table upkeep: backups, clones, emptying, audit retention, compaction and layout.

All jobs work in place on the tables of a database (see `sources.catalog`), with the changes that feeds have
brought so far (see `plans.feeds`), and return a small report DataFrame.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationmaster.operators.changes import ACCEPTED
from stationmaster.operators.rules import DELETE, INSERT
from stationmaster.plans.feeds import FEEDS, ReservationTables
from stationmaster.sources.catalog import publish

CORE_TABLES = ("bookings", "passengers", "trains")

# Former index columns of each core table, in order.
CLUSTER_COLUMNS = {
    "bookings": ("booking_date", "total_amount"),
    "passengers": ("passenger_age", "train_id"),
    "trains": ("train_type", "train_name"),
}

TARGET_FILE_BYTES = 256 * 1024 * 1024


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def snapshot_tables(spark: SparkSession, db: str, as_of: dt.datetime, tables=CORE_TABLES) -> DataFrame:
    """Copy each table to <table>_backup_<yyyyMMdd_HHmmss>, one stamp for all; never overwrite a backup."""
    stamp = as_of.strftime("%Y%m%d_%H%M%S")
    names = {t: f"{t}_backup_{stamp}" for t in tables}
    taken = [n for n in names.values() if spark.catalog.tableExists(f"{db}.{n}")]
    if taken:
        raise RuntimeError(f"backup tables already exist: {', '.join(taken)}")
    rows = []
    for t, backup in names.items():
        ReservationTables(spark, db).read(t).write.mode("errorifexists").saveAsTable(f"{db}.{backup}")
        rows.append((t, backup, spark.table(f"{db}.{backup}").count()))
    return _report(spark, rows, "source_table string, backup_table string, row_count bigint")


def clone_table(spark: SparkSession, db: str, source: str, target: str) -> DataFrame:
    """Create `target` empty with the definition of `source`, then append all its rows."""
    spark.sql(f"CREATE TABLE {db}.{target} LIKE {db}.{source}")
    spark.table(f"{db}.{source}").write.insertInto(f"{db}.{target}")
    return spark.table(f"{db}.{target}")


def empty_tables(spark: SparkSession, db: str, tables=CORE_TABLES, kept=("audit_log",)) -> DataFrame:
    """Remove every row of `tables` (definitions stay, nothing is audited); `kept` is untouched.

    The numbering of new bookings starts again.
    """
    stored = ReservationTables(spark, db)
    rows = []
    for t in tables:
        rows.append([t, stored.read(t).count()])
    kept_before = [[t, stored.read(t).count()] for t in kept]
    stored.restart()
    for t in tables:
        publish(spark, db, t, spark.createDataFrame([], spark.table(f"{db}.{t}").schema))
    rows = [(t, n, stored.read(t).count()) for t, n in rows + kept_before]
    return _report(spark, rows, "table_name string, rows_before bigint, rows_after bigint")


def purge_audit_log(
    spark: SparkSession, db: str, as_of: dt.datetime, retention_days: int = 90, table: str = "audit_log"
) -> tuple[DataFrame, str]:
    """Keep audit rows with changed_at at or after midnight of as_of - days, or NULL.

    Returns the surviving rows (read back from the rewritten table) and a
    message with the deleted count.
    """
    deleted = _purge(ReservationTables(spark, db), as_of, retention_days, table)
    return spark.table(f"{db}.{table}"), f"Deleted {deleted} audit log records older than {retention_days} days"


def _purge(stored: ReservationTables, as_of: dt.datetime, retention_days: int, table: str = "audit_log") -> int:
    """Rewrite the audit log without its old rows; returns how many those were."""
    cutoff = dt.datetime.combine(as_of.date() - dt.timedelta(days=retention_days), dt.time())
    audit = stored.read(table)
    keep = F.col("changed_at").isNull() | (F.col("changed_at") >= F.lit(cutoff).cast(T.TimestampNTZType()))
    counts = audit.agg(F.count(F.lit(1)).alias("n"), F.count_if(keep).alias("kept")).first()
    if counts["kept"] < counts["n"]:
        stored.publish(table, audit.where(keep))
    return counts["n"] - counts["kept"]


def maintain_tables(
    stored: ReservationTables, passenger_feeds: Iterable[DataFrame], booking_feeds: Iterable[DataFrame],
    feed_as_of: dt.datetime, as_of: dt.datetime, retention_days: int = 90,
) -> DataFrame:
    """Apply the parts of both feeds to one set of tables, with a purge and a compaction after each part.

    All passenger changes come first.  Returns for each table its rows before, those added (accepted inserts and
    placeholders, or audit rows of accepted changes), those removed (deletions, or purged audit rows) and those left.
    """
    names = (*CORE_TABLES, "audit_log")
    before = {t: stored.read(t).count() for t in names}
    purged = 0
    steps = [(stored.apply_passengers, (part, feed_as_of)) for part in passenger_feeds]
    for apply, arguments in steps + [(stored.apply_bookings, (part,)) for part in booking_feeds]:
        apply(*arguments)
        purged += _purge(stored, as_of, retention_days)
        compact_tables(stored.spark, stored.db, names)
    done = {t: _accepted(stored, t) for t in ("bookings", "passengers")}
    new = {t: stored.placeholders(t).count() for t in ("passengers", "trains")}
    added = {"bookings": done["bookings"][INSERT], "passengers": done["passengers"][INSERT] + new["passengers"], "trains": new["trains"], "audit_log": done["bookings"].total()}
    removed = {"bookings": done["bookings"][DELETE], "passengers": done["passengers"][DELETE], "trains": 0, "audit_log": purged}
    rows = [(t, before[t], added[t], removed[t], stored.read(t).count()) for t in names]
    return _report(stored.spark, rows, "table_name string, rows_before bigint, rows_added bigint, rows_removed bigint, rows_after bigint")


def _accepted(stored: ReservationTables, table: str) -> Counter:
    """How many changes of each kind a table has taken."""
    taken = stored.outcomes(FEEDS[table]).where(F.col("status") == ACCEPTED)
    return Counter({r["op"]: r["count"] for r in taken.groupBy(F.col("sent.op").alias("op")).count().collect()})


def _table_bytes(spark: SparkSession, name: str) -> int:
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS NOSCAN")
    stats = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Statistics'").collect()
    if not stats:
        return 0
    return int(stats[0]["data_type"].split(" ")[0])


def compact_tables(
    spark: SparkSession, db: str, tables=CORE_TABLES + ("audit_log",), target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite each table into about size / target_bytes files; rows and schema unchanged.

    The file count comes from the catalog's size statistic.  Each task reads
    neighbouring pieces of the old files and writes them as one new file, so
    rows never pass through a shuffle, where they take several times their
    stored size.  Statistics are refreshed afterwards.
    """
    stored = ReservationTables(spark, db)
    rows = []
    for t in tables:
        name = f"{db}.{t}"
        files = max(1, math.ceil(_table_bytes(spark, name) / target_bytes))
        stored.publish(t, (stored.read(t) if t == "audit_log" else stored.own_rows(t)).coalesce(files))
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
        rows.append((t, stored.read(t).count()))
    return _report(spark, rows, "table_name string, row_count bigint")


def cluster_tables(
    spark: SparkSession, db: str, layout=CLUSTER_COLUMNS, target_bytes: int = TARGET_FILE_BYTES, min_files: int = 8
) -> DataFrame:
    """Rewrite each table range-partitioned and sorted by its index columns, NULLs first.

    Every file then covers a narrow, ordered range of the leading column, and
    its Parquet min/max statistics let a range or equality filter skip the
    other files' row groups.
    """
    stored = ReservationTables(spark, db)
    rows = []
    for t, cols in layout.items():
        name = f"{db}.{t}"
        files = max(min_files, math.ceil(_table_bytes(spark, name) / target_bytes))
        order = [F.col(c).asc_nulls_first() for c in cols]
        stored.publish(t, stored.own_rows(t).repartitionByRange(files, *order).sortWithinPartitions(*order))
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
        rows.append((t, ",".join(cols), spark.table(name).count()))
    return _report(spark, rows, "table_name string, cluster_columns string, row_count bigint")


def backup_reconciliation(spark: SparkSession, db: str, tables=("passengers", "trains")) -> DataFrame:
    """Copy each table to <table>_backup, then count all of them."""
    for t in tables:
        spark.table(f"{db}.{t}").write.mode("errorifexists").saveAsTable(f"{db}.{t}_backup")
    counted = []
    for name in list(tables) + [f"{t}_backup" for t in tables]:
        counted.append(
            spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).alias("record_count")).select(
                F.lit(name.upper()).alias("table_name"), "record_count"
            )
        )
    out = counted[0]
    for c in counted[1:]:
        out = out.unionByName(c)
    return out
