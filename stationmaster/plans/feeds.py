"""Bookings and passengers kept current from change feeds, in ordinary tables of one database.

The core tables are stored as they were loaded.  What a feed does to them lies beside them, one row per change,
in a table partitioned by batch: the change as delivered, its outcome, the images before and after, and
whether it is the last one that counts for its key.  Everything else follows from these rows:

- the current rows of a table: for each changed key the image from its newest batch, else the stored row;
- quarantined changes and audit rows: the changes rejected and accepted;
- placeholder parents: ids that accepted changes refer to and that no parent has.  So they stand in until
  their passenger or train comes, and go when no change calls for them any more.

A batch reads only batches with lower numbers and replaces only its own partition.  So a batch that failed or
is delivered again gives the same tables, and readers find all of it or nothing.

`seq` tells in which order changes were made.  Those handled before are ignored.  One that comes after later
changes of its key had been handled isn't lost: all changes of that key are judged again, from the row that the key had
before the first of them, and the new outcomes take the place of the old ones.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationmaster import schemas
from stationmaster.operators import rules
from stationmaster.operators.audit import booking_image
from stationmaster.operators.changes import ACCEPTED, REJECTED, RESERVED_KEY_BASE, ChangeSpec, apply_changes
from stationmaster.operators.ordering import positions
from stationmaster.operators.rules import INSERT, UPDATE
from stationmaster.sources import catalog

BOOKING_COLUMNS = ("passenger_id", "booking_date", "total_amount")
PASSENGER_COLUMNS = ("passenger_fname", "passenger_lname", "passenger_dob", "passenger_age", "train_id")


def booking_spec() -> ChangeSpec:
    op = F.col("op")
    return ChangeSpec(
        key="booking_no",
        columns=BOOKING_COLUMNS,
        row_reason=lambda: rules.booking_reason(is_insert=op == INSERT, checks_id=op.isin(INSERT, UPDATE)),
        number_keys=True,
    )


def passenger_spec(as_of: dt.datetime) -> ChangeSpec:
    op = F.col("op")
    age = F.col("passenger_age")
    return ChangeSpec(
        key="passenger_id",
        columns=PASSENGER_COLUMNS,
        row_reason=lambda: rules.first_failing(
            ((op == INSERT) & ((age < 0) | (age > 150)), rules.INVALID_AGE),
            ((op == INSERT) & (F.col("passenger_dob") > F.lit(as_of.date())), rules.FUTURE_BIRTH),
        ),
        derive_insert=lambda: {"passenger_age": rules.derived_age(as_of)},
        derive_update=lambda: {"passenger_age": rules.refreshed_age(as_of, F.col("_old"))},
    )


@dataclass(frozen=True)
class Feed:
    """A change feed: the table it changes, the table of its outcomes, and the parent its rows refer to."""

    table: str
    log: str
    schema: T.StructType
    key: str
    reference: str
    parent: str

    @property
    def log_schema(self) -> T.StructType:
        row = schemas.TABLES[self.table]
        sent = T.StructType([f for f in self.schema.fields if f.name != "seq"])
        fields = [("seq", T.LongType()), (self.key, row[self.key].dataType), ("status", T.StringType()), ("reject_reason", T.StringType()),
                  ("sent", sent), ("old", row), ("new", row), ("before", row), ("final", T.BooleanType()), ("audit_id", T.LongType())]
        return T.StructType([T.StructField(*f) for f in fields])


BOOKINGS = Feed("bookings", "booking_outcomes", schemas.BOOKING_CHANGES, "booking_no", "passenger_id", "passengers")
PASSENGERS = Feed("passengers", "passenger_outcomes", schemas.PASSENGER_CHANGES, "passenger_id", "train_id", "trains")
FEEDS = {f.table: f for f in (BOOKINGS, PASSENGERS)}


class ReservationTables:
    """The core tables in the database `db`, with the changes applied to them so far."""

    def __init__(self, spark: SparkSession, db: str):
        self.spark, self.db = spark, db

    @classmethod
    def create(cls, spark: SparkSession, db: str, location: str, paths: dict[str, str]) -> ReservationTables:
        """A new database over existing Parquet files, which are read in place and never changed."""
        catalog.create_database(spark, db, location)
        for table, path in paths.items():
            catalog.register(spark, db, table, schemas.TABLES[table], path)
        for feed in FEEDS.values():
            catalog.create_batches(spark, db, feed.log, feed.log_schema)
        return cls(spark, db)

    def stored(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.db}.{table}")

    def outcomes(self, feed: Feed) -> DataFrame:
        """The valid outcome of every change handled so far: the one from the newest batch that judged it."""
        return _newest(self.stored(feed.log))

    def _changes(self, feed: Feed | None, table: str) -> DataFrame | None:
        """The outcomes that the stored rows of `table` don't contain yet; None if the database takes no changes."""
        if feed is None or not self.spark.catalog.tableExists(f"{self.db}.{feed.log}"):
            return None
        return self.stored(feed.log).where(F.col("batch") > catalog.published_through(self.spark, f"{self.db}.{table}"))

    # -- current rows -------------------------------------------------------------

    def own_rows(self, table: str, before: int | None = None) -> DataFrame:
        """A table after its feed's changes (of batches lower than `before`), without placeholders."""
        rows, feed = self.stored(table), FEEDS.get(table)
        changed = self._changes(feed, table)
        if changed is None:
            return rows
        if before is not None:
            changed = changed.where(F.col("batch") < before)
        newest = changed.where("final").groupBy(feed.key).agg(F.max_by("new", "batch").alias("_new"))
        kept = rows.join(newest.select(feed.key), feed.key, "left_anti").select(rows.columns)
        return kept.unionByName(newest.where("_new is not null").select("_new.*"))

    def placeholders(self, table: str) -> DataFrame:
        """Rows with nothing but an id for parents that accepted changes refer to and that are missing."""
        feed = next((f for f in FEEDS.values() if f.parent == table), None)
        if self._changes(feed, table) is None:
            return self.stored(table).where(F.lit(False))
        old, new = F.col(f"old.{feed.reference}"), F.col(f"new.{feed.reference}")
        moved = (F.col("sent.op") == INSERT) | ((F.col("sent.op") == UPDATE) & old.isNotNull() & (new != old))
        wanted = self.outcomes(feed).where((F.col("status") == ACCEPTED) & moved).select(new.alias("id"))
        rows = self.own_rows(table)
        return rules.placeholders(wanted, "id", rows, rows.columns[0], schemas.TABLES[table])

    def audit_rows(self) -> DataFrame:
        """One row for every accepted booking change, with its seq."""
        return self.outcomes(BOOKINGS).where(F.col("status") == ACCEPTED).select(
            "seq",
            "audit_id",
            F.lit("BOOKINGS").alias("table_name"),
            F.col("sent.op").alias("operation_type"),
            F.col("booking_no").cast("string").alias("record_id"),
            booking_image(F.col("old")).alias("old_values"),
            booking_image(F.col("new")).alias("new_values"),
            "sent.changed_by",
            "sent.changed_at",
            F.lit(None).cast("string").alias("ip_address"),
            F.lit(None).cast("string").alias("user_agent"),
            "batch",
        )

    def audit_log(self) -> DataFrame:
        """The stored audit rows and those of later batches; rows whose change was judged again since are replaced."""
        stored, through = self.stored("audit_log"), catalog.published_through(self.spark, f"{self.db}.audit_log")
        if self._changes(BOOKINGS, "audit_log") is None:
            return stored
        if through >= 0:
            log = self.stored(BOOKINGS.log)
            later = log.where(F.col("batch") > through).select("seq")
            stored = stored.join(log.where(F.col("batch") <= through).join(later, "seq", "left_semi").select("audit_id"), "audit_id", "left_anti")
        return stored.unionByName(self.audit_rows().where(F.col("batch") > through).drop("seq", "batch"))

    def rejects(self, feed: Feed) -> DataFrame:
        """The quarantine: rejected changes as they were delivered, each with the first rule it breaks."""
        return self.outcomes(feed).where(F.col("status") == REJECTED).select("seq", "sent.*", "reject_reason")

    def report(self, feed: Feed) -> DataFrame:
        """What became of every change: applied, ignored for want of its row, or the rule it breaks."""
        outcome = F.when(F.col("status") == ACCEPTED, "applied").otherwise(F.coalesce("reject_reason", "status"))
        return self.outcomes(feed).select("seq", "sent.op", F.col(f"sent.{feed.key}").alias(feed.key), outcome.alias("outcome"))

    def read(self, table: str) -> DataFrame:
        """The current rows of a core table."""
        if table == "audit_log":
            return self.audit_log()
        return self.own_rows(table).unionByName(self.placeholders(table))

    def publish(self, table: str, rows: DataFrame) -> None:
        """Make `rows`, derived from the current ones, the stored rows.

        Placeholders stay out of them, since the changes that call for them are kept.
        """
        feed = BOOKINGS if table == "audit_log" else FEEDS.get(table)
        takes_changes = self._changes(feed, table) is not None
        catalog.publish(self.spark, self.db, table, rows, catalog.last_batch(self.spark, f"{self.db}.{feed.log}") if takes_changes else None)

    def restart(self) -> None:
        """Forget all changes handled so far, as after emptying the tables; the audit log keeps its rows.

        Numbering starts again.  The old outcomes stay in tables of another name.
        """
        if self._changes(BOOKINGS, "bookings") is None:
            return
        catalog.publish(self.spark, self.db, "audit_log", self.audit_log())
        for feed in FEEDS.values():
            self.spark.sql(f"ALTER TABLE {self.db}.{feed.log} RENAME TO {self.db}.{feed.log}_{uuid.uuid4().hex[:8]}")
            catalog.create_batches(self.spark, self.db, feed.log, feed.log_schema)

    # -- changes --------------------------------------------------------------------

    def apply_bookings(self, changes: DataFrame, batch: int | None = None) -> bool:
        return self._apply(BOOKINGS, booking_spec(), changes, batch)

    def apply_passengers(self, changes: DataFrame, as_of: dt.datetime, batch: int | None = None) -> bool:
        return self._apply(PASSENGERS, passenger_spec(as_of), changes, batch)

    def _apply(self, feed: Feed, spec: ChangeSpec, changes: DataFrame, batch: int | None) -> bool:
        """Handle the changes of one batch; returns False when all had been handled before."""
        name = f"{self.db}.{feed.log}"
        if batch is None:
            batch = catalog.last_batch(self.spark, name) + 1
        if batch <= catalog.published_through(self.spark, f"{self.db}.{feed.table}"):
            return False
        past = self.spark.table(name).where(F.col("batch") < batch)
        todo = changes.select(feed.schema.fieldNames()).dropDuplicates(["seq"])
        if seen := not past.isEmpty():
            todo = todo.join(past.select("seq"), "seq", "left_anti")
        todo = todo.checkpoint(eager=True)
        if todo.isEmpty():
            return False
        rows = known = self.own_rows(feed.table, before=batch) if seen else self.stored(feed.table)
        asked, again = todo, False
        if seen:  # keys of which a later change was handled already
            first = todo.groupBy(feed.key).agg(F.min("seq").alias("_first"))
            late = past.join(first, feed.key).where("seq > _first").select(feed.key).distinct().checkpoint(eager=True)
            again = not late.isEmpty()
        if again:
            earlier = past.join(late, feed.key, "left_semi")
            origin = earlier.groupBy(feed.key).agg(F.min_by("before", "batch").alias("_row")).where("_row is not null").select("_row.*")
            rows = known.join(late, feed.key, "left_anti").unionByName(origin)
            asked = todo.unionByName(_newest(earlier).select("seq", "sent.*")).checkpoint(eager=True)
        judged = apply_changes(rows, asked, spec, self._next_key(feed, past, todo) if spec.number_keys else None).changes
        out = judged.select(
            "seq", feed.key, "status", "reject_reason", F.col("_old").alias("old"), F.col("_new").alias("new"), F.col("_base").alias("before"), F.col("_final").alias("final")
        )
        if again:
            now = known.join(late, feed.key, "left_semi")
            now = late.join(now.select(feed.key, F.struct(*now.columns).alias("_row")), feed.key, "left").withColumn("_late", F.lit(True))
            out = out.join(now, feed.key, "left").withColumn("before", F.when(F.col("_late"), F.col("_row")).otherwise(F.col("before")))
        sent = asked.select("seq", F.struct([c for c in asked.columns if c != "seq"]).alias("sent"))
        out = out.join(sent, "seq").withColumn("audit_id", F.lit(None).cast("bigint")).select(feed.log_schema.fieldNames())
        if feed is BOOKINGS:
            out = self._numbered(out, past)
        catalog.write_batch(out, name, batch)
        return True

    def _next_key(self, feed: Feed, past: DataFrame, todo: DataFrame) -> int:
        """A key above those of the table, of all changes and of all rows numbered before.

        It starts from a reserved range, so that numbers don't depend on how the feed is cut into batches.
        """
        if todo.where((F.col("op") == INSERT) & F.col(feed.key).isNull()).isEmpty():
            return RESERVED_KEY_BASE
        tops = [df.agg(F.max(feed.key)).first()[0] for df in (self.stored(feed.table), past, todo)]
        return max([RESERVED_KEY_BASE, *(t + 1 for t in tops if t is not None)])

    def _numbered(self, out: DataFrame, past: DataFrame) -> DataFrame:
        """Audit ids for the accepted changes, in the order of their seq, above all given before."""
        top = past.agg(F.max("audit_id")).first()[0]
        if top is None:
            top = self.stored("audit_log").agg(F.coalesce(F.max("audit_id"), F.lit(0))).first()[0]
        out = out.checkpoint(eager=True)
        accepted = positions(out.where(F.col("status") == ACCEPTED), [F.col("seq").asc()])
        accepted = accepted.withColumn("audit_id", F.lit(top) + F.col("_pos")).select(out.columns)
        return out.where(F.col("status") != ACCEPTED).unionByName(accepted)


def _newest(log: DataFrame) -> DataFrame:
    """For each seq the row of its newest batch.

    Few changes are ever judged again.  Without any, the log is its own answer, and its wide rows need not move.
    """
    if log.groupBy("seq").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
        return log
    rest = [c for c in log.columns if c != "seq"]
    return log.groupBy("seq").agg(F.max_by(F.struct(*rest), "batch").alias("_row")).select("seq", "_row.*")
