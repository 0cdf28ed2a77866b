"""The core tables as they are declared: typed and empty at first, with widths, foreign keys and default times.

Raw rows are loaded under these constraints.  What is stored is the largest set of rows that keeps all of them;
every other row goes to the table `set_aside` with the first constraint that it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationmaster import schemas
from stationmaster.operators.rules import PASSENGER_ID_BYTES, PID_LENGTH, first_failing
from stationmaster.sources import catalog

#: Loaded in this order, so that parents come first.
TABLES = ("trains", "passengers", "bookings", "routes", "audit_log")

#: Most characters of the text columns.
WIDTHS = {
    "trains": {"train_id": 40, "train_name": 80, "train_type": 50, "first_station": 70, "last_station": 70},
    "passengers": {"passenger_id": 40, "passenger_fname": 80, "passenger_lname": 80, "train_id": 40},
    "bookings": {"passenger_id": 40},
    "routes": {"route_name": 100},
    "audit_log": {"table_name": 50, "operation_type": 10, "record_id": 100, "changed_by": 100, "ip_address": 45},
}
#: Columns that take the time of the insert when it leaves them out.
DEFAULT_NOW = {"bookings": "booking_date", "audit_log": "changed_at"}

WIDTH, FOREIGN_KEY = "width", "foreign key"


def create_declared_tables(spark: SparkSession, db: str, location: str) -> None:
    """A new database with the five tables, all empty."""
    catalog.create_database(spark, db, location)
    for table in TABLES:
        columns = []
        for field in schemas.TABLES[table].fields:
            width = WIDTHS[table].get(field.name)
            kind = f"varchar({width})" if width else field.dataType.simpleString()
            default = " DEFAULT localtimestamp()" if DEFAULT_NOW.get(table) == field.name else ""
            columns.append(f"`{field.name}` {kind}{default}")
        spark.sql(f"CREATE TABLE {db}.{table} ({', '.join(columns)}) USING parquet")
    spark.sql(f"CREATE TABLE {db}.set_aside (table_name string, record_key string, reason string, record string) USING parquet")


def _own_reason(table: str) -> Column:
    """The first constraint that a row breaks by itself, NULL for none."""
    too_wide = F.lit(False)
    for column, width in WIDTHS[table].items():
        too_wide = too_wide | F.coalesce(F.length(column) > width, F.lit(False))
    checks = [(too_wide, WIDTH)]
    if table == "bookings":
        checks.append((F.octet_length("passenger_id") != PASSENGER_ID_BYTES, PID_LENGTH))
    return first_failing(*checks)


def _refer(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """`rows` with the reason for those that aren't set aside yet and whose `column` names no row of `parents`."""
    known = parents.toDF("_id").distinct().withColumn("_known", F.lit(True))
    found = rows.join(known, rows[column] == known["_id"], "left")
    missing = F.col(column).isNotNull() & F.col("_known").isNull()
    return found.withColumn("_reason", F.coalesce("_reason", F.when(missing, FOREIGN_KEY))).drop("_id", "_known")


def lost_keys(links: DataFrame) -> DataFrame:
    """Keys of which no row can be stored, given all (`id`, `parent`) links that rows would make.

    A row needs a stored parent, unless its parent is NULL.  So whatever hangs below a missing parent is lost,
    but a closed circle holds itself.  Each turn doubles the distance over which a loss is passed down, so
    there are about log2(depth) turns.  A key with several parents is lost once all of these are.
    """
    links = links.distinct().checkpoint()
    several = links.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id").checkpoint()
    lost = links.select(F.col("parent").alias("id")).where("id is not null").join(links.select("id"), "id", "left_anti").distinct().checkpoint()
    while True:
        # `up` leads from each key to an ancestor; keys with several parents are the end of every way.
        up = links.where("parent is not null").join(several, "id", "left_anti").checkpoint()
        size = lost.count()
        while True:
            more = up.join(lost.withColumnRenamed("id", "parent"), "parent", "left_semi").select("id")
            lost = lost.union(more).distinct().checkpoint()
            if lost.count() == size:
                break
            size = lost.count()
            # Each way leads twice as far.  One that can't go on stops for good, unless it stands before a loss.
            up = up.join(lost, "id", "left_anti")
            step = up.alias("a").join(up.alias("b"), F.expr("a.parent = b.id"), "left").select("a.id", "a.parent", F.col("b.parent").alias("next")).checkpoint()
            stuck = step.where("next is null").drop("next").join(lost.withColumnRenamed("id", "parent"), "parent", "left_semi")
            up = step.where("next is not null").select("id", F.col("next").alias("parent")).unionByName(stuck)
        fate = links.join(several, "id", "left_semi").join(lost.select(F.col("id").alias("parent"), F.lit(1).alias("gone")), "parent", "left")
        gone = fate.groupBy("id").agg(F.count("gone").alias("gone"), F.count(F.lit(1)).alias("n")).where("gone = n").select("id")
        gone = gone.join(lost, "id", "left_anti").checkpoint()
        if gone.isEmpty():
            return lost
        lost = lost.union(gone).checkpoint()


def load_declared_tables(spark: SparkSession, db: str, location: str, raw: dict[str, DataFrame]) -> DataFrame:
    """Create the tables in a new database and load the raw rows.

    Returns `table_name`, `record_key` (the table's first column as text) and `reason` of each row set aside.
    NULL keeps every constraint.  Rows may repeat; equal keys are no breach.
    """
    create_declared_tables(spark, db, location)
    for table in TABLES:
        rows = raw[table].withColumn("_reason", _own_reason(table))
        if table == "passengers":
            rows = _refer(rows, "train_id", spark.table(f"{db}.trains").select("train_id"))
        if table == "routes":
            able = rows.where("_reason is null").select(F.col("route_id").alias("id"), F.col("parent_route_id").alias("parent"))
            rows = _refer(rows, "parent_route_id", able.select("id").distinct().join(lost_keys(able), "id", "left_anti"))
        rows = rows.checkpoint()
        rows.where("_reason is null").drop("_reason").write.insertInto(f"{db}.{table}")
        aside = rows.where("_reason is not null")
        columns = schemas.TABLES[table].fieldNames()
        aside.select(F.lit(table), F.col(columns[0]).cast(T.StringType()), "_reason", F.to_json(F.struct(*columns))).write.insertInto(f"{db}.set_aside")
    return spark.table(f"{db}.set_aside").drop("record")
