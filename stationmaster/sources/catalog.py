"""Catalog tables whose files are never overwritten while someone may read them.

A table is registered with a LOCATION, which may be files that exist already.  Rewriting it (compaction, layout,
retention, emptying) writes the new rows to a new folder and then repoints the table with ALTER TABLE ... SET
LOCATION, so readers see either the old or the new folder.  Old folders stay in place for readers that still hold them.

Tables that grow by numbered batches are partitioned by `batch`.  A batch that is written again replaces its own
partition and nothing else.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def create_database(spark: SparkSession, db: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")


def database_location(spark: SparkSession, db: str) -> str:
    return spark.catalog.getDatabase(db).locationUri


def register(spark: SparkSession, db: str, table: str, schema: T.StructType, location: str) -> None:
    """Make the Parquet files at `location` the table `db.table`, without copying them."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {db}.{table} ({columns}) USING parquet LOCATION '{location}'")


def publish(spark: SparkSession, db: str, table: str, df: DataFrame, through: int | None = None) -> str:
    """Write `df` to a new folder and point `db.table` at it (creating the table if needed).

    `through` is the last batch of changes that the rows contain.  It is part of the folder's name, so it
    always holds for the rows that readers find there.
    """
    end = "" if through is None else f"-through-{through}"
    folder = f"{database_location(spark, db).rstrip('/')}/{table}/{uuid.uuid4().hex[:16]}{end}"
    df.write.parquet(folder)
    name = f"{db}.{table}"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{folder}'")
    return folder


def table_folder(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def published_through(spark: SparkSession, name: str) -> int:
    """The last batch of changes that a table's own rows contain, -1 for none."""
    found = re.search(r"-through-(\d+)$", table_folder(spark, name))
    return int(found[1]) if found else -1


def create_batches(spark: SparkSession, db: str, table: str, schema: T.StructType) -> None:
    """An empty table partitioned by `batch`, unless it exists."""
    if not spark.catalog.tableExists(f"{db}.{table}"):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {db}.{table} ({columns}, {BATCH} bigint) USING parquet PARTITIONED BY ({BATCH})")


def write_batch(df: DataFrame, name: str, batch: int) -> None:
    """Make `df` the rows of one batch; it must not read the same table, unless by a checkpoint."""
    spark = df.sparkSession
    rows = df.select([c for c in spark.table(name).columns if c != BATCH])
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({BATCH} = {int(batch)}) SELECT * FROM {{rows}}", rows=rows)


def last_batch(spark: SparkSession, name: str) -> int:
    """The highest batch number of a table, -1 without any."""
    return spark.table(name).agg(F.coalesce(F.max(BATCH), F.lit(-1))).first()[0]


def load_tables(spark: SparkSession, db: str, location: str, tables: dict[str, DataFrame]) -> None:
    """Create `db` at `location` and publish each DataFrame as a table of it."""
    create_database(spark, db, location)
    for name, df in tables.items():
        publish(spark, db, name, df)
