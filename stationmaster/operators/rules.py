"""Insert and update rules of the core tables, as transforms of whole batches.

A rule returns a reason column: the text of the first failing check, or NULL
when the row passes.  A check whose value is NULL passes, because the
comparison is not true.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationmaster.functions.expressions import seconds_between

INSERT, UPDATE, DELETE = "INSERT", "UPDATE", "DELETE"

# Reject reasons, in the order the checks run.
BAD_SCHEDULE = "bad schedule"
INVALID_AGE = "invalid age"
FUTURE_BIRTH = "future birth date"
PID_LENGTH = "passenger_id length"
NOT_POSITIVE = "amount not positive"
ABOVE_LIMIT = "amount above 10000"
DUPLICATE_KEY = "duplicate key"

AMOUNT_LIMIT = 10000
PASSENGER_ID_BYTES = 5


def first_failing(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check that is true, else NULL."""
    out = None
    for cond, reason in checks:
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out.otherwise(F.lit(None).cast("string"))


def travel_time() -> Column:
    """Duration = arrival - departure in seconds when both are set; otherwise the stored value stays."""
    return F.coalesce(seconds_between(F.col("departure_time"), F.col("arrival_time")), F.col("length_of_travel"))


def train_reason() -> Column:
    return first_failing((F.col("arrival_time") <= F.col("departure_time"), BAD_SCHEDULE))


def age_from_birth(dob: Column, as_of: dt.datetime) -> Column:
    """Current year minus birth year, ignoring the birthday."""
    return (F.lit(as_of.year) - F.year(dob)).cast(T.IntegerType())


def derived_age(as_of: dt.datetime) -> Column:
    """Age from the birth year when a birth date is set; otherwise the supplied age stays."""
    return F.when(F.col("passenger_dob").isNotNull(), age_from_birth(F.col("passenger_dob"), as_of)).otherwise(
        F.col("passenger_age")
    )


def refreshed_age(as_of: dt.datetime, old: Column) -> Column:
    """On update: recompute the age only when the new birth date is set and differs from the old one."""
    dob = F.col("passenger_dob")
    changed = dob.isNotNull() & ~dob.eqNullSafe(old["passenger_dob"])
    return F.when(changed, age_from_birth(dob, as_of)).otherwise(F.col("passenger_age"))


def passenger_reason(as_of: dt.datetime) -> Column:
    age = F.col("passenger_age")
    return first_failing(
        ((age < 0) | (age > 150), INVALID_AGE),
        (F.col("passenger_dob") > F.lit(as_of.date()), FUTURE_BIRTH),
    )


def booking_reason(is_insert: Column | None = None, checks_id: Column | None = None) -> Column:
    """passenger_id of other than 5 bytes, then amount <= 0, then amount > 10000.

    `checks_id` limits the id check and `is_insert` the amount checks to some
    rows (both default to all rows).
    """
    ins = F.lit(True) if is_insert is None else is_insert
    ids = F.lit(True) if checks_id is None else checks_id
    pid, amt = F.col("passenger_id"), F.col("total_amount")
    return first_failing(
        (ids & pid.isNotNull() & (F.octet_length(pid) != PASSENGER_ID_BYTES), PID_LENGTH),
        (ins & (amt <= 0), NOT_POSITIVE),
        (ins & (amt > AMOUNT_LIMIT), ABOVE_LIMIT),
    )


def placeholders(ids: DataFrame, column: str, parents: DataFrame, parent_key: str, schema: T.StructType) -> DataFrame:
    """Id-only parent rows for each distinct non-NULL id of `ids` missing from `parents`."""
    wanted = ids.select(F.col(column).alias(parent_key)).where(F.col(parent_key).isNotNull()).distinct()
    missing = wanted.join(parents.select(parent_key), parent_key, "left_anti")
    return missing.select(
        *[F.col(f.name) if f.name == parent_key else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
