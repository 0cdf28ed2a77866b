"""Passenger listings, name formatting and passenger search."""

from __future__ import annotations

import json
import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationmaster.functions import bands
from stationmaster.functions.expressions import (
    capitalize_first,
    ci_ai,
    exact_mean,
    first_chars,
    text_equals,
)
from stationmaster.operators.relational import split_join
from stationmaster.plans.duck import ci, int_ratio

PASSENGER_COLUMNS = [
    "passenger_id",
    "passenger_fname",
    "passenger_lname",
    "passenger_dob",
    "passenger_age",
    "train_id",
]


def first_name_prefix(p: DataFrame, prefix: str = "A") -> DataFrame:
    """Passengers whose first name starts with `prefix`, ignoring case and accents."""
    return p.where(ci_ai("passenger_fname").startswith(prefix))


FIRST_NAME_PREFIX_SQL = f"SELECT * FROM passengers WHERE {ci('passenger_fname')} LIKE 'a%'"


def passengers_at_ages(p: DataFrame, ages=(25, 30, 35)) -> DataFrame:
    """Passengers whose stored age is one of `ages`."""
    return p.where(F.col("passenger_age").isin(*ages))


PASSENGERS_AT_AGES_SQL = "SELECT * FROM passengers WHERE passenger_age IN (25, 30, 35)"


def age_category(p: DataFrame) -> DataFrame:
    """Minor, Adult or Senior by stored age (NULL is Senior)."""
    return p.select(
        "passenger_id", "passenger_fname", "passenger_age", bands.age3("passenger_age").alias("age_category")
    )


AGE_CATEGORY_SQL = """
SELECT passenger_id, passenger_fname, passenger_age,
       CASE WHEN passenger_age < 18 THEN 'Minor' WHEN passenger_age < 65 THEN 'Adult' ELSE 'Senior' END AS age_category
FROM passengers
"""


def age_status(p: DataFrame) -> DataFrame:
    """Adult from 18 on, otherwise Minor (NULL is Minor)."""
    return p.select(
        "passenger_id",
        "passenger_fname",
        F.when(F.col("passenger_age") >= 18, "Adult").otherwise("Minor").alias("age_status"),
    )


AGE_STATUS_SQL = """
SELECT passenger_id, passenger_fname, CASE WHEN passenger_age >= 18 THEN 'Adult' ELSE 'Minor' END AS age_status
FROM passengers
"""


def name_groups(p: DataFrame) -> DataFrame:
    """Alphabetical bands by the ASCII first letter of the first name."""
    first = F.upper(F.substring("passenger_fname", 1, 1))
    return (
        p.where(F.col("passenger_fname").rlike("^[A-Za-z]"))
        .select(
            "passenger_id", "passenger_fname", "passenger_lname", bands.name_group(first).alias("name_group")
        )
        .orderBy("name_group", "passenger_fname")
    )


NAME_GROUPS_SQL = """
SELECT passenger_id, passenger_fname, passenger_lname,
       CASE WHEN upper(substring(passenger_fname, 1, 1)) BETWEEN 'A' AND 'D' THEN 'Group A-D'
            WHEN upper(substring(passenger_fname, 1, 1)) BETWEEN 'E' AND 'H' THEN 'Group E-H'
            WHEN upper(substring(passenger_fname, 1, 1)) BETWEEN 'I' AND 'M' THEN 'Group I-M'
            WHEN upper(substring(passenger_fname, 1, 1)) BETWEEN 'N' AND 'R' THEN 'Group N-R'
            ELSE 'Group S-Z' END AS name_group
FROM passengers WHERE regexp_matches(passenger_fname, '^[A-Za-z]') ORDER BY 4, 2
"""


def name_prefixes(p: DataFrame, n: int = 2) -> DataFrame:
    """First n characters of each name."""
    return p.select(
        "passenger_id",
        first_chars("passenger_fname", n).alias("fname_initials"),
        first_chars("passenger_lname", n).alias("lname_initials"),
    )


NAME_PREFIXES_SQL = """
SELECT passenger_id, substring(passenger_fname, 1, 2) AS fname_initials, substring(passenger_lname, 1, 2) AS lname_initials
FROM passengers
"""


def name_forms(p: DataFrame) -> DataFrame:
    """Full name, upper-cased first name and lower-cased last name."""
    return p.select(
        "passenger_id",
        F.concat("passenger_fname", F.lit(" "), "passenger_lname").alias("full_name"),
        F.upper("passenger_fname").alias("fname_upper"),
        F.lower("passenger_lname").alias("lname_lower"),
    )


NAME_FORMS_SQL = """
SELECT passenger_id, passenger_fname || ' ' || passenger_lname AS full_name, upper(passenger_fname) AS fname_upper,
       lower(passenger_lname) AS lname_lower FROM passengers
"""


def format_names(p: DataFrame) -> DataFrame:
    """Display name with only each field's first character capitalized, initials, byte length."""
    f, l = F.col("passenger_fname"), F.col("passenger_lname")
    return p.select(
        "passenger_id",
        "passenger_fname",
        "passenger_lname",
        F.concat(capitalize_first(f), F.lit(" "), capitalize_first(l)).alias("formatted_name"),
        F.concat(F.substring(f, 1, 1), F.lit("."), F.substring(l, 1, 1), F.lit(".")).alias("initials"),
        (F.octet_length(f) + F.octet_length(l)).cast("int").alias("name_length"),
    )


FORMAT_NAMES_SQL = """
SELECT passenger_id, passenger_fname, passenger_lname,
       upper(substring(passenger_fname, 1, 1)) || lower(substring(passenger_fname, 2)) || ' ' ||
       upper(substring(passenger_lname, 1, 1)) || lower(substring(passenger_lname, 2)) AS formatted_name,
       substring(passenger_fname, 1, 1) || '.' || substring(passenger_lname, 1, 1) || '.' AS initials,
       (octet_length(encode(passenger_fname)) + octet_length(encode(passenger_lname)))::INT AS name_length
FROM passengers
"""


def age_vs_average(p: DataFrame) -> DataFrame:
    """Each passenger's age beside the mean of all stored ages (4 places)."""
    mean = p.agg(exact_mean("passenger_age", 4, 14)).scalar()
    return p.select("passenger_id", "passenger_fname", "passenger_age", mean.alias("avg_age"))


AGE_VS_AVERAGE_SQL = f"""
SELECT passenger_id, passenger_fname, passenger_age,
       (SELECT {int_ratio('sum(passenger_age)', 'count(passenger_age)', 4)} FROM passengers) AS avg_age
FROM passengers
"""


def _text_match(c: str, text: str):
    """Whether `c` contains `text` ignoring case and accents; % and _ in `text` are wildcards.

    LIKE takes no collation.  So each letter of the text replaces whatever equals it under the
    collation, on both sides, and the results are compared as they are.
    """
    text = unicodedata.normalize("NFC", text)
    name, pattern = F.col(c), F.lit(text.replace("\\", "\\\\"))
    for letter in sorted({x for x in text if x.isalpha()}):
        name, pattern = (F.replace(ci_ai(x), F.lit(letter), F.lit(letter)) for x in (name, pattern))
    name, pattern = (F.collate(x, "UTF8_BINARY") for x in (name, pattern))
    return F.like(name, F.concat(F.lit("%"), pattern, F.lit("%")))


def search_passengers(b: DataFrame, p: DataFrame, t: DataFrame, criteria: str | dict) -> DataFrame:
    """Passengers matching optional criteria, one row per booking (or one without).

    Keys: first_name, last_name (substring), min_age, max_age (inclusive) and
    train_type (equal); missing keys and JSON null are ignored.  Values become
    literals of Column predicates, never SQL text.  The outer join to bookings
    is written as an inner join plus an anti join so that a passenger with a
    very large share of the bookings does not pin one task.
    """
    c = json.loads(criteria) if isinstance(criteria, str) else dict(criteria)
    pp = p
    if c.get("first_name") is not None:
        pp = pp.where(_text_match("passenger_fname", str(c["first_name"])))
    if c.get("last_name") is not None:
        pp = pp.where(_text_match("passenger_lname", str(c["last_name"])))
    if c.get("min_age") is not None:
        pp = pp.where(F.col("passenger_age") >= int(c["min_age"]))
    if c.get("max_age") is not None:
        pp = pp.where(F.col("passenger_age") <= int(c["max_age"]))
    tt = t.select("train_id", "train_name", "train_type")
    if c.get("train_type") is not None:
        tt = tt.where(text_equals("train_type", str(c["train_type"])))
        pt = pp.join(tt, "train_id")
    else:
        pt = pp.join(tt, "train_id", "left")
    pt = pt.select(*PASSENGER_COLUMNS, "train_name")
    bb = b.select("passenger_id", "total_amount", "booking_date")
    matched = split_join(bb, pt, "passenger_id")
    without = pt.join(bb.select("passenger_id").distinct(), "passenger_id", "left_anti").select(
        *pt.columns,
        F.lit(None).cast(T.DecimalType(10, 2)).alias("total_amount"),
        F.lit(None).cast(T.TimestampNTZType()).alias("booking_date"),
    )
    cols = PASSENGER_COLUMNS + ["total_amount", "booking_date", "train_name"]
    return (
        matched.select(*cols)
        .unionByName(without.select(*cols))
        .orderBy("passenger_lname", "passenger_fname")
    )


SEARCH_PASSENGERS_CRITERIA = '{"first_name": "adela", "min_age": 25, "max_age": 45, "train_type": "Express"}'

SEARCH_PASSENGERS_SQL = f"""
SELECT p.*, b.total_amount, b.booking_date, t.train_name
FROM passengers p LEFT JOIN bookings b ON b.passenger_id = p.passenger_id LEFT JOIN trains t ON p.train_id = t.train_id
WHERE {ci('p.passenger_fname')} LIKE '%adela%' AND p.passenger_age BETWEEN 25 AND 45
  AND {ci('t.train_type')} = 'express'
ORDER BY p.passenger_lname, p.passenger_fname
"""
