"""Column helpers with the semantics the reports need.

Every helper returns a built-in Spark expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text comparison that ignores case and accents but keeps spaces significant.
CI_AI = "UNICODE_CI_AI"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci_ai(c: str | Column) -> Column:
    """`c` under a case- and accent-insensitive collation."""
    return F.collate(col(c), CI_AI)


def text_equals(c: str | Column, value: str) -> Column:
    """Equality ignoring case and accents; NULL never matches."""
    return ci_ai(c) == F.lit(value)


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum of a money column, as decimal(20,2)."""
    return F.sum(col(c)).cast(T.DecimalType(20, 2))


def decimal_round(value: Column, places: int, precision: int) -> Column:
    """Round half away from zero and fix the decimal type."""
    return F.round(value, places).cast(T.DecimalType(precision, places))


def exact_mean(c: str | Column, places: int = 6, precision: int = 14) -> Column:
    """Mean of the non-NULL values, exactly rounded: sum / count."""
    c = col(c)
    return rounded_ratio(F.sum(c), F.count(c), places, precision)


def mean_from_parts(total: Column, n: Column, places: int = 6, precision: int = 14) -> Column:
    """Mean from an already aggregated sum and count of non-NULL values."""
    return rounded_ratio(total, n, places, precision)


def rounded_ratio(n: Column, d: Column, places: int, precision: int) -> Column:
    """n / d rounded half away from zero, once; NULL when d is 0.

    It divides whole numbers, so no digit is lost before the rounding.
    """
    whole = T.DecimalType(38, 0)
    unit = F.lit(Decimal(10) ** 6)  # both sides in millionths
    top = (F.abs(n.cast(T.DecimalType(24, 6)) * unit).cast(whole) * F.lit(2 * 10**places)).cast(whole)
    bottom = F.abs(d.cast(T.DecimalType(24, 6)) * unit).cast(whole)
    quotient = F.call_function("div", (top + bottom).cast(whole), (bottom * F.lit(2)).cast(whole))
    signed = F.when((n < 0) != (d < 0), -quotient).otherwise(quotient).cast(T.DecimalType(20, 0))
    return F.when(d != 0, (signed * F.lit(Decimal(1).scaleb(-places))).cast(T.DecimalType(precision, places)))


def pct_change(cur: Column, prev: Column, places: int = 2) -> Column:
    """(cur - prev) / prev * 100, exactly rounded; NULL when prev is 0."""
    exact = T.DecimalType(24, 4)
    return rounded_ratio((cur.cast(exact) - prev.cast(exact)) * F.lit(100), prev, places, 20)


def share_pct(part: Column, whole: Column, places: int = 2) -> Column:
    """part / whole * 100 as decimal(10,2), exactly rounded."""
    return rounded_ratio(part.cast(T.DecimalType(24, 4)) * F.lit(100), whole, places, 10)


def money_text(c: Column) -> Column:
    """A decimal amount with two places followed by ' $', e.g. '12.50 $'."""
    return F.concat(c.cast(T.DecimalType(20, 2)).cast("string"), F.lit(" $"))


def month_name(ts: Column) -> Column:
    """Full English month name, e.g. January."""
    return F.date_format(ts, "MMMM")


def day_name(ts: Column) -> Column:
    """Full English day name, e.g. Monday."""
    return F.date_format(ts, "EEEE")


def week_of_year_sunday(d: Column) -> Column:
    """Week number 0-53 with weeks starting on Sunday.

    Days before the first Sunday of the year are week 0.
    """
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def first_chars(c: str | Column, n: int) -> Column:
    """The first n Unicode code points of a string."""
    return F.substring(col(c), 1, n)


def capitalize_first(c: str | Column) -> Column:
    """Upper-case only the first character and lower-case the rest."""
    c = col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in whole seconds, signed."""
    return F.timestamp_diff("SECOND", start, end)
