"""Classification bands used by the reports.

The first matching rule wins.  A NULL input falls through to the last label
unless a band says otherwise, because each comparison with NULL is false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationmaster.functions.expressions import ci_ai, col


def age3(age: str | Column) -> Column:
    """Minor below 18, Adult below 65, else Senior (NULL too)."""
    a = col(age)
    return F.when(a < 18, "Minor").when(a < 65, "Adult").otherwise("Senior")


def age4(age: str | Column) -> Column:
    """Kids up to 12, Teenagers 13-21, Adults 22-64, Elders from 65; NULL stays NULL."""
    a = col(age)
    return (
        F.when(a <= 12, "Kids")
        .when(a.between(13, 21), "Teenagers")
        .when(a.between(22, 64), "Adults")
        .when(a >= 65, "Elders")
    )


def age5(age: str | Column) -> Column:
    """Minor, Young Adult 18-25, Adult 26-40, Middle Age 41-60, else Senior."""
    a = col(age)
    return (
        F.when(a < 18, "Minor")
        .when(a.between(18, 25), "Young Adult")
        .when(a.between(26, 40), "Adult")
        .when(a.between(41, 60), "Middle Age")
        .otherwise("Senior")
    )


def spending(amount: str | Column) -> Column:
    """Budget below 100, Standard below 300, Premium below 500, else Luxury."""
    m = col(amount)
    return (
        F.when(m < 100, "Budget")
        .when(m < 300, "Standard")
        .when(m < 500, "Premium")
        .otherwise("Luxury")
    )


def traveler_profile(age: str | Column, amount: str | Column) -> Column:
    a, m = col(age), col(amount)
    return (
        F.when((a < 18) & (m < 100), "Young Budget Traveler")
        .when((a >= 65) & (m > 300), "Senior Premium Traveler")
        .when(a.between(25, 40) & (m > 200), "Professional Traveler")
        .otherwise("Regular Traveler")
    )


def journey(seconds: str | Column) -> Column:
    """Short up to 2 h, Medium up to 6 h, else (NULL too) Long Journey."""
    s = col(seconds)
    return (
        F.when(s <= 7200, "Short Journey")
        .when(s <= 21600, "Medium Journey")
        .otherwise("Long Journey")
    )


def route_type(first: str | Column, last: str | Column) -> Column:
    f, l = ci_ai(first), ci_ai(last)
    central = f.contains("Central") | l.contains("Central")
    airport = f.contains("Airport") | l.contains("Airport")
    return (
        F.when(F.coalesce(central, F.lit(False)), "Central Station Route")
        .when(F.coalesce(airport, F.lit(False)), "Airport Route")
        .otherwise("Regular Route")
    )


def name_group(first_letter_upper: Column) -> Column:
    """Alphabetical band of an upper-case ASCII letter."""
    c = first_letter_upper
    return (
        F.when(c.between("A", "D"), "Group A-D")
        .when(c.between("E", "H"), "Group E-H")
        .when(c.between("I", "M"), "Group I-M")
        .when(c.between("N", "R"), "Group N-R")
        .when(c.between("S", "Z"), "Group S-Z")
        .otherwise("Other")
    )


def growth(pct: str | Column) -> Column:
    p = col(pct)
    return (
        F.when(p > 10, "High Growth")
        .when(p > 0, "Positive Growth")
        .when(p == 0, "No Growth")
        .otherwise("Negative Growth")
    )


def frequency(bookings: str | Column, suffix: bool = True) -> Column:
    """One-time, Occasional 2-5, Regular 6-10, else Loyal; with or without ' Customer'."""
    b = col(bookings)
    s = " Customer" if suffix else ""
    return (
        F.when(b == 1, "One-time" + s)
        .when(b.between(2, 5), "Occasional" + s)
        .when(b.between(6, 10), "Regular" + s)
        .otherwise("Loyal" + s)
    )


def value(total: str | Column) -> Column:
    v = col(total)
    return (
        F.when(v < 200, "Low Value")
        .when(v <= 500, "Medium Value")
        .when(v <= 1000, "High Value")
        .otherwise("Premium Value")
    )


def decile_performance(decile: str | Column) -> Column:
    d = col(decile)
    return (
        F.when(d >= 9, "Peak Performance")
        .when(d >= 7, "High Performance")
        .when(d >= 4, "Average Performance")
        .when(d >= 2, "Below Average")
        .otherwise("Low Performance")
    )


def demand(passengers: str | Column) -> Column:
    n = col(passengers)
    return (
        F.when(n == 0, "No Bookings")
        .when(n < 10, "Low Demand")
        .when(n < 50, "Medium Demand")
        .when(n < 100, "High Demand")
        .otherwise("Very High Demand")
    )


def repeat_pattern(prev_type: Column, cur_type: Column) -> Column:
    return (
        F.when(prev_type.isNull(), "First Booking")
        .when(ci_ai(prev_type) == ci_ai(cur_type), "Repeat Same Type")
        .when(ci_ai(prev_type) != ci_ai(cur_type), "Type Switch")
        .otherwise("Other")
    )


def spending_trend(prev_amount: Column, cur_amount: Column) -> Column:
    return (
        F.when(prev_amount.isNull(), "First Booking")
        .when(cur_amount > prev_amount, "Spending Increase")
        .when(cur_amount < prev_amount, "Spending Decrease")
        .otherwise("Same Spending")
    )


def rfm_segment(r: Column, f: Column, m: Column) -> Column:
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 3) & (m >= 3), "Loyal Customers")
        .when((r >= 4) & (f >= 3), "Potential Loyalists")
        .when((r >= 4) & (f <= 2), "New Customers")
        .when((r >= 3) & (f <= 2) & (m >= 3), "Promising")
        .when((r <= 2) & (f >= 3) & (m >= 3), "Need Attention")
        .when((r <= 2) & (f >= 3) & (m <= 2), "About to Sleep")
        .when((r <= 2) & (f <= 2) & (m >= 3), "At Risk")
        .when((r <= 2) & (f <= 2) & (m <= 2), "Lost")
        .otherwise("Others")
    )
