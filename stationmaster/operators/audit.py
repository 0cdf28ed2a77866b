"""Audit trail rows for booking changes.

An image is a flat JSON object with the keys Passenger_id, Booking_date and
Total_amount in that order; NULL members stay as JSON null, timestamps are
written with microseconds and amounts with two decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

IMAGE_KEYS = ("Passenger_id", "Booking_date", "Total_amount")


def booking_image(image: Column) -> Column:
    """JSON text of a booking image struct, NULL when the image is NULL."""
    pid = F.coalesce(F.regexp_extract(F.to_json(F.array(image["passenger_id"])), r"^\[(.*)\]$", 1), F.lit("null"))
    ts = F.coalesce(
        F.concat(F.lit('"'), F.date_format(image["booking_date"], "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit('"')),
        F.lit("null"),
    )
    amt = F.coalesce(image["total_amount"].cast("decimal(10,2)").cast("string"), F.lit("null"))
    text = F.concat(
        F.lit('{"Passenger_id": '),
        pid,
        F.lit(', "Booking_date": '),
        ts,
        F.lit(', "Total_amount": '),
        amt,
        F.lit("}"),
    )
    return F.when(image.isNull(), F.lit(None).cast("string")).otherwise(text)
