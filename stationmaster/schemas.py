"""Explicit schemas of every stored table.

Timestamps carry no zone (TIMESTAMP_NTZ); money is decimal(10,2).  Files are
always read with these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

BOOKINGS = T.StructType(
    [
        T.StructField("booking_no", T.LongType()),
        T.StructField("passenger_id", T.StringType()),
        T.StructField("booking_date", T.TimestampNTZType()),
        T.StructField("total_amount", MONEY),
    ]
)

PASSENGERS = T.StructType(
    [
        T.StructField("passenger_id", T.StringType()),
        T.StructField("passenger_fname", T.StringType()),
        T.StructField("passenger_lname", T.StringType()),
        T.StructField("passenger_dob", T.DateType()),
        T.StructField("passenger_age", T.IntegerType()),
        T.StructField("train_id", T.StringType()),
    ]
)

TRAINS = T.StructType(
    [
        T.StructField("train_id", T.StringType()),
        T.StructField("train_name", T.StringType()),
        T.StructField("train_type", T.StringType()),
        T.StructField("first_station", T.StringType()),
        T.StructField("last_station", T.StringType()),
        T.StructField("departure_time", T.TimestampNTZType()),
        T.StructField("arrival_time", T.TimestampNTZType()),
        # a duration in seconds, not a time of day
        T.StructField("length_of_travel", T.LongType()),
    ]
)

ROUTES = T.StructType(
    [
        T.StructField("route_id", T.LongType()),
        T.StructField("route_name", T.StringType()),
        T.StructField("parent_route_id", T.LongType()),
        T.StructField("route_level", T.IntegerType()),
    ]
)

AUDIT_LOG = T.StructType(
    [
        T.StructField("audit_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("operation_type", T.StringType()),
        T.StructField("record_id", T.StringType()),
        T.StructField("old_values", T.StringType()),
        T.StructField("new_values", T.StringType()),
        T.StructField("changed_by", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

_CHANGE_HEAD = [
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("changed_by", T.StringType()),
]

BOOKING_CHANGES = T.StructType(_CHANGE_HEAD + list(BOOKINGS.fields))
PASSENGER_CHANGES = T.StructType(_CHANGE_HEAD + list(PASSENGERS.fields))

STORES_DATA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("total_monthly_transaction", T.LongType()),
    ]
)

EMPLOYEE_DATA = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("performance_review", T.IntegerType()),
    ]
)

SALES_DATA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("total_amount", MONEY),
    ]
)

NEW_EMPLOYEES = T.StructType(
    [
        T.StructField("indx", T.LongType()),
        T.StructField("fname", T.StringType()),
        T.StructField("lname", T.StringType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "bookings": BOOKINGS,
    "passengers": PASSENGERS,
    "trains": TRAINS,
    "routes": ROUTES,
    "audit_log": AUDIT_LOG,
    "booking_changes": BOOKING_CHANGES,
    "passenger_changes": PASSENGER_CHANGES,
    "stores_data": STORES_DATA,
    "employee_data": EMPLOYEE_DATA,
    "sales_data": SALES_DATA,
    "new_employees": NEW_EMPLOYEES,
    "new_employees1": NEW_EMPLOYEES,
}
