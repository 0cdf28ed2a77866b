"""Runnable jobs: each reads the stored tables below a data folder and returns a DataFrame.

Every function takes (spark, root), where root is the folder holding one
Parquet file per table, and passes the report's documented default
parameters.  The report functions themselves take DataFrames and arguments,
so the same logic runs on any table.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from stationmaster.operators import hierarchy as hy
from stationmaster.operators.changes import apply_changes
from stationmaster.plans import bookings as bk
from stationmaster.plans import customers as cu
from stationmaster.plans import distribution as ds
from stationmaster.plans import declared, feeds
from stationmaster.plans import history as hs
from stationmaster.plans import journeys as jn
from stationmaster.plans import passengers as ps
from stationmaster.plans import planning as pn
from stationmaster.plans import quality as ql
from stationmaster.plans import repairs as rp
from stationmaster.plans import retail as rt
from stationmaster.plans import revenue as rv
from stationmaster.plans import trains as tr
from stationmaster.plans import upkeep as up
from stationmaster.plans import writes as wr
from stationmaster.session import fresh_dir
from stationmaster.sources.tables import read_table, read_tables, table_path

log = logging.getLogger(__name__)

# The report date used by every clock-dependent job.
AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0)


def _b(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bookings")


def _bpt(spark: SparkSession, root: str) -> list[DataFrame]:
    return read_tables(spark, root, "bookings", "passengers", "trains")


def _bp(spark: SparkSession, root: str) -> list[DataFrame]:
    return read_tables(spark, root, "bookings", "passengers")


# --- revenue -----------------------------------------------------------------


def bookings_per_day(spark: SparkSession, root: str) -> DataFrame:
    return rv.bookings_per_day(_b(spark, root))


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return rv.daily_revenue(_b(spark, root))


def recent_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return rv.recent_daily_revenue(_b(spark, root), AS_OF, days=90)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return rv.monthly_revenue(_b(spark, root))


def hourly_bookings(spark: SparkSession, root: str) -> DataFrame:
    return rv.hourly_bookings(_b(spark, root))


def weekday_bookings(spark: SparkSession, root: str) -> DataFrame:
    return rv.weekday_bookings(_b(spark, root))


def revenue_by_period(spark: SparkSession, root: str) -> DataFrame:
    return rv.revenue_by_period(_b(spark, root), dt.date(2024, 1, 1), dt.date(2024, 12, 31), "month")


def running_revenue(spark: SparkSession, root: str) -> DataFrame:
    return rv.running_revenue(_b(spark, root))


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    return rv.monthly_growth(_b(spark, root))


def daily_time_series(spark: SparkSession, root: str) -> DataFrame:
    return rv.daily_time_series(_b(spark, root))


def amount_summary(spark: SparkSession, root: str) -> DataFrame:
    return rv.amount_summary(_b(spark, root))


def booking_date_parts(spark: SparkSession, root: str) -> DataFrame:
    return rv.booking_date_parts(_b(spark, root))


def dashboard_monthly(spark: SparkSession, root: str) -> DataFrame:
    return rv.dashboard_monthly(_b(spark, root), AS_OF, months=12)


# --- bookings ----------------------------------------------------------------


def bookings_over_100(spark: SparkSession, root: str) -> DataFrame:
    return bk.bookings_over(_b(spark, root), 100)


def bookings_between_50_200(spark: SparkSession, root: str) -> DataFrame:
    return bk.bookings_between(_b(spark, root), 50, 200)


def above_average_bookings(spark: SparkSession, root: str) -> DataFrame:
    return bk.above_average_bookings(_b(spark, root))


def largest_bookings(spark: SparkSession, root: str) -> DataFrame:
    return bk.largest_bookings(_b(spark, root), 10)


def booking_passengers(spark: SparkSession, root: str) -> DataFrame:
    return bk.booking_passengers(*_bp(spark, root))


def booking_details(spark: SparkSession, root: str) -> DataFrame:
    return bk.booking_details(*_bpt(spark, root))


def revenue_by_age(spark: SparkSession, root: str) -> DataFrame:
    return bk.revenue_by_age(*_bpt(spark, root))


def traveler_profiles(spark: SparkSession, root: str) -> DataFrame:
    return bk.traveler_profiles(*_bp(spark, root))


def big_spenders(spark: SparkSession, root: str) -> DataFrame:
    return bk.big_spenders(*_bp(spark, root), above=500)


def above_average_spenders(spark: SparkSession, root: str) -> DataFrame:
    return bk.above_average_spenders(*_bp(spark, root))


def recent_bookings(spark: SparkSession, root: str) -> DataFrame:
    return bk.recent_bookings(*_bpt(spark, root), as_of=AS_OF)


def age_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return bk.age_revenue_share(*_bpt(spark, root))


def passenger_booking_ranks(spark: SparkSession, root: str) -> DataFrame:
    return bk.passenger_booking_ranks(*_bpt(spark, root))


def booking_sequences(spark: SparkSession, root: str) -> DataFrame:
    return bk.booking_sequences(*_bpt(spark, root))


def booking_patterns(spark: SparkSession, root: str) -> DataFrame:
    return bk.booking_patterns(*_bpt(spark, root))


# --- passengers --------------------------------------------------------------


def first_name_prefix(spark: SparkSession, root: str) -> DataFrame:
    return ps.first_name_prefix(read_table(spark, root, "passengers"), "A")


def passengers_at_ages(spark: SparkSession, root: str) -> DataFrame:
    return ps.passengers_at_ages(read_table(spark, root, "passengers"), (25, 30, 35))


def age_category(spark: SparkSession, root: str) -> DataFrame:
    return ps.age_category(read_table(spark, root, "passengers"))


def age_status(spark: SparkSession, root: str) -> DataFrame:
    return ps.age_status(read_table(spark, root, "passengers"))


def name_groups(spark: SparkSession, root: str) -> DataFrame:
    return ps.name_groups(read_table(spark, root, "passengers"))


def name_prefixes(spark: SparkSession, root: str) -> DataFrame:
    return ps.name_prefixes(read_table(spark, root, "passengers"), 2)


def name_forms(spark: SparkSession, root: str) -> DataFrame:
    return ps.name_forms(read_table(spark, root, "passengers"))


def format_names(spark: SparkSession, root: str) -> DataFrame:
    return ps.format_names(read_table(spark, root, "passengers"))


def age_vs_average(spark: SparkSession, root: str) -> DataFrame:
    return ps.age_vs_average(read_table(spark, root, "passengers"))


def search_passengers(spark: SparkSession, root: str) -> DataFrame:
    return ps.search_passengers(*_bpt(spark, root), criteria=ps.SEARCH_PASSENGERS_CRITERIA)


# --- trains ------------------------------------------------------------------


def _t(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trains")


def departures_per_day(spark: SparkSession, root: str) -> DataFrame:
    return tr.departures_per_day(_t(spark, root))


def trains_arriving_on(spark: SparkSession, root: str) -> DataFrame:
    return tr.trains_arriving_on(_t(spark, root), month=1, day=5)


def short_trains(spark: SparkSession, root: str) -> DataFrame:
    return tr.short_trains(_t(spark, root), 21600)


def journey_types(spark: SparkSession, root: str) -> DataFrame:
    return tr.journey_types(_t(spark, root))


def route_labels(spark: SparkSession, root: str) -> DataFrame:
    return tr.route_labels(_t(spark, root))


def travel_durations(spark: SparkSession, root: str) -> DataFrame:
    return tr.travel_durations(_t(spark, root))


def earliest_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The earliest arrival between any two stations from the start of 2024 on."""
    return jn.earliest_arrivals(read_table(spark, root, "trains"), dt.datetime(2024, 1, 1))


def trains_per_name(spark: SparkSession, root: str) -> DataFrame:
    return tr.trains_per_name(_t(spark, root))


def passenger_trains(spark: SparkSession, root: str) -> DataFrame:
    return tr.passenger_trains(*read_tables(spark, root, "passengers", "trains"))


def busy_trains(spark: SparkSession, root: str) -> DataFrame:
    return tr.busy_trains(*read_tables(spark, root, "passengers", "trains"))


def train_utilization(spark: SparkSession, root: str) -> DataFrame:
    return tr.train_utilization(*_bpt(spark, root))


def train_performance(spark: SparkSession, root: str) -> DataFrame:
    return tr.train_performance(*_bpt(spark, root), train_type="Express")


def dashboard_top_trains(spark: SparkSession, root: str) -> DataFrame:
    return tr.dashboard_top_trains(*_bpt(spark, root), k=10)


def train_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    return tr.train_type_pivot(*_bpt(spark, root))


# --- retail ------------------------------------------------------------------


def high_performers(spark: SparkSession, root: str) -> DataFrame:
    return rt.high_performers(read_table(spark, root, "employee_data"), threshold=3)


def top_stores(spark: SparkSession, root: str) -> DataFrame:
    return rt.top_stores(read_table(spark, root, "stores_data"), k=3)


def average_sales_by_product(spark: SparkSession, root: str) -> DataFrame:
    return rt.average_sales_by_product(read_table(spark, root, "sales_data"))


def common_employees(spark: SparkSession, root: str) -> DataFrame:
    return rt.common_employees(*read_tables(spark, root, "new_employees", "new_employees1"))


def dedup_employees(spark: SparkSession, root: str) -> DataFrame:
    return rt.dedup_employees(read_table(spark, root, "new_employees"))


# --- quality and dashboard ---------------------------------------------------


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return ql.table_counts(*_bpt(spark, root))


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    return ql.orphan_report(*_bpt(spark, root))


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return ql.data_quality_report(*_bpt(spark, root), as_of=AS_OF)


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return ql.integrity_report(*_bpt(spark, root), as_of=AS_OF)


def dashboard_totals(spark: SparkSession, root: str) -> DataFrame:
    return ql.dashboard_totals(*_bpt(spark, root))


def duplicate_passengers(spark: SparkSession, root: str) -> DataFrame:
    return ql.duplicate_passengers(read_table(spark, root, "passengers"))


def stale_passenger_ages(spark: SparkSession, root: str) -> DataFrame:
    return ql.stale_passenger_ages(read_table(spark, root, "passengers"), AS_OF)


def stale_travel_lengths(spark: SparkSession, root: str) -> DataFrame:
    return ql.stale_travel_lengths(_t(spark, root))


def audit_activity(spark: SparkSession, root: str) -> DataFrame:
    return ql.audit_activity(read_table(spark, root, "audit_log"))


def revenue_by_station(spark: SparkSession, root: str) -> DataFrame:
    return tr.revenue_by_station(*_bpt(spark, root))


# --- customers ---------------------------------------------------------------


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    b, p = _bp(spark, root)
    return cu.customer_lifetime_value(b, cu.requested_ids(p))


def frequency_segments(spark: SparkSession, root: str) -> DataFrame:
    return cu.frequency_segments(*_bp(spark, root))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return cu.customer_cohorts(*_bp(spark, root))


SEGMENT_DATE = dt.date(2025, 7, 1)


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return cu.rfm_scores(*_bp(spark, root), segment_date=SEGMENT_DATE, min_bookings=1, min_revenue=0)


def customer_segmentation(spark: SparkSession, root: str) -> DataFrame:
    return cu.customer_segmentation(rfm_scores(spark, root))


# --- distribution and ranking ------------------------------------------------


def amount_distribution(spark: SparkSession, root: str) -> DataFrame:
    return ds.amount_distribution(_b(spark, root))


def amount_deviations(spark: SparkSession, root: str) -> DataFrame:
    return ds.amount_deviations(_b(spark, root))


def amount_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return ds.amount_quantiles_approx(_b(spark, root))


def booking_ranks(spark: SparkSession, root: str) -> DataFrame:
    return ds.booking_ranks(*_bp(spark, root))


def booking_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return ds.booking_percentiles(*_bp(spark, root))


def booking_running_total(spark: SparkSession, root: str) -> DataFrame:
    return ds.booking_running_total(_b(spark, root))


def daily_unique_passengers_approx(spark: SparkSession, root: str) -> DataFrame:
    return ds.daily_unique_passengers_approx(_b(spark, root))


# --- planning ------------------------------------------------------------------


def booking_lead_times(spark: SparkSession, root: str) -> DataFrame:
    return pn.booking_lead_times(*_bpt(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return pn.cohort_retention(*_bp(spark, root))


def booking_forecast(spark: SparkSession, root: str) -> DataFrame:
    return pn.booking_forecast(_b(spark, root), dt.date(2025, 6, 1), days=30)


# --- route network -----------------------------------------------------------


def route_tree(spark: SparkSession, root: str) -> DataFrame:
    return hy.route_tree(read_table(spark, root, "routes"))


def route_levels(spark: SparkSession, root: str) -> DataFrame:
    return hy.route_levels(read_table(spark, root, "routes"))


# --- write path ----------------------------------------------------------------

FEED_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)


def new_database(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """Name and folder of a database for one run of a job."""
    location = fresh_dir(spark, purpose)
    return f"stationmaster_{purpose}_{location.rsplit('-', 1)[-1]}".replace("-", "_"), location


def reservation_tables(spark: SparkSession, purpose: str, root: str, tables: list[str]) -> feeds.ReservationTables:
    """A fresh database over the stored files, which are read in place."""
    return feeds.ReservationTables.create(spark, *new_database(spark, purpose), {t: table_path(root, t) for t in tables})


def ingest_core_tables(spark: SparkSession, root: str) -> DataFrame:
    t, p, b = read_tables(spark, root, "trains", "passengers", "bookings")
    return wr.ingest_core_tables(spark, *new_database(spark, "ingest"), t, p, b, AS_OF)


def booking_change_run(spark: SparkSession, root: str) -> feeds.ReservationTables:
    """Apply the stored booking feed to the stored bookings."""
    tables = reservation_tables(spark, "booking-changes", root, ["bookings", "passengers", "audit_log"])
    tables.apply_bookings(read_table(spark, root, "booking_changes"))
    return tables


def apply_booking_changes(spark: SparkSession, root: str) -> DataFrame:
    return booking_change_run(spark, root).read("bookings")


def booking_change_rejects(spark: SparkSession, root: str) -> DataFrame:
    return booking_change_run(spark, root).rejects(feeds.BOOKINGS).select(
        "seq", "op", "booking_no", "reject_reason"
    )


def booking_change_audit(spark: SparkSession, root: str) -> DataFrame:
    return booking_change_run(spark, root).audit_rows().select(
        "seq", "table_name", "operation_type", "record_id", "old_values", "new_values", "changed_by", "changed_at"
    )


def passenger_change_run(spark: SparkSession, root: str) -> feeds.ReservationTables:
    tables = reservation_tables(spark, "passenger-changes", root, ["passengers", "trains"])
    tables.apply_passengers(read_table(spark, root, "passenger_changes"), FEED_AS_OF)
    return tables


def apply_passenger_changes(spark: SparkSession, root: str) -> DataFrame:
    return passenger_change_run(spark, root).read("passengers")


#: No change of the stored feeds takes effect earlier.
FEED_BEGINS = dt.datetime(2025, 7, 1)


def passenger_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each passenger with the period in which it was valid."""
    return hs.passenger_history(passenger_change_run(spark, root), FEED_BEGINS)


def train_revenue_when_booked(spark: SparkSession, root: str) -> DataFrame:
    """Each train's bookings and revenue by the passengers' trains when booking, beside those by their present ones."""
    return hs.train_revenue_when_booked(read_table(spark, root, "trains"), apply_booking_changes(spark, root), passenger_history(spark, root))


# --- repairs -------------------------------------------------------------------


def restore_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Bookings as they were when the audit log's 90 days of retention begin."""
    b, audit = read_tables(spark, root, "bookings", "audit_log")
    return rp.restore_bookings(spark, *new_database(spark, "restore"), b, audit, AS_OF - dt.timedelta(days=90))


def merge_duplicate_passengers(spark: SparkSession, root: str) -> DataFrame:
    b, p = _bp(spark, root)
    return rp.merge_duplicate_passengers(spark, *new_database(spark, "merge"), p, b)


# --- table upkeep --------------------------------------------------------------


def snapshot_tables(spark: SparkSession, root: str) -> DataFrame:
    db = reservation_tables(spark, "snapshot", root, ["bookings", "passengers", "trains"]).db
    return up.snapshot_tables(spark, db, AS_OF)


def clone_table(spark: SparkSession, root: str) -> DataFrame:
    db = reservation_tables(spark, "clone", root, ["passengers"]).db
    return up.clone_table(spark, db, "passengers", "passengers_backup")


def empty_tables(spark: SparkSession, root: str) -> DataFrame:
    db = reservation_tables(spark, "empty", root, ["bookings", "passengers", "trains", "audit_log"]).db
    return up.empty_tables(spark, db)


def purge_audit_log(spark: SparkSession, root: str) -> DataFrame:
    db = reservation_tables(spark, "purge", root, ["audit_log"]).db
    survivors, message = up.purge_audit_log(spark, db, AS_OF, retention_days=90)
    log.warning(message)
    return survivors


def compact_tables(spark: SparkSession, root: str) -> DataFrame:
    db = reservation_tables(spark, "compact", root, ["bookings", "passengers", "trains", "audit_log"]).db
    return up.compact_tables(spark, db)


def cluster_tables(spark: SparkSession, root: str) -> DataFrame:
    db = reservation_tables(spark, "cluster", root, ["bookings", "passengers", "trains"]).db
    return up.cluster_tables(spark, db)


def maintain_reservation_tables(spark: SparkSession, root: str) -> DataFrame:
    """What each table gained and lost by both feeds, the purge of old audit rows and compaction."""
    tables = reservation_tables(spark, "maintain", root, ["bookings", "passengers", "trains", "audit_log"])
    passenger_feed, booking_feed = read_tables(spark, root, "passenger_changes", "booking_changes")
    return up.maintain_tables(tables, [passenger_feed], [booking_feed], FEED_AS_OF, FEED_AS_OF, retention_days=90)


def load_declared_tables(spark: SparkSession, root: str) -> DataFrame:
    """The raw rows that break a declared constraint, each with the first reason."""
    raw = {t: read_table(spark, root, t) for t in declared.TABLES}
    return declared.load_declared_tables(spark, *new_database(spark, "declared"), raw)


def backup_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    db = reservation_tables(spark, "backup", root, ["passengers", "trains"]).db
    return up.backup_reconciliation(spark, db)


def propagate_key_changes(spark: SparkSession, root: str) -> DataFrame:
    """Passengers after renaming ids along the booking feed's accepted passenger changes."""
    b, feed, p = read_tables(spark, root, "bookings", "booking_changes", "passengers")
    result = apply_changes(b, feed, feeds.booking_spec())
    renamed, conflicts = wr.propagate_key_changes(p, "passenger_id", wr.key_renames(result.accepted))
    for r in conflicts.groupBy("reason").count().collect():  # a row for each of three reasons
        log.warning("%s renames not applied: %s", r["count"], r["reason"])
    return renamed
