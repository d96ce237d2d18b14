"""One job per report, each a function of (spark, data_root) returning a DataFrame.

Each job reads the month files and zone lookup under ``data_root`` (see
``tripwright.plans.inputs``) and returns a lazy plan, except the jobs whose
point is a write (the ETL run, curated writes and restatement): those write
under a fresh folder of the session's checkpoint root and return what they
read back.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripwright.operators import analytics as A
from tripwright.operators import graph as G
from tripwright.operators import models as M
from tripwright.operators import quality as Q
from tripwright.operators import reports as R
from tripwright.operators import sketches as K
from tripwright.operators.cleaning import passes_rule
from tripwright.operators.enrichment import enrich_zones
from tripwright.operators.positions import position_values
from tripwright.operators.release import pooled_ride_potential, public_trips
from tripwright.plans.etl import REPORT_NAMES, REPORTS, add_month, replace_month, run_etl
from tripwright.plans.inputs import (
    DEFAULT_MONTHS,
    RESTATED_DAYS,
    clean,
    converted_trips,
    enriched,
    month_files,
    redelivery_path,
    reissue,
    zone_file,
    zone_lookup,
)
from tripwright.sinks.curated import read_curated, restate_days, write_curated, write_rejected
from tripwright.sinks.reports import read_report_counts, refresh_reports
from tripwright.sinks.warehouse import WarehouseSettings
from tripwright.sources.trips import existing_months, read_drifted_trips, read_months, read_trips, schema_drift_report
from tripwright.sources.zones import read_zones
from tripwright.operators.cleaning import clean_trips
from tripwright.schema import CURATED_NAMES, SOURCE, TRIP_COLUMNS, TRIP_NAMES, struct
from tripwright.workspace import new_run_dir


# Scans and the lookup ---------------------------------------------------------


def drifted_months_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the quarter's files in one schema."""
    return converted_trips(spark, root)


def month_selection_scan(spark: SparkSession, root: str) -> DataFrame:
    """Files chosen by month text; a month asked twice is read once."""
    return read_months(spark, root, ["2023-03", "2023-01", "2023-03"])


def zone_lookup_load(spark: SparkSession, root: str) -> DataFrame:
    """The validated zone lookup."""
    return zone_lookup(spark, root)


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per-file differences from the target trip layout, from footers only."""
    return schema_drift_report(spark, month_files(root))


def scan_trips(spark: SparkSession, root: str) -> DataFrame:
    """Plain multi-file read of the months that share one layout (February, March)."""
    files = month_files(root, ["2023-02", "2023-03"])
    return read_trips(spark, list(files.values()))


def scan_zones(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup as stored, before validation."""
    return read_zones(spark, zone_file(spark, root))


# Cleaning and enrichment ------------------------------------------------------


def _one_rule(spark: SparkSession, root: str, reason: str) -> DataFrame:
    return converted_trips(spark, root).where(passes_rule(reason))


def filter_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Converted trips with a known passenger_count above zero (that rule alone)."""
    return _one_rule(spark, root, "passenger_count")


def filter_distance(spark: SparkSession, root: str) -> DataFrame:
    """Converted trips with a known, non-NaN trip_distance above zero (that rule alone)."""
    return _one_rule(spark, root, "trip_distance")


def filter_fare(spark: SparkSession, root: str) -> DataFrame:
    """Converted trips with a known, non-NaN, non-negative fare (that rule alone)."""
    return _one_rule(spark, root, "fare_amount")


def join_pickup_zone(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips with pickup borough and zone only."""
    return enriched(spark, root, dropoff=False)


def join_dropoff_zone(spark: SparkSession, root: str) -> DataFrame:
    """Clean trips with drop-off borough and zone only."""
    return enriched(spark, root, pickup=False)


def clean_trips_job(spark: SparkSession, root: str) -> DataFrame:
    return clean(spark, root)


def rejected_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the quarter's rejected trips in their own folder; return them as read back."""
    path = f"{new_run_dir(spark, 'rejected')}/rejected"
    write_rejected(converted_trips(spark, root, source_column=SOURCE), path, source_column=SOURCE)
    back = spark.read.schema(struct([*TRIP_COLUMNS, (SOURCE, T.StringType()), ("reason", T.StringType())])).parquet(path)
    return back.select(*TRIP_NAMES, SOURCE, "reason")


def enrich_zones_job(spark: SparkSession, root: str) -> DataFrame:
    return enriched(spark, root)


# The job's reports ------------------------------------------------------------


def hourly_pickups(spark: SparkSession, root: str) -> DataFrame:
    return R.hourly_pickups(enriched(spark, root, dropoff=False))


def hourly_pickups_borough(spark: SparkSession, root: str) -> DataFrame:
    return R.hourly_pickups_borough(enriched(spark, root, dropoff=False))


def daily_zone_trips(spark: SparkSession, root: str) -> DataFrame:
    return R.daily_zone_trips(enriched(spark, root, dropoff=False))


def rank_zones_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.rank_zones_daily(daily_zone_trips(spark, root))


def top10_zones_daily(spark: SparkSession, root: str) -> DataFrame:
    return R.top_zones_daily(daily_zone_trips(spark, root), k=10)


def top10_zones_daily_unique_rank(spark: SparkSession, root: str) -> DataFrame:
    return R.top_zones_daily(daily_zone_trips(spark, root), k=10, unique_rank=True)


def weekly_revenue_vendor(spark: SparkSession, root: str) -> DataFrame:
    return R.weekly_revenue_vendor(clean(spark, root))


def weekly_revenue_vendor_by_week_year(spark: SparkSession, root: str) -> DataFrame:
    return R.weekly_revenue_vendor(clean(spark, root), by_week_year=True)


# Whole runs and curated writes ------------------------------------------------


def taxi_etl_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the job into a fresh folder; return the curated dataset as read back."""
    out = new_run_dir(spark, "etl")
    run_etl(spark, month_files(root), zone_file(spark, root), f"{out}/curated", f"{out}/reports")
    return read_curated(spark, f"{out}/curated")


def taxi_etl_run_by_month(
    spark: SparkSession, root: str, months: Sequence[str] = ("2023-01", "2023-02")
) -> DataFrame:
    """Run the job over the files of ``months`` only; return the curated dataset as read back."""
    out = new_run_dir(spark, "etl")
    inputs = existing_months(spark, root, months)
    run_etl(spark, inputs, zone_file(spark, root), f"{out}/curated", f"{out}/reports")
    return read_curated(spark, f"{out}/curated")


def taxi_etl_add_month(spark: SparkSession, root: str) -> DataFrame:
    """Run the job for January and February, then add March twice, as after a run in doubt."""
    out, files, zones = new_run_dir(spark, "etl"), month_files(root), zone_file(spark, root)
    curated, reports = f"{out}/curated", f"{out}/reports"
    run_etl(spark, {m: files[m] for m in ("2023-01", "2023-02")}, zones, curated, reports)
    for _ in range(2):
        add_month(spark, "2023-03", files["2023-03"], zones, curated, reports)
    return read_curated(spark, curated)


def taxi_etl_replace_month(spark: SparkSession, root: str) -> DataFrame:
    """Run the job with a partial re-issue in February's place, then replace it by the whole month."""
    out, files, zones = new_run_dir(spark, "etl"), month_files(root), zone_file(spark, root)
    curated, reports = f"{out}/curated", f"{out}/reports"
    run_etl(spark, files | {"2023-02": redelivery_path(root, "2023-02")}, zones, curated, reports)
    replace_month(spark, "2023-02", files["2023-02"], zones, curated, reports)
    return read_curated(spark, curated)


def reports_refresh_after_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Run the job, restate three days, update the reports; return the weekly revenue as read back."""
    out = new_run_dir(spark, "etl")
    curated, reports = f"{out}/curated", f"{out}/reports"
    run_etl(spark, month_files(root), zone_file(spark, root), curated, reports)
    restate_days(reissue(spark, root), curated, RESTATED_DAYS)
    refresh_reports(spark, curated, reports, REPORTS)
    return spark.read.parquet(f"{reports}/weekly_revenue_vendor").select("vendor_name", "week_of_year", "total_revenue")


def report_datasets_write(spark: SparkSession, root: str) -> DataFrame:
    """Run the job; return each report folder's row count as read back."""
    out = new_run_dir(spark, "etl")
    run_etl(spark, month_files(root), zone_file(spark, root), f"{out}/curated", f"{out}/reports")
    return read_report_counts(spark, f"{out}/reports", list(REPORT_NAMES))


def curated_write_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Load the quarter, then fully overwrite the dataset with February alone."""
    path = f"{new_run_dir(spark, 'curated')}/curated"
    write_curated(enriched(spark, root), path)
    write_curated(enriched(spark, root, months=["2023-02"]), path, mode="overwrite")
    return read_curated(spark, path)


def curated_write_append(spark: SparkSession, root: str) -> DataFrame:
    """Load January, then append February."""
    path = f"{new_run_dir(spark, 'curated')}/curated"
    write_curated(enriched(spark, root, months=["2023-01"]), path)
    write_curated(enriched(spark, root, months=["2023-02"]), path, mode="append")
    return read_curated(spark, path)


def curated_restatement_dynamic_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Load February, then restate three days from its re-issue."""
    path = f"{new_run_dir(spark, 'curated')}/curated"
    write_curated(enriched(spark, root, months=["2023-02"]), path)
    other_days = restate_days(reissue(spark, root), path, RESTATED_DAYS)
    other_days.write.mode("overwrite").parquet(f"{path}_reissue_other_days")
    return read_curated(spark, path)


def warehouse_publish(
    spark: SparkSession, root: str, settings: WarehouseSettings | None = None
) -> DataFrame:
    """Run the job with warehouse settings; return (table_name, row_count) read back.

    Without settings, publishing is off and the result is empty.
    """
    out = new_run_dir(spark, "etl")
    result = run_etl(
        spark, month_files(root), zone_file(spark, root), f"{out}/curated", f"{out}/reports",
        warehouse=settings,
    )
    if result.published is None:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return result.published


def curated_date_range_read(spark: SparkSession, root: str) -> DataFrame:
    """Run the job, then read back pickup dates 2023-02-10..2023-02-16 only."""
    out = new_run_dir(spark, "etl")
    run_etl(spark, month_files(root), zone_file(spark, root), f"{out}/curated", f"{out}/reports")
    return read_curated(spark, f"{out}/curated", first="2023-02-10", last="2023-02-16")


def public_trip_release(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarter's trips for outside users to a folder of their own; return them as read back."""
    path = f"{new_run_dir(spark, 'public')}/trips"
    public_trips(enriched(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def pooled_rides(spark: SparkSession, root: str) -> DataFrame:
    return pooled_ride_potential(clean(spark, root), zone_lookup(spark, root))


# Data quality -------------------------------------------------------------------


def trip_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    trips = converted_trips(spark, root, source_column=SOURCE)
    return Q.trip_quality_profile(trips, zone_lookup(spark, root), DEFAULT_MONTHS)


def stray_pickup_trips(spark: SparkSession, root: str) -> DataFrame:
    return Q.stray_pickup_trips(converted_trips(spark, root, source_column=SOURCE))


def duplicate_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    dup = Q.duplicate_trip_rows(converted_trips(spark, root, source_column=SOURCE))
    return dup.select(SOURCE, *TRIP_NAMES, "copies")


def voided_trip_pairs(spark: SparkSession, root: str) -> DataFrame:
    return Q.voided_trip_pairs(converted_trips(spark, root, source_column=SOURCE), DEFAULT_MONTHS)


def deduplicated_clean_trips(spark: SparkSession, root: str) -> DataFrame:
    return Q.deduplicate_trips(clean(spark, root))


def peak_trips_in_progress_daily(spark: SparkSession, root: str) -> DataFrame:
    """The busiest moment of each date, by distinct clean trips under way at once."""
    return A.peak_trips_daily(Q.deduplicate_trips(clean(spark, root)))


def unknown_location_trips(spark: SparkSession, root: str) -> DataFrame:
    return Q.unknown_location_trips(clean(spark, root), zone_lookup(spark, root))


def zones_without_pickups(spark: SparkSession, root: str) -> DataFrame:
    return Q.zones_without_pickups(clean(spark, root), zone_lookup(spark, root), DEFAULT_MONTHS)


def implausible_trips(spark: SparkSession, root: str) -> DataFrame:
    return Q.implausible_trips(clean(spark, root))


def store_and_forward_share(spark: SparkSession, root: str) -> DataFrame:
    return Q.store_and_forward_share(clean(spark, root))


def net_revenue_weekly_vendor(spark: SparkSession, root: str) -> DataFrame:
    return Q.net_revenue_weekly_vendor(converted_trips(spark, root))


def restated_days_diff(spark: SparkSession, root: str) -> DataFrame:
    first = read_drifted_trips(spark, [month_files(root, ["2023-02"])["2023-02"]])
    reissue = read_drifted_trips(spark, [redelivery_path(root, "2023-02")])
    return Q.restated_days_diff(first, reissue, RESTATED_DAYS)


def passenger_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    return Q.passenger_count_distribution(converted_trips(spark, root, source_column=SOURCE))


# Flows, shares and trends -----------------------------------------------------------


def od_borough_matrix(spark: SparkSession, root: str) -> DataFrame:
    return A.od_borough_matrix(enriched(spark, root))


def top_od_pairs_daily(spark: SparkSession, root: str) -> DataFrame:
    return A.top_od_pairs_daily(enriched(spark, root), k=5)


def zone_daily_share(spark: SparkSession, root: str) -> DataFrame:
    return A.zone_daily_share(daily_zone_trips(spark, root))


def rolling_7day_zone_trips(spark: SparkSession, root: str) -> DataFrame:
    return A.rolling_zone_trips(daily_zone_trips(spark, root), days=7)


def week_over_week_vendor_revenue(spark: SparkSession, root: str) -> DataFrame:
    return A.week_over_week_vendor_revenue(clean(spark, root))


def month_to_date_revenue_vendor(spark: SparkSession, root: str) -> DataFrame:
    return A.month_to_date_revenue_vendor(clean(spark, root))


def busiest_hour_per_zone_daily(spark: SparkSession, root: str) -> DataFrame:
    return A.busiest_hour_per_zone_daily(enriched(spark, root, dropoff=False))


QUARTER_FIRST, QUARTER_LAST = dt.date(2023, 1, 1), dt.date(2023, 3, 31)


def hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.hourly_demand_profile(enriched(spark, root, dropoff=False), QUARTER_FIRST, QUARTER_LAST)


def revenue_rollup_borough_zone(spark: SparkSession, root: str) -> DataFrame:
    return A.revenue_rollup_borough_zone(enriched(spark, root, dropoff=False))


def payment_type_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    return A.payment_type_revenue_monthly(clean(spark, root))


def tip_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return A.tip_rate_by_hour(clean(spark, root))


def airport_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.airport_trip_summary(clean(spark, root), zone_lookup(spark, root))


def congestion_surcharge_daily(spark: SparkSession, root: str) -> DataFrame:
    return A.congestion_surcharge_daily(clean(spark, root))


def trip_duration_percentiles_zone(spark: SparkSession, root: str) -> DataFrame:
    return A.exact_duration_percentiles(enriched(spark, root, dropoff=False))


def fare_per_mile_vendor_monthly(spark: SparkSession, root: str) -> DataFrame:
    return A.fare_per_mile_vendor_monthly(clean(spark, root))


def distinct_active_zones_daily(spark: SparkSession, root: str) -> DataFrame:
    return A.distinct_active_zones_daily(enriched(spark, root, dropoff=False))


def monthly_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_kpi_summary(clean(spark, root))


def zone_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return A.zone_month_over_month(enriched(spark, root, dropoff=False), DEFAULT_MONTHS)


def vendor_market_share_daily(spark: SparkSession, root: str) -> DataFrame:
    return A.vendor_market_share_daily(clean(spark, root))


def hourly_dropoffs(spark: SparkSession, root: str) -> DataFrame:
    return A.hourly_dropoffs(enriched(spark, root, pickup=False))


def hourly_pickups_dense(spark: SparkSession, root: str) -> DataFrame:
    return A.hourly_pickups_dense(enriched(spark, root, dropoff=False), QUARTER_FIRST, QUARTER_LAST)


def trip_distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    return A.trip_distance_histogram(clean(spark, root))


def borough_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return A.borough_daily_revenue(enriched(spark, root, dropoff=False))


# Sketches and sampling ----------------------------------------------------------------


def approx_distinct_od_pairs_daily(spark: SparkSession, root: str) -> DataFrame:
    return K.approx_distinct_od_pairs_daily(clean(spark, root))


def approx_duration_quantiles_zone(spark: SparkSession, root: str) -> DataFrame:
    return K.approx_duration_quantiles(enriched(spark, root, dropoff=False))


def heavy_hitter_od_pairs(spark: SparkSession, root: str) -> DataFrame:
    return K.heavy_hitter_pairs(clean(spark, root), share=0.005)


def stratified_trip_sample(spark: SparkSession, root: str) -> DataFrame:
    return K.stratified_sample(enriched(spark, root), fraction=0.01, seed=17).select(*CURATED_NAMES)


# Graphs ---------------------------------------------------------------------------------


def zone_flow_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return G.pagerank(clean(spark, root))


def driver_position_value(spark: SparkSession, root: str) -> DataFrame:
    return position_values(clean(spark, root))


def zone_flow_components(spark: SparkSession, root: str) -> DataFrame:
    return G.connected_components(clean(spark, root), min_share=0.0001)


# Models -----------------------------------------------------------------------------------


def fare_amount_regression(spark: SparkSession, root: str) -> DataFrame:
    return M.fare_amount_regression(clean(spark, root))


def tip_given_classifier(spark: SparkSession, root: str) -> DataFrame:
    return M.tip_given_classifier(clean(spark, root))


def trip_duration_regression(spark: SparkSession, root: str) -> DataFrame:
    return M.trip_duration_regression(clean(spark, root))


def zone_hourly_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return M.demand_forecast(clean(spark, root), dt.datetime(2023, 3, 20), hours=168)


def trip_kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    return M.kmeans_segments(clean(spark, root), k=6)


def fare_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return M.fare_anomaly_scores(clean(spark, root))
