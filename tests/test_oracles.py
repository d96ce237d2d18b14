"""Every job with reference SQL returns exactly the SQL's rows (on DuckDB)."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tripwright.plans import jobs, streaming_jobs
from tripwright.plans import sql as S

CASES = {
    "scan_trips": (jobs.scan_trips, S.SCAN_TRIPS_SQL),
    "scan_zones": (jobs.scan_zones, S.SCAN_ZONES_SQL),
    "filter_passengers": (jobs.filter_passengers, S.FILTER_PASSENGERS_SQL),
    "filter_distance": (jobs.filter_distance, S.FILTER_DISTANCE_SQL),
    "filter_fare": (jobs.filter_fare, S.FILTER_FARE_SQL),
    "join_pickup_zone": (jobs.join_pickup_zone, S.JOIN_PICKUP_ZONE_SQL),
    "join_dropoff_zone": (jobs.join_dropoff_zone, S.JOIN_DROPOFF_ZONE_SQL),
    "curated_write_overwrite": (jobs.curated_write_overwrite, S.CURATED_WRITE_OVERWRITE_SQL),
    "curated_write_append": (jobs.curated_write_append, S.CURATED_WRITE_APPEND_SQL),
    "curated_restatement_dynamic_overwrite": (
        jobs.curated_restatement_dynamic_overwrite,
        S.CURATED_RESTATEMENT_DYNAMIC_OVERWRITE_SQL,
    ),
    "report_datasets_write": (jobs.report_datasets_write, S.REPORT_DATASETS_WRITE_SQL),
    "streaming_curated_ingest": (streaming_jobs.streaming_curated_ingest, S.STREAMING_CURATED_INGEST_SQL),
    "streaming_hourly_pickups": (streaming_jobs.streaming_hourly_pickups, S.STREAMING_HOURLY_PICKUPS_SQL),
    "streaming_weekly_revenue_vendor": (
        streaming_jobs.streaming_weekly_revenue_vendor,
        S.STREAMING_WEEKLY_REVENUE_VENDOR_SQL,
    ),
    "streaming_dedup_trips": (streaming_jobs.streaming_dedup_trips, S.STREAMING_DEDUP_TRIPS_SQL),
    "streaming_windowed_zone_counts": (
        streaming_jobs.streaming_windowed_zone_counts,
        S.STREAMING_WINDOWED_ZONE_COUNTS_SQL,
    ),
    "streaming_late_trip_report": (
        streaming_jobs.streaming_late_trip_report,
        S.STREAMING_LATE_TRIP_REPORT_SQL,
    ),
    "drifted_months_scan": (jobs.drifted_months_scan, S.DRIFTED_MONTHS_SCAN_SQL),
    "month_selection_scan": (jobs.month_selection_scan, S.MONTH_SELECTION_SCAN_SQL),
    "zone_lookup_load": (jobs.zone_lookup_load, S.ZONE_LOOKUP_LOAD_SQL),
    "clean_trips": (jobs.clean_trips_job, S.CLEAN_TRIPS_SQL),
    "rejected_trips_by_rule": (jobs.rejected_trips_job, S.REJECTED_TRIPS_BY_RULE_SQL),
    "enrich_zones": (jobs.enrich_zones_job, S.ENRICH_ZONES_SQL),
    "taxi_etl_run": (jobs.taxi_etl_run, S.TAXI_ETL_RUN_SQL),
    "curated_date_range_read": (jobs.curated_date_range_read, S.CURATED_DATE_RANGE_READ_SQL),
    "taxi_etl_add_month": (jobs.taxi_etl_add_month, S.TAXI_ETL_ADD_MONTH_SQL),
    "taxi_etl_replace_month": (jobs.taxi_etl_replace_month, S.TAXI_ETL_REPLACE_MONTH_SQL),
    "reports_refresh_after_restatement": (
        jobs.reports_refresh_after_restatement,
        S.REPORTS_REFRESH_AFTER_RESTATEMENT_SQL,
    ),
    "public_trip_release": (jobs.public_trip_release, S.PUBLIC_TRIP_RELEASE_SQL),
    "pooled_ride_potential": (jobs.pooled_rides, S.POOLED_RIDE_POTENTIAL_SQL),
    "net_revenue_weekly_vendor": (jobs.net_revenue_weekly_vendor, S.NET_REVENUE_WEEKLY_VENDOR_SQL),
    "curated_compaction": (streaming_jobs.curated_compaction, S.CURATED_COMPACTION_SQL),
    "curated_load_stream_restate": (streaming_jobs.curated_load_stream_restate, S.CURATED_LOAD_STREAM_RESTATE_SQL),
    "streaming_zone_counts_window_rule": (
        streaming_jobs.streaming_zone_counts_window_rule,
        S.STREAMING_ZONE_COUNTS_WINDOW_RULE_SQL,
    ),
    "hourly_pickups": (jobs.hourly_pickups, S.HOURLY_PICKUPS_SQL),
    "hourly_pickups_borough": (jobs.hourly_pickups_borough, S.HOURLY_PICKUPS_BOROUGH_SQL),
    "daily_zone_trips": (jobs.daily_zone_trips, S.DAILY_ZONE_TRIPS_SQL),
    "rank_zones_daily": (jobs.rank_zones_daily, S.RANK_ZONES_DAILY_SQL),
    "top10_zones_daily": (jobs.top10_zones_daily, S.TOP10_ZONES_DAILY_SQL),
    "top10_zones_daily_unique_rank": (
        jobs.top10_zones_daily_unique_rank,
        S.TOP10_ZONES_DAILY_UNIQUE_RANK_SQL,
    ),
    "weekly_revenue_vendor": (jobs.weekly_revenue_vendor, S.WEEKLY_REVENUE_VENDOR_SQL),
    "trip_quality_profile": (jobs.trip_quality_profile, S.TRIP_QUALITY_PROFILE_SQL),
    "stray_pickup_trips": (jobs.stray_pickup_trips, S.STRAY_PICKUP_TRIPS_SQL),
    "duplicate_trip_rows": (jobs.duplicate_trip_rows, S.DUPLICATE_TRIP_ROWS_SQL),
    "voided_trip_pairs": (jobs.voided_trip_pairs, S.VOIDED_TRIP_PAIRS_SQL),
    "deduplicated_clean_trips": (jobs.deduplicated_clean_trips, S.DEDUPLICATED_CLEAN_TRIPS_SQL),
    "unknown_location_trips": (jobs.unknown_location_trips, S.UNKNOWN_LOCATION_TRIPS_SQL),
    "zones_without_pickups": (jobs.zones_without_pickups, S.ZONES_WITHOUT_PICKUPS_SQL),
    "implausible_trips": (jobs.implausible_trips, S.IMPLAUSIBLE_TRIPS_SQL),
    "store_and_forward_share": (jobs.store_and_forward_share, S.STORE_AND_FORWARD_SHARE_SQL),
    "restated_days_diff": (jobs.restated_days_diff, S.RESTATED_DAYS_DIFF_SQL),
    "passenger_count_distribution": (jobs.passenger_count_distribution, S.PASSENGER_COUNT_DISTRIBUTION_SQL),
    "od_borough_matrix": (jobs.od_borough_matrix, S.OD_BOROUGH_MATRIX_SQL),
    "top_od_pairs_daily": (jobs.top_od_pairs_daily, S.TOP_OD_PAIRS_DAILY_SQL),
    "zone_daily_share": (jobs.zone_daily_share, S.ZONE_DAILY_SHARE_SQL),
    "rolling_7day_zone_trips": (jobs.rolling_7day_zone_trips, S.ROLLING_7DAY_ZONE_TRIPS_SQL),
    "week_over_week_vendor_revenue": (jobs.week_over_week_vendor_revenue, S.WEEK_OVER_WEEK_VENDOR_REVENUE_SQL),
    "month_to_date_revenue_vendor": (jobs.month_to_date_revenue_vendor, S.MONTH_TO_DATE_REVENUE_VENDOR_SQL),
    "busiest_hour_per_zone_daily": (jobs.busiest_hour_per_zone_daily, S.BUSIEST_HOUR_PER_ZONE_DAILY_SQL),
    "hourly_demand_profile": (jobs.hourly_demand_profile, S.HOURLY_DEMAND_PROFILE_SQL),
    "revenue_rollup_borough_zone": (jobs.revenue_rollup_borough_zone, S.REVENUE_ROLLUP_BOROUGH_ZONE_SQL),
    "payment_type_revenue_monthly": (jobs.payment_type_revenue_monthly, S.PAYMENT_TYPE_REVENUE_MONTHLY_SQL),
    "tip_rate_by_hour": (jobs.tip_rate_by_hour, S.TIP_RATE_BY_HOUR_SQL),
    "airport_trip_summary": (jobs.airport_trip_summary, S.AIRPORT_TRIP_SUMMARY_SQL),
    "congestion_surcharge_daily": (jobs.congestion_surcharge_daily, S.CONGESTION_SURCHARGE_DAILY_SQL),
    "trip_duration_percentiles_zone": (jobs.trip_duration_percentiles_zone, S.TRIP_DURATION_PERCENTILES_ZONE_SQL),
    "fare_per_mile_vendor_monthly": (jobs.fare_per_mile_vendor_monthly, S.FARE_PER_MILE_VENDOR_MONTHLY_SQL),
    "distinct_active_zones_daily": (jobs.distinct_active_zones_daily, S.DISTINCT_ACTIVE_ZONES_DAILY_SQL),
    "monthly_kpi_summary": (jobs.monthly_kpi_summary, S.MONTHLY_KPI_SUMMARY_SQL),
    "zone_month_over_month": (jobs.zone_month_over_month, S.ZONE_MONTH_OVER_MONTH_SQL),
    "vendor_market_share_daily": (jobs.vendor_market_share_daily, S.VENDOR_MARKET_SHARE_DAILY_SQL),
    "hourly_dropoffs": (jobs.hourly_dropoffs, S.HOURLY_DROPOFFS_SQL),
    "hourly_pickups_dense": (jobs.hourly_pickups_dense, S.HOURLY_PICKUPS_DENSE_SQL),
    "trip_distance_histogram": (jobs.trip_distance_histogram, S.TRIP_DISTANCE_HISTOGRAM_SQL),
    "borough_daily_revenue": (jobs.borough_daily_revenue, S.BOROUGH_DAILY_REVENUE_SQL),
    "weekly_revenue_vendor_by_week_year": (
        jobs.weekly_revenue_vendor_by_week_year,
        S.WEEKLY_REVENUE_VENDOR_BY_WEEK_YEAR_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_dir, name, scale):
    job, query = CASES[name]
    root = str(data_dir / scale)
    assert_same(job(spark, root), duck(query, root))
