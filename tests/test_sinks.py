"""Curated write modes, partition pruning, report folders and warehouse publishing."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tripwright.plans.etl import run_etl
from tripwright.plans.inputs import enriched, month_files
from tripwright.sinks.curated import (
    IncompleteOutputError,
    curated_dates,
    curated_snapshot,
    read_curated,
    restate_days,
    write_curated,
)


@pytest.fixture(scope="module")
def quarter(spark, sf001):
    return enriched(spark, sf001).persist()


def _dates(spark, path):
    return {str(d) for d in curated_dates(curated_snapshot(spark, path))}


def test_overwrite_append_and_dynamic(spark, quarter, tmp_root):
    path = os.path.join(tmp_root, "curated")
    write_curated(quarter, path)
    total, dates = quarter.count(), _dates(spark, path)
    one_day = quarter.where("pickup_date = DATE '2023-02-06'")
    day_rows = one_day.count()
    assert day_rows > 0

    write_curated(one_day.limit(1), path, mode="overwrite", dynamic=True)
    assert read_curated(spark, path).count() == total - day_rows + 1
    assert _dates(spark, path) == dates

    write_curated(one_day, path, mode="overwrite", dynamic=True)
    assert read_curated(spark, path).count() == total

    write_curated(one_day, path, mode="append")
    assert read_curated(spark, path).count() == total + day_rows

    write_curated(one_day, path, mode="overwrite")
    assert read_curated(spark, path).count() == day_rows
    assert _dates(spark, path) == {"2023-02-06"}


def test_null_dates_round_trip(spark, quarter, tmp_root):
    path = os.path.join(tmp_root, "curated")
    write_curated(quarter, path)
    assert read_curated(spark, path).where("pickup_date IS NULL").count() == quarter.where(
        "pickup_date IS NULL"
    ).count()


def test_range_read_prunes_partitions(spark, quarter, tmp_root):
    path = os.path.join(tmp_root, "curated")
    write_curated(quarter, path)
    ranged = read_curated(spark, path, first="2023-02-10", last="2023-02-16")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "pickup_date" in plan
    expected = quarter.where("pickup_date BETWEEN DATE '2023-02-10' AND DATE '2023-02-16'").count()
    assert ranged.count() == expected


def test_incomplete_output_is_refused(spark, quarter, tmp_root):
    path = os.path.join(tmp_root, "curated")
    with pytest.raises(PySparkException, match="stopped part-way"):
        write_curated(quarter.withColumn("VendorID", F.raise_error(F.lit("stopped part-way")).cast("int")), path)
    with pytest.raises(IncompleteOutputError):
        read_curated(spark, path)


def test_restatement_refuses_empty_day_and_reports_others(spark, quarter, tmp_root):
    path = os.path.join(tmp_root, "curated")
    write_curated(quarter, path)
    side = restate_days(quarter.where("pickup_date = DATE '2023-02-06' OR pickup_date = DATE '2023-02-07'"),
                        path, ["2023-02-06"])
    assert [r.pickup_date.isoformat() for r in side.collect()] == ["2023-02-07"]
    with pytest.raises(ValueError, match="2023-02-08"):
        restate_days(quarter.where("pickup_date = DATE '2023-02-06'"), path, ["2023-02-06", "2023-02-08"])


def test_etl_rerun_replaces_everything(spark, sf001, tmp_root):
    curated, reports = os.path.join(tmp_root, "curated"), os.path.join(tmp_root, "reports")
    files, zones = month_files(sf001), f"{sf001}/taxi_zone_lookup.parquet"
    run_etl(spark, files, zones, curated, reports)
    first = sorted((tuple(r) for r in read_curated(spark, curated).collect()), key=repr)
    run_etl(spark, files, zones, curated, reports)
    second = sorted((tuple(r) for r in read_curated(spark, curated).collect()), key=repr)
    assert first == second
    assert sorted(os.listdir(reports)) == ["hourly_pickups", "top10_zones_daily", "weekly_revenue_vendor"]
