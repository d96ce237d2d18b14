"""Keeping the curated dataset and its reports: failures, months, refreshes and compaction."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tripwright.plans.etl import add_month, build_reports, replace_month, run_etl
from tripwright.plans.inputs import enriched, month_files, redelivery_path, reissue
from tripwright.schema import SOURCE
from tripwright.sinks.curated import (
    compact_curated,
    read_curated,
    restate_days,
    write_curated,
)
from tripwright.streaming.totals import latest_rows, update_log_writer

JANUARY, FEBRUARY, MARCH = "2023-01", "2023-02", "2023-03"


@pytest.fixture(scope="module")
def months(spark, sf001):
    return {m: enriched(spark, sf001, months=[m], source_column=SOURCE).persist() for m in (JANUARY, FEBRUARY, MARCH)}


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _broken(df):
    """Rows that stop a write after part of them is written."""
    error = F.raise_error(F.lit("stopped part-way"))
    return df.withColumn("VendorID", F.when(F.col("pickup_date") == "2023-02-20", error).otherwise(F.col("VendorID")).cast("int"))


def test_a_reader_keeps_the_version_it_opened(spark, months, tmp_root):
    path = f"{tmp_root}/curated"
    write_curated(months[JANUARY], path)
    opened = read_curated(spark, path)
    write_curated(months[FEBRUARY], path)
    assert opened.count() == months[JANUARY].count()


def _assert_reports_fresh(spark, curated, reports):
    for name, fresh in build_reports(read_curated(spark, curated)).items():
        assert _rows(spark.read.schema(fresh.schema).parquet(f"{reports}/{name}")) == _rows(fresh), name


def test_months_are_added_once_and_replaced_whole(spark, sf001, tmp_root):
    files, zones = month_files(sf001), f"{sf001}/taxi_zone_lookup.parquet"
    curated, reports = f"{tmp_root}/curated", f"{tmp_root}/reports"
    run_etl(spark, {JANUARY: files[JANUARY]}, zones, curated, reports)
    assert not add_month(spark, JANUARY, files[JANUARY], zones, curated, reports)
    # February comes with the wrong file at first.
    assert add_month(spark, FEBRUARY, redelivery_path(sf001, FEBRUARY), zones, curated, reports)
    assert add_month(spark, MARCH, files[MARCH], zones, curated, reports)
    assert not add_month(spark, MARCH, files[MARCH], zones, curated, reports)
    _assert_reports_fresh(spark, curated, reports)
    for _ in range(2):
        replace_month(spark, FEBRUARY, files[FEBRUARY], zones, curated, reports)
        assert _rows(read_curated(spark, curated)) == _rows(enriched(spark, sf001))
        _assert_reports_fresh(spark, curated, reports)


def test_a_repeated_restatement_keeps_later_trips(spark, sf001, months, tmp_root):
    path, again = f"{tmp_root}/curated", reissue(spark, sf001)
    write_curated(months[FEBRUARY], path)
    restate_days(again, path, ["2023-02-06"], work="first re-issue")
    write_curated(months[FEBRUARY].where("pickup_date = '2023-02-06'"), path, mode="append")
    before = read_curated(spark, path).count()
    restate_days(again, path, ["2023-02-06"], work="first re-issue")
    assert read_curated(spark, path).count() == before


def test_a_new_column_is_kept_through_every_later_change(spark, sf001, tmp_root):
    # The fee columns are made up for the test.
    files, zones = month_files(sf001), f"{sf001}/taxi_zone_lookup.parquet"
    curated, reports = f"{tmp_root}/curated", f"{tmp_root}/reports"
    run_etl(spark, {JANUARY: files[JANUARY]}, zones, curated, reports)
    with_fee, other_case = f"{tmp_root}/with_fee", f"{tmp_root}/other_case"
    spark.read.parquet(files[FEBRUARY]).withColumn("night_fee", F.col("extra").cast("double")).write.parquet(with_fee)
    spark.read.parquet(files[MARCH]).withColumn("Night_Fee", F.lit(2)).withColumn("pickup_date", F.lit("x")).write.parquet(other_case)
    add_month(spark, FEBRUARY, with_fee, zones, curated, reports)
    add_month(spark, MARCH, other_case, zones, curated, reports)
    fee = {JANUARY: F.lit(None), FEBRUARY: F.col("extra"), MARCH: F.lit(2)}
    parts = [enriched(spark, sf001, months=[m]).withColumn("night_fee", f.cast("double")) for m, f in fee.items()]
    wanted = sum(map(_rows, parts), Counter())

    def check():
        held = read_curated(spark, curated)
        assert held.columns == parts[0].columns and _rows(held) == wanted
        _assert_reports_fresh(spark, curated, reports)

    check()
    compact_curated(spark, curated, "2023-03-31")
    check()
    replace_month(spark, MARCH, other_case, zones, curated, reports)
    check()
    # A value that the column's type can't hold stops the write and changes nothing.
    bad = enriched(spark, sf001, months=[MARCH]).withColumn("night_fee", F.lit("none"))
    with pytest.raises(PySparkException, match="night_fee"):
        write_curated(bad, curated, mode="append")
    check()
    # A full overwrite starts from the layout of its own rows.
    write_curated(enriched(spark, sf001, months=[MARCH]), curated)
    assert "night_fee" not in read_curated(spark, curated).columns


def _files(spark, path, date):
    return read_curated(spark, path, dates=[date]).select("VendorID").inputFiles()


def test_compaction_splits_large_dates(spark, months, tmp_root):
    path, day = f"{tmp_root}/curated", dt.date(2023, 2, 6)
    rows = months[FEBRUARY].where(F.col("pickup_date") == day)
    write_curated(rows.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(400)))).drop("n").repartition(16), path, rebalance=False)
    size = sum(os.path.getsize(f.removeprefix("file://")) for f in _files(spark, path, day))
    assert [r.files_after for r in compact_curated(spark, path, day, target_bytes=size // 4 + 1).collect()] == [4]
    assert len(_files(spark, path, day)) == 4
    assert compact_curated(spark, path, day, target_bytes=size // 4 + 1).count() == 0


def test_running_totals_read_one_era(spark, tmp_root):
    path = f"{tmp_root}/updates"
    write = update_log_writer(path, ["key"], era_batches=3)
    for batch in [0, 1, 2, 3, 3, 4, 5, 6, 7]:
        write(spark.createDataFrame([(batch % 4, batch), (None, batch)], "key int, total long"), batch)
    current = latest_rows(spark, path, ["key"], ["total"])
    assert {r.key: r.total for r in current.collect()} == {0: 4, 1: 5, 2: 6, 3: 7, None: 7}
    assert all("/era=00000002/" in f for f in current.inputFiles())
