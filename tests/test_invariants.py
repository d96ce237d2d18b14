"""Results that must not depend on partitioning, and cleanup after a failed run."""

from __future__ import annotations

import os

import pytest

from tripwright.plans import jobs
from tripwright.plans.etl import run_etl
from tripwright.plans.inputs import month_files


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", [jobs.weekly_revenue_vendor, jobs.top10_zones_daily_unique_rank,
                                 jobs.month_to_date_revenue_vendor, jobs.trip_duration_percentiles_zone])
def test_same_result_for_any_partitioning(spark, sf001, job):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "3", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(_rows(job(spark, sf001).repartition(int(n))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1] == results[2]


def test_failed_append_run_releases_its_cache(spark, sf001, tmp_root):
    blocker = os.path.join(tmp_root, "reports")
    with open(blocker, "w") as f:
        f.write("a file where the report folder should go\n")
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    with pytest.raises(Exception):
        run_etl(spark, month_files(sf001), f"{sf001}/taxi_zone_lookup.parquet",
                os.path.join(tmp_root, "curated"), os.path.join(blocker, "x"), curated_mode="append")
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
