"""The batch ETL job: monthly files in; curated dataset, three reports and an
optional warehouse publish out.

Order of work:

1. Settings are validated (warehouse options included) before anything is
   written, and every input file's schema is checked, so a file lacking a
   required column fails the run, naming the file, before any write.
2. Trips are converted, cleaned and enriched in one narrow pipeline (scan,
   casts, filter, two broadcast joins), and written once as the curated
   dataset, partitioned by pickup_date.
3. With a full overwrite, the reports are computed from the curated dataset
   just written: a column-pruned Parquet scan instead of recomputing the
   pipeline or caching the enriched trips. An append run computes them from
   the run's own inputs, scanned again for the few columns of each report.

Every output is replaced on each run, and readers ignore folders whose write
did not commit, so a run that stopped part-way and is started again leaves
the same outputs as one uninterrupted run.

``add_month`` and ``replace_month`` keep these outputs up to date as further
deliveries come: they read the delivered file alone, and the reports are
computed again only for the days and weeks it touches.

A column that a file brings and the job doesn't know is kept: the curated
dataset gains it, NULL for the trips of files without it. Reports stay as they are.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators.cleaning import clean_trips
from tripwright.operators.enrichment import enrich_zones
from tripwright.operators.reports import (
    daily_zone_trips,
    hourly_pickups,
    top_zones_daily,
    weekly_revenue_vendor,
)
from tripwright.schema import SOURCE, TRIP_NAMES
from tripwright.sinks.curated import curated_snapshot, read_curated, replace_delivery, write_curated, write_rejected
from tripwright.sinks.reports import Report, refresh_reports, write_reports
from tripwright.sinks.warehouse import WarehouseSettings, publish_reports
from tripwright.sources.trips import existing_months, read_drifted_trips
from tripwright.sources.zones import load_zone_file



def _top_zones(enriched: DataFrame, k: int = 10) -> DataFrame:
    return top_zones_daily(daily_zone_trips(enriched), k=k)


REPORTS = {
    "hourly_pickups": Report(hourly_pickups),
    "top10_zones_daily": Report(_top_zones),
    "weekly_revenue_vendor": Report(weekly_revenue_vendor, scope="week_of_year"),
}
REPORT_NAMES = tuple(REPORTS)


@dataclass
class EtlResult:
    curated_path: str
    report_paths: dict[str, str]
    published: DataFrame | None


def build_reports(enriched: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The job's three reports from enriched (or clean, for revenue) trips."""
    builds = {name: report.build for name, report in REPORTS.items()} | {"top10_zones_daily": partial(_top_zones, k=k)}
    return {name: build(enriched) for name, build in builds.items()}


def _delivery(source: str) -> str:
    """Name under which the curated dataset remembers that it holds a delivered file."""
    return f"delivery {source}"


def _enriched(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    return enrich_zones(clean_trips(trips, keep=[c for c in trips.columns if c not in TRIP_NAMES]), lookup)


def run_etl(
    spark: SparkSession,
    inputs: Sequence[str] | Mapping[str, str],
    zone_path: str,
    curated_out: str,
    reports_out: str,
    warehouse: WarehouseSettings | None = None,
    curated_mode: str = "overwrite",
    rejected_out: str | None = None,
) -> EtlResult:
    """Run the whole job once; see the module docstring for the order of work.

    With ``rejected_out``, the trips cleaning drops are first quarantined
    there with their reasons, and the counts are checked to add up.
    """
    settings = warehouse or WarehouseSettings()
    settings.validate()
    if curated_mode not in ("overwrite", "append"):
        raise ValueError(f"curated_mode must be overwrite or append, not {curated_mode!r}")
    trips = read_drifted_trips(spark, inputs, source_column=SOURCE, unknown_columns=True)
    enriched = _enriched(trips, load_zone_file(spark, zone_path))

    if rejected_out:
        write_rejected(trips, rejected_out)
    write_curated(enriched, curated_out, mode=curated_mode, holds=[_delivery(source) for source in inputs])
    # After an append the dataset holds more than this run's trips, so reports
    # scan the inputs again, each only the few columns it needs.
    snapshot = curated_snapshot(spark, curated_out) if curated_mode == "overwrite" else None
    source = read_curated(spark, curated_out, snapshot=snapshot) if snapshot else enriched
    paths = write_reports(build_reports(source), reports_out, snapshot.version if snapshot else None)
    published = None
    if settings.is_enabled:
        written = {n: spark.read.parquet(p) for n, p in paths.items()}
        published = publish_reports(spark, written, settings)
    return EtlResult(curated_out, paths, published)


def load_record(spark: SparkSession, inputs: Sequence[str] | Mapping[str, str], curated: str) -> DataFrame:
    """What each input file contributed: its ``input_rows`` and the ``clean_rows`` in the curated dataset.

    Both counts read a single column. A file without a clean trip has 0.
    """
    delivered = read_drifted_trips(spark, inputs, source_column=SOURCE).groupBy(SOURCE).agg(F.count(F.lit(1)).alias("input_rows"))
    clean = read_curated(spark, curated, keep=[SOURCE]).groupBy(SOURCE).agg(F.count(F.lit(1)).alias("clean_rows"))
    return delivered.join(clean, SOURCE, "left").fillna(0, ["clean_rows"])


def add_month(
    spark: SparkSession, month: str, path: str, zone_path: str, curated: str, reports: str
) -> bool:
    """Add a newly delivered month to the curated dataset and bring the reports up to date.

    A month that the dataset already holds under this name is not added again,
    so a load whose outcome is in doubt can be repeated. Returns whether
    trips were added. Only this month's file is read; trips it dates in other
    months stand beside those of the other files.
    """
    trips = read_drifted_trips(spark, {month: path}, source_column=SOURCE, unknown_columns=True)
    added = write_curated(_enriched(trips, load_zone_file(spark, zone_path)), curated, mode="append", work=_delivery(month))
    refresh_reports(spark, curated, reports, REPORTS)
    return added


def replace_month(
    spark: SparkSession, month: str, path: str, zone_path: str, curated: str, reports: str
) -> None:
    """Replace a month loaded from a wrong file by its right one, and the reports with it.

    All trips that came with the wrong file go, whatever their date, and no
    others. Running it again gives the same outputs.
    """
    trips = read_drifted_trips(spark, {month: path}, source_column=SOURCE, unknown_columns=True)
    replace_delivery(_enriched(trips, load_zone_file(spark, zone_path)), curated, month, holds=[_delivery(month)])
    refresh_reports(spark, curated, reports, REPORTS)


def _parse_args(argv: Sequence[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(description="Monthly trip files to curated dataset and reports")
    p.add_argument("--input_paths", nargs="+")
    p.add_argument("--months", nargs="+", metavar="YYYY-MM")
    p.add_argument("--input_root", default=".")
    p.add_argument("--zone_csv", required=True, help="zone lookup, CSV or Parquet")
    p.add_argument("--curated_out", required=True)
    p.add_argument("--aggregates_out", required=True)
    p.add_argument("--curated_mode", default="overwrite", choices=["overwrite", "append"])
    p.add_argument("--rejected_out", default=None, help="folder for the trips cleaning drops")
    p.add_argument("--write_warehouse", default=os.getenv("WAREHOUSE_ENABLED", "false"))
    p.add_argument("--warehouse_format", default=os.getenv("WAREHOUSE_FORMAT", "snowflake"))
    p.add_argument("--warehouse_option", action="append", default=[], metavar="KEY=VALUE")
    return p.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Command-line entry; credentials come from the environment, never arguments."""
    args = _parse_args(argv)
    if bool(args.input_paths) == bool(args.months):
        raise SystemExit("give either --input_paths or --months with --input_root")
    options = dict(kv.split("=", 1) for kv in args.warehouse_option)
    settings = WarehouseSettings(
        enabled=args.write_warehouse,
        fmt=args.warehouse_format,
        options=options,
        private_key=os.getenv("WAREHOUSE_PRIVATE_KEY", ""),
        passphrase=os.getenv("WAREHOUSE_PRIVATE_KEY_PASSPHRASE", ""),
        password=os.getenv("WAREHOUSE_PASSWORD", ""),
    )
    spark = SparkSession.builder.appName("tripwright-etl").getOrCreate()
    try:
        run_etl(
            spark,
            args.input_paths or existing_months(spark, args.input_root, args.months),
            args.zone_csv,
            args.curated_out,
            args.aggregates_out,
            warehouse=settings,
            curated_mode=args.curated_mode,
            rejected_out=args.rejected_out,
        )
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
