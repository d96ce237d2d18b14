"""Locating a job's inputs under a data root.

A data root is a folder holding one trip file per month
(``yellow_tripdata_YYYY_MM.parquet``), optional re-issues of a month
(``yellow_tripdata_YYYY_MM_redelivery.parquet``) and the zone lookup
(``taxi_zone_lookup.parquet`` or ``.csv``). Every helper returns a lazy
DataFrame; only the zone lookup's validation runs a (small) job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators.cleaning import clean_trips
from tripwright.operators.enrichment import enrich_zones
from tripwright.schema import SOURCE
from tripwright.sources.trips import month_path, read_drifted_trips
from tripwright.sources.zones import load_zone_file
from tripwright.workspace import path_exists

# The months the jobs read unless told otherwise: the first quarter of 2023.
DEFAULT_MONTHS: tuple[str, ...] = ("2023-01", "2023-02", "2023-03")

# Days that February's re-issue restates as a whole.
RESTATED_DAYS = ("2023-02-06", "2023-02-13", "2023-02-27")

ZONE_FILE_NAMES = ("taxi_zone_lookup.parquet", "taxi_zone_lookup.csv")


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def month_files(root: str, months: Sequence[str] = DEFAULT_MONTHS) -> dict[str, str]:
    """Month text -> trip file path, in the given order."""
    return {m: month_path(root, m) for m in dict.fromkeys(months)}


def redelivery_path(root: str, month: str) -> str:
    return month_path(root, month).replace(".parquet", "_redelivery.parquet")


def converted_trips(
    spark: SparkSession,
    root: str,
    months: Sequence[str] = DEFAULT_MONTHS,
    source_column: str | None = None,
) -> DataFrame:
    """All rows of the months' files in the target layout, optionally tagged by month."""
    return read_drifted_trips(spark, month_files(root, months), source_column=source_column)


def zone_file(spark: SparkSession, root: str) -> str:
    """Path of the zone lookup file of a data root (Parquet preferred over CSV)."""
    for name in ZONE_FILE_NAMES:
        path = f"{root.rstrip('/')}/{name}"
        if path_exists(spark, path):
            return path
    raise FileNotFoundError(f"{root}: no zone lookup ({' or '.join(ZONE_FILE_NAMES)})")


def zone_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The validated zone lookup of a data root."""
    return load_zone_file(spark, zone_file(spark, root))


def clean(
    spark: SparkSession,
    root: str,
    months: Sequence[str] = DEFAULT_MONTHS,
    source_column: str | None = None,
) -> DataFrame:
    """Clean trips of the months, optionally tagged with their file's month."""
    keep = (source_column,) if source_column else ()
    return clean_trips(converted_trips(spark, root, months, source_column), keep=keep)


def enriched(
    spark: SparkSession,
    root: str,
    months: Sequence[str] = DEFAULT_MONTHS,
    pickup: bool = True,
    dropoff: bool = True,
    source_column: str | None = None,
) -> DataFrame:
    """Clean trips of the months with zone names attached."""
    return enrich_zones(
        clean(spark, root, months, source_column),
        zone_lookup(spark, root),
        pickup=pickup,
        dropoff=dropoff,
    )


def reissue(spark: SparkSession, root: str, month: str = "2023-02") -> DataFrame:
    """Enriched trips of a month's corrected re-issue, marked as a delivery of their own."""
    trips = read_drifted_trips(spark, {f"{month}-redelivery": redelivery_path(root, month)}, source_column=SOURCE)
    return enrich_zones(clean_trips(trips, keep=(SOURCE,)), zone_lookup(spark, root))
