"""The zone lookup: location ID to borough, zone and service zone."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.schema import ZONE_COLUMNS
from tripwright.sources.metadata import parquet_schema, remember, remembered


# Row counts of validated lookups, learnt by the validation job, so joins can
# decide on broadcasting without counting again.
KNOWN_ROWS: "weakref.WeakKeyDictionary[DataFrame, int]" = weakref.WeakKeyDictionary()


class ConflictingZonesError(ValueError):
    """One location ID has lookup rows that disagree."""


def read_zones(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the lookup from CSV (header, inferred types) or Parquet.

    The format follows the file extension unless ``fmt`` is given. CSV fields
    keep their literal text: 'N/A' stays text and only an empty field is NULL.
    """
    kind = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if kind == "csv":
        return spark.read.csv(path, header=True, inferSchema=True, nullValue="")
    return spark.read.format(kind).load(path)


def load_zone_file(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read and validate the lookup at ``path``; the validation runs once per file version."""
    kind = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    raw = read_zones(spark, path, fmt) if kind == "csv" else spark.read.schema(
        parquet_schema(spark, path)).parquet(path)
    rows = remembered(spark, path, "zone_lookup_rows")
    if rows is None:
        lookup = load_zone_lookup(raw)
        remember(spark, path, "zone_lookup_rows", KNOWN_ROWS[lookup])
        return lookup
    lookup = _typed(raw)
    KNOWN_ROWS[lookup] = rows
    return lookup


def _typed(zones: DataFrame) -> DataFrame:
    lower = {f.name.lower(): f.name for f in zones.schema.fields}
    cols = []
    for name, dtype in ZONE_COLUMNS:
        stored = lower.get(name.lower())
        if stored is None and name != "service_zone":
            raise ValueError(f"zone lookup lacks column {name}")
        cols.append(
            (F.col(f"`{stored}`").try_cast(dtype) if stored else F.lit(None).cast(dtype)).alias(name)
        )
    return zones.select(*cols).where(F.col("LocationID").isNotNull()).distinct()


def load_zone_lookup(zones: DataFrame) -> DataFrame:
    """Validate the lookup: one row per non-NULL LocationID.

    Columns are typed (LocationID bigint, the names as stored), identical
    repeats collapse, NULL IDs are dropped. An ID whose rows differ in any
    column raises ``ConflictingZonesError``, which names every such ID. Names are never
    trimmed or re-cased. This runs one small job over the lookup, which also
    records its row count for the broadcast decision of later joins.
    """
    typed = _typed(zones)
    per_id = typed.groupBy("LocationID").agg(F.count(F.lit(1)).alias("_rows"))
    summary = per_id.agg(
        F.sum("_rows").alias("rows"), F.count(F.when(F.col("_rows") > 1, F.lit(1))).alias("conflicts")
    ).first()
    if summary["conflicts"]:
        ids = per_id.where(F.col("_rows") > 1).select("LocationID").orderBy("LocationID").collect()
        listed = ", ".join(str(r.LocationID) for r in ids)
        raise ConflictingZonesError(f"conflicting zone lookup rows for LocationID {listed}")
    KNOWN_ROWS[typed] = summary["rows"] or 0
    return typed
