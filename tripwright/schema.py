"""Column names and types of trips, zones and the curated dataset."""

from __future__ import annotations

from pyspark.sql import types as T

# Name of the column that says which delivered file a trip came from.
SOURCE = "source_month"

PICKUP_TS = "tpep_pickup_datetime"
DROPOFF_TS = "tpep_dropoff_datetime"

# Target layout of a converted trip row: (name, Spark type) in output order.
TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    (PICKUP_TS, T.TimestampNTZType()),
    (DROPOFF_TS, T.TimestampNTZType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]
TRIP_NAMES: list[str] = [name for name, _ in TRIP_COLUMNS]

# Columns a monthly file must carry; the others become NULL when absent.
REQUIRED_TRIP_COLUMNS: tuple[str, ...] = (
    "VendorID",
    PICKUP_TS,
    "passenger_count",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "fare_amount",
    "total_amount",
)

DERIVED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("pickup_date", T.DateType()),
    ("pickup_hour", T.IntegerType()),
    ("week_of_year", T.IntegerType()),
    ("vendor_name", T.StringType()),
]
CLEAN_NAMES: list[str] = TRIP_NAMES + [name for name, _ in DERIVED_COLUMNS]

ZONE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("LocationID", T.LongType()),
    ("Borough", T.StringType()),
    ("Zone", T.StringType()),
    ("service_zone", T.StringType()),
]
ZONE_NAMES: list[str] = [name for name, _ in ZONE_COLUMNS]

ENRICH_NAMES: list[str] = ["PU_Borough", "PU_Zone", "DO_Borough", "DO_Zone"]
CURATED_NAMES: list[str] = CLEAN_NAMES + ENRICH_NAMES

# Names with a meaning of their own in the curated dataset, in lower case. Any
# other column that a delivery brings is kept as it comes.
OWN_NAMES: frozenset[str] = frozenset(n.lower() for n in [*CURATED_NAMES, SOURCE, "load"])

# Vendor codes with a published name; any other code is shown as its number.
VENDOR_NAMES: dict[int, str] = {1: "Creative", 2: "VeriFone"}
UNKNOWN_VENDOR = "Unknown"


def struct(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    """A nullable StructType from (name, type) pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


TRIP_SCHEMA = struct(TRIP_COLUMNS)
CLEAN_SCHEMA = struct(TRIP_COLUMNS + DERIVED_COLUMNS)
CURATED_SCHEMA = struct(
    TRIP_COLUMNS + DERIVED_COLUMNS + [(n, T.StringType()) for n in ENRICH_NAMES]
)
ZONE_SCHEMA = struct(ZONE_COLUMNS)
