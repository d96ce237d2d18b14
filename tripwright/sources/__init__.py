"""Scans: monthly trip files (with schema drift), month selection and the zone lookup."""

from tripwright.sources.trips import (
    MissingColumnsError,
    MissingMonthsError,
    conform_trips,
    month_path,
    read_drifted_trips,
    read_months,
    read_trips,
    schema_drift_report,
)
from tripwright.sources.zones import ConflictingZonesError, load_zone_file, load_zone_lookup, read_zones

__all__ = [
    "ConflictingZonesError",
    "MissingColumnsError",
    "MissingMonthsError",
    "conform_trips",
    "load_zone_file",
    "load_zone_lookup",
    "month_path",
    "read_drifted_trips",
    "read_months",
    "read_trips",
    "read_zones",
    "schema_drift_report",
]
