"""Vendor names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwright.schema import UNKNOWN_VENDOR, VENDOR_NAMES


def vendor_name(vendor_id: Column | str, names: dict[int, str] | None = None) -> Column:
    """Name of a vendor code: a published name, else the code as text, NULL as 'Unknown'."""
    v = F.col(vendor_id) if isinstance(vendor_id, str) else vendor_id
    mapping = VENDOR_NAMES if names is None else names
    expr = None
    for code, name in mapping.items():
        expr = F.when(v == code, F.lit(name)) if expr is None else expr.when(v == code, F.lit(name))
    fallback = F.coalesce(v.cast("string"), F.lit(UNKNOWN_VENDOR))
    return fallback if expr is None else expr.otherwise(fallback)
