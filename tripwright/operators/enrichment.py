"""Attaching zone names to trips.

The lookup is one small dimension used in two roles, pickup and drop-off.
Both joins are left joins on a validated lookup with one row per ID, so
enrichment never drops or multiplies a trip. The lookup is broadcast only
after its row count is checked against ``broadcast_max_rows``; beyond that
the joins fall back to shuffle joins planned by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.sources.zones import KNOWN_ROWS

# Lookups up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def zone_roles(
    lookup: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS, row_bound: int | None = None
) -> DataFrame:
    """The (LocationID, Borough, Zone) side of the joins, hinted for broadcast if small.

    The size comes from the lookup's validation, from ``row_bound`` (an upper
    bound, such as the size of the lookup a filtered one came from), or from
    a count.
    """
    side = lookup.select("LocationID", "Borough", "Zone")
    rows = KNOWN_ROWS.get(lookup, row_bound)
    if rows is None:
        rows = side.count()
    if broadcast_max_rows > 0 and rows <= broadcast_max_rows:
        return F.broadcast(side)
    return side


def enrich_zones(
    clean: DataFrame,
    lookup: DataFrame,
    pickup: bool = True,
    dropoff: bool = True,
    broadcast_max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Clean trips plus PU_Borough, PU_Zone, DO_Borough and DO_Zone.

    ``lookup`` must be validated (``load_zone_lookup``). A NULL or unmatched
    ID gives NULL names; names are copied as stored. Reports that use only
    pickup zones pass ``dropoff=False`` and skip the second join.
    """
    side = zone_roles(lookup, broadcast_max_rows)
    out, names = clean, [F.col(f"`{c}`") for c in clean.columns]
    roles = [("PU", "PULocationID", pickup), ("DO", "DOLocationID", dropoff)]
    for prefix, id_col, wanted in roles:
        if not wanted:
            continue
        # Both roles join the same side under different aliases, so Spark
        # builds and broadcasts the lookup once and reuses it.
        role = side.alias(prefix)
        out = out.join(role, F.col(id_col).cast("bigint") == F.col(f"{prefix}.LocationID"), "left")
        names += [
            F.col(f"{prefix}.Borough").alias(f"{prefix}_Borough"),
            F.col(f"{prefix}.Zone").alias(f"{prefix}_Zone"),
        ]
    return out.select(*names)
