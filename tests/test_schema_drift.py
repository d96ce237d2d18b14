"""The schema drift report, checked against the files' stored schemas."""

from __future__ import annotations

import pyarrow.parquet as pq

from tripwright.plans import jobs
from tripwright.schema import TRIP_COLUMNS


def test_drift_report_covers_every_column(spark, sf001):
    rows = jobs.schema_drift(spark, sf001).collect()
    by_key = {(r.source_month, r.column): r for r in rows}
    for month in ("2023-01", "2023-02", "2023-03"):
        stored = pq.ParquetFile(f"{sf001}/yellow_tripdata_{month.replace('-', '_')}.parquet").schema_arrow.names
        lower = {n.lower(): n for n in stored}
        for name, dtype in TRIP_COLUMNS:
            r = by_key[(month, name)]
            assert r.target_type == dtype.simpleString()
            if name.lower() not in lower:
                assert r.status == "missing" and r.stored_name is None
            elif lower[name.lower()] != name:
                assert r.status == "renamed" and r.stored_name == lower[name.lower()]
            else:
                assert r.status in ("same", "retyped")
        extra = [n for n in stored if n.lower() not in {c.lower() for c, _ in TRIP_COLUMNS}]
        assert {c for (m, c), r in by_key.items() if m == month and r.status == "extra"} == set(extra)
    assert by_key[("2023-01", "passenger_count")].status == "retyped"
    assert by_key[("2023-02", "airport_fee")].status == "renamed"
    assert by_key[("2023-02", "VendorID")].status == "same"
