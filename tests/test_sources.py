"""Drift-tolerant scans, month selection and the zone lookup."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripwright.sources.trips import (
    MissingColumnsError,
    MissingMonthsError,
    UnusableFilesError,
    read_drifted_trips,
    read_months,
)
from tripwright.sources.zones import ConflictingZonesError, load_zone_lookup, read_zones


def _write(path: str, columns: dict) -> str:
    pq.write_table(pa.table(columns), path)
    return path


@pytest.fixture()
def drifted_pair(tmp_root):
    ts = [dt.datetime(2023, 1, 5, 10, 0), dt.datetime(2023, 1, 5, 11, 0)]
    a = _write(os.path.join(tmp_root, "a.parquet"), {
        "VendorID": pa.array([1, 2], pa.int64()),
        "tpep_pickup_datetime": pa.array(ts, pa.timestamp("us")),
        "passenger_count": pa.array([1.0, 2.9], pa.float64()),
        "trip_distance": pa.array([1.5, 2.5], pa.float64()),
        "PULocationID": pa.array([10, 11], pa.int64()),
        "DOLocationID": pa.array([12, 13], pa.int64()),
        "fare_amount": pa.array([5.0, 6.0], pa.float64()),
        "total_amount": pa.array([7.0, 8.0], pa.float64()),
        "airport_fee": pa.array([1.25, None], pa.float64()),
    })
    b = _write(os.path.join(tmp_root, "b.parquet"), {
        "VendorID": pa.array([6], pa.int32()),
        "tpep_pickup_datetime": pa.array(ts[:1], pa.timestamp("us")),
        "tpep_dropoff_datetime": pa.array([dt.datetime(2023, 1, 5, 10, 30)], pa.timestamp("us")),
        "passenger_count": pa.array([3], pa.int64()),
        "trip_distance": pa.array([3.5], pa.float64()),
        "PULocationID": pa.array([14], pa.int32()),
        "DOLocationID": pa.array([15], pa.int32()),
        "fare_amount": pa.array([9.0], pa.float64()),
        "total_amount": pa.array([10.0], pa.float64()),
        "Airport_fee": pa.array([1.75], pa.float64()),
    })
    return a, b


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_drifted_files_read_in_either_order(spark, drifted_pair):
    a, b = drifted_pair
    ab, ba = read_drifted_trips(spark, [a, b]), read_drifted_trips(spark, [b, a])
    assert _rows(ab) == _rows(ba)
    got = {r.VendorID: r for r in ab.collect()}
    assert got[2].passenger_count == 2  # 2.9 truncates toward zero
    assert got[6].passenger_count == 3 and got[6].airport_fee == 1.75
    assert got[1].airport_fee == 1.25 and got[1].tpep_dropoff_datetime is None
    assert dict(ab.dtypes)["VendorID"] == "int" and dict(ab.dtypes)["airport_fee"] == "double"


def test_missing_required_column_names_the_file(spark, tmp_root):
    bad = _write(os.path.join(tmp_root, "no_fare.parquet"), {
        "VendorID": pa.array([1]), "tpep_pickup_datetime": pa.array([dt.datetime(2023, 1, 1)]),
        "passenger_count": pa.array([1]), "trip_distance": pa.array([1.0]),
        "PULocationID": pa.array([1]), "DOLocationID": pa.array([1]), "total_amount": pa.array([1.0]),
    })
    with pytest.raises(MissingColumnsError, match="no_fare.parquet.*fare_amount"):
        read_drifted_trips(spark, [bad])


def test_months_read_once_and_missing_listed(spark, sf001):
    df = read_months(spark, sf001, ["2023-03", "2023-01", "2023-03"])
    assert sorted(r.source_month for r in df.select("source_month").distinct().collect()) == ["2023-01", "2023-03"]
    import pyarrow.parquet as pq2

    expected = sum(pq2.ParquetFile(f"{sf001}/yellow_tripdata_2023_{m}.parquet").metadata.num_rows for m in ("01", "03"))
    assert df.count() == expected
    with pytest.raises(MissingMonthsError, match="2022-11, 2024-05"):
        read_months(spark, sf001, ["2023-01", "2022-11", "2024-05"])


def test_zone_csv_keeps_literal_text(spark, tmp_root):
    path = os.path.join(tmp_root, "zones.csv")
    with open(path, "w") as f:
        f.write('LocationID,Borough,Zone,service_zone\n1,"B, C",N/A,\n2,Queens,Shared,Boro Zone\n'
                '3,Queens,Shared,Boro Zone\n2,Queens,Shared,Boro Zone\n')
    zones = load_zone_lookup(read_zones(spark, path))
    got = {r.LocationID: r for r in zones.collect()}
    assert got[1].Borough == "B, C" and got[1].Zone == "N/A" and got[1].service_zone is None
    assert len(got) == 3 and got[2].Zone == got[3].Zone == "Shared"


def test_conflicting_zone_rows_fail_naming_the_id(spark):
    zones = spark.createDataFrame(
        [(7, "Queens", "A", "Boro Zone"), (7, "Queens", "B", "Boro Zone"), (8, "Bronx", "C", None)],
        "LocationID long, Borough string, Zone string, service_zone string",
    )
    with pytest.raises(ConflictingZonesError, match="LocationID 7"):
        load_zone_lookup(zones)


def test_month_folder_with_mixed_layouts(spark, drifted_pair, tmp_root):
    import shutil

    a, b = drifted_pair
    folder = os.path.join(tmp_root, "month")
    os.makedirs(folder)
    shutil.copy(a, os.path.join(folder, "part-0.parquet"))
    shutil.copy(b, os.path.join(folder, "part-1.parquet"))
    got = read_drifted_trips(spark, {"2023-01": folder}, source_column="source_month")
    assert _rows(got.drop("source_month")) == _rows(read_drifted_trips(spark, [a, b]))
    assert {r.source_month for r in got.collect()} == {"2023-01"}


def test_month_folder_with_one_layout(spark, drifted_pair, tmp_root):
    import shutil

    a, _ = drifted_pair
    folder = os.path.join(tmp_root, "month")
    os.makedirs(folder)
    shutil.copy(a, os.path.join(folder, "part-0.parquet"))
    shutil.copy(a, os.path.join(folder, "part-1.parquet"))
    assert read_drifted_trips(spark, [folder]).count() == 4


def test_every_conflicting_zone_is_named(spark):
    rows = [(i, "Queens", zone, None) for i in range(100, 125) for zone in ("A", "B")]
    zones = spark.createDataFrame(rows, "LocationID long, Borough string, Zone string, service_zone string")
    with pytest.raises(ConflictingZonesError) as error:
        load_zone_lookup(zones)
    assert all(str(i) in str(error.value) for i in range(100, 125))


def test_many_files_of_two_schemas_are_two_scans(spark, drifted_pair, tmp_root):
    import shutil

    files = {}
    for k in range(40):
        name = f"{'ab'[k % 2]} {k} 100%.parquet"
        files[f"delivery {k}"] = os.path.join(tmp_root, name)
        shutil.copy(drifted_pair[k % 2], files[f"delivery {k}"])
    trips = read_drifted_trips(spark, files, source_column="source_month")
    plan = trips._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2
    counts = {r.source_month: r["count"] for r in trips.groupBy("source_month").count().collect()}
    assert counts == {f"delivery {k}": 2 - k % 2 for k in range(40)}


def test_one_error_names_every_unusable_file(spark, drifted_pair, tmp_root):
    cut, gone = os.path.join(tmp_root, "cut.parquet"), os.path.join(tmp_root, "gone.parquet")
    with open(drifted_pair[0], "rb") as whole, open(cut, "wb") as part:
        part.write(whole.read()[:-40])
    short = _write(os.path.join(tmp_root, "short.parquet"), {"VendorID": pa.array([1])})
    with pytest.raises(UnusableFilesError) as error:
        read_drifted_trips(spark, [drifted_pair[0], cut, short, drifted_pair[1], gone])
    assert all(name in str(error.value) for name in ("cut.parquet", "short.parquet", "gone.parquet"))
    assert "a.parquet" not in str(error.value)
