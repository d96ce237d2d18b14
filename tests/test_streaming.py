"""Streaming jobs stopped after some files and restarted from their checkpoints."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from tripwright.plans import sql as S
from tripwright.plans.inputs import month_files, zone_lookup
from tripwright.sinks.curated import is_complete, read_curated
from tripwright.streaming import jobs as J
from tripwright.streaming.landing import conform_landed_file
from tripwright.streaming.replay import ensure_folder, replay_files
from tripwright.streaming.totals import latest_rows


def _replay_with_restart(spark, root, run, *starts):
    """Land January and February, stop every query, start them again, land March."""
    files = month_files(root)
    conformed = os.path.join(run, "conformed")
    first = dict(list(files.items())[:2])
    rest = dict(list(files.items())[2:])
    replay_files(spark, first, conformed, *[lambda s=s: s(conformed) for s in starts])
    # Landing a file twice is a no-op.
    assert not conform_landed_file(spark, files["2023-01"], conformed, "2023-01")
    replay_files(spark, rest, conformed, *[lambda s=s: s(conformed) for s in starts])


def test_hourly_pickups_survive_restart(spark, sf001, tmp_root):
    lookup = zone_lookup(spark, sf001)
    _replay_with_restart(spark, sf001, tmp_root, lambda c: J.start_hourly_pickups(
        spark, c, lookup, f"{tmp_root}/updates", f"{tmp_root}/cp"))
    got = latest_rows(spark, f"{tmp_root}/updates", ["pickup_date", "pickup_hour", "PU_Zone"], ["trip_count"])
    assert_same(got, duck(S.HOURLY_PICKUPS_SQL, sf001))


def test_curated_ingest_exactly_once_across_restart(spark, sf001, tmp_root):
    lookup = zone_lookup(spark, sf001)
    _replay_with_restart(spark, sf001, tmp_root, lambda c: J.start_curated_ingest(
        spark, c, lookup, f"{tmp_root}/curated", f"{tmp_root}/cp"))
    assert_same(read_curated(spark, f"{tmp_root}/curated"), duck(S.ENRICH_ZONES_SQL, sf001))


def test_dedup_state_survives_restart(spark, sf001, tmp_root):
    _replay_with_restart(spark, sf001, tmp_root, lambda c: J.start_dedup_trips(
        spark, c, f"{tmp_root}/dedup", f"{tmp_root}/cp"))
    assert_same(spark.read.parquet(f"{tmp_root}/dedup"), duck(S.STREAMING_DEDUP_TRIPS_SQL, sf001))


def test_watermark_split_and_windows_survive_restart(spark, sf001, tmp_root):
    kept = f"{tmp_root}/kept"
    ensure_folder(spark, kept)
    _replay_with_restart(
        spark, sf001, tmp_root,
        lambda c: J.start_watermark_split(spark, c, kept, f"{tmp_root}/late", f"{tmp_root}/state", f"{tmp_root}/cp1"),
        lambda c: J.start_windowed_zone_counts(spark, kept, f"{tmp_root}/updates", f"{tmp_root}/cp2"),
    )
    windows = latest_rows(spark, f"{tmp_root}/updates", ["window_start", "PULocationID"], ["window_end", "trip_count"])
    assert_same(windows.select("window_start", "window_end", "PULocationID", "trip_count"),
                duck(S.STREAMING_WINDOWED_ZONE_COUNTS_SQL, sf001))
    assert_same(J.late_report(spark, f"{tmp_root}/late"), duck(S.STREAMING_LATE_TRIP_REPORT_SQL, sf001))


def test_backlog_in_one_batch_has_the_same_late_rows(spark, sf001, tmp_root):
    conformed, kept = f"{tmp_root}/conformed", f"{tmp_root}/kept"
    for label, path in month_files(sf001).items():
        conform_landed_file(spark, path, conformed, label)
    ensure_folder(spark, kept)
    split = J.start_watermark_split(spark, conformed, kept, f"{tmp_root}/late", f"{tmp_root}/state", f"{tmp_root}/cp1")
    split.processAllAvailable()
    split.stop()
    assert os.listdir(f"{tmp_root}/state") == ["batch_id=0"]
    counts = J.start_windowed_zone_counts(spark, kept, f"{tmp_root}/updates", f"{tmp_root}/cp2")
    counts.processAllAvailable()
    counts.stop()
    windows = latest_rows(spark, f"{tmp_root}/updates", ["window_start", "PULocationID"], ["window_end", "trip_count"])
    assert_same(windows.select("window_start", "window_end", "PULocationID", "trip_count"),
                duck(S.STREAMING_WINDOWED_ZONE_COUNTS_SQL, sf001))
    assert_same(J.late_report(spark, f"{tmp_root}/late"), duck(S.STREAMING_LATE_TRIP_REPORT_SQL, sf001))


def test_half_published_file_is_completed(spark, sf001, tmp_root, monkeypatch):
    from tripwright.sinks import publish

    path, conformed = month_files(sf001)["2023-02"], f"{tmp_root}/conformed"
    mark = publish.mark

    def die_when_done(session, place):
        if publish.DONE in place:
            raise KeyboardInterrupt
        mark(session, place)

    monkeypatch.setattr(publish, "mark", die_when_done)
    with pytest.raises(KeyboardInterrupt):
        conform_landed_file(spark, path, conformed, "2023-02")
    monkeypatch.undo()
    # As an object store leaves it: one file of the folder is still in staging.
    (folder,) = (d for d in os.listdir(conformed) if not d.startswith("_"))
    part = next(f for f in os.listdir(f"{conformed}/{folder}") if f.endswith(".parquet"))
    staging = f"{conformed}/_staging/{folder}"
    attempt = next(n for n in os.listdir(staging) if n.startswith(publish.READY)).removeprefix(publish.READY)
    os.makedirs(f"{staging}/{attempt}")
    os.rename(f"{conformed}/{folder}/{part}", f"{staging}/{attempt}/{part}")

    assert conform_landed_file(spark, path, conformed, "2023-02")
    assert not conform_landed_file(spark, path, conformed, "2023-02")
    assert spark.read.parquet(f"{conformed}/{folder}").count() == spark.read.parquet(path).count()


def test_landing_watcher_conforms_each_file_once(spark, sf001, tmp_root):
    import shutil

    from tripwright.streaming.landing import start_landing

    landing = os.path.join(tmp_root, "landing")
    os.makedirs(landing)
    conformed, cp = os.path.join(tmp_root, "conformed"), os.path.join(tmp_root, "cp")
    files = month_files(sf001)
    for month in ("2023-01", "2023-02"):
        query = start_landing(spark, landing + "/*.parquet", conformed, cp)
        shutil.copy(files[month], landing)
        query.processAllAvailable()
        query.stop()
    got = spark.read.option("recursiveFileLookup", "true").parquet(conformed)
    assert sorted(r.source_month for r in got.select("source_month").distinct().collect()) == [
        "yellow_tripdata_2023_01", "yellow_tripdata_2023_02"]
    two_months = S.DRIFTED_MONTHS_SCAN_SQL.replace("FROM converted", "FROM converted WHERE source_month <> '2023-03'")
    assert_same(got.drop("source_month"), duck(two_months, sf001))


def test_ingest_service_appends_landed_files(spark, sf001, tmp_root):
    import shutil

    from tripwright.streaming.service import run

    landing = os.path.join(tmp_root, "landing")
    os.makedirs(landing)
    for path in month_files(sf001).values():
        shutil.copy(path, landing)
    work = os.path.join(tmp_root, "work")
    expected = duck(S.ENRICH_ZONES_SQL, sf001)
    curated = f"{work}/curated"
    # Sessions of growing length, each resuming from the checkpoints (and
    # possibly stopping a batch half-way), until all files are in.
    for seconds in (20, 40, 80, 160, 320):
        run(spark, landing + "/*.parquet", f"{sf001}/taxi_zone_lookup.parquet", work,
            trigger_seconds=1, timeout_seconds=seconds)
        if is_complete(spark, curated) and read_curated(spark, curated).count() >= len(expected):
            break
    assert_same(read_curated(spark, f"{work}/curated"), expected)
