"""The curated dataset: enriched trips as Parquet, partitioned by pickup_date.

Batch jobs, streams, restatements and compaction write one dataset in any
order, also at the same time. Each write goes to its own folder and is then
published as a whole (see ``snapshots``), so readers always see complete
writes, and a write that fails changes nothing and holds up nobody. A write can
be named: repeating a named write that was published does nothing.

Writes are rebalanced on pickup_date first, so each date gets a few files of
the advisory size (adaptive execution splits a large date across tasks)
instead of one small file per input task and date. Rows keep the name of the
file that delivered them, so one delivery can be replaced by another.

The dataset grows columns: one that a write brings beyond the curated layout is
added to the dataset, NULL for all rows without it. No earlier file is touched.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.operators.cleaning import rejected_trips, valid_trip
from tripwright.schema import CURATED_NAMES, CURATED_SCHEMA, OWN_NAMES, SOURCE
from tripwright.sinks import snapshots
from tripwright.sinks.snapshots import DATA, Part, Snapshot
from tripwright.sources.trips import conform_trips
from tripwright.workspace import folder_names

_PREFIX = "pickup_date="
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"


class IncompleteOutputError(RuntimeError):
    """An output folder has no record of a completed write."""


class ConcurrentChangeError(RuntimeError):
    """Rows that a job was about to replace were changed by another job meanwhile."""


def _folder(date: dt.date | str | None) -> str:
    return _PREFIX + (_NO_DATE if date is None else str(date))


def _date(folder: str) -> dt.date | None:
    value = folder.removeprefix(_PREFIX)
    return None if value == _NO_DATE else dt.date.fromisoformat(value)


def _added(snapshot: Snapshot) -> list[T.StructField]:
    """Columns of the dataset beyond the curated layout."""
    return [T.StructField.fromJson(f) for f in snapshot.columns]


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _unchanged(column: T.StructField, known: T.StructField) -> Column:
    """A column in the type the dataset knows it by; values which that would change are an error."""
    value = _quoted(column.name)
    if column.dataType == known.dataType:
        return value.alias(known.name)
    as_known = value.try_cast(known.dataType)
    problem = f"column {column.name}: a value does not fit the dataset's type {known.dataType.simpleString()}"
    same = as_known.try_cast(column.dataType).eqNullSafe(value)
    return F.when(same, as_known).otherwise(F.raise_error(F.lit(problem)).cast(known.dataType)).alias(known.name)


def _in_layout(rows: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Rows in the dataset's layout; its added columns match ignoring case, further ones follow."""
    known = {f.name.lower(): f for f in _added(snapshot)}
    more = [_unchanged(f, known.get(f.name.lower(), f)) for f in rows.schema.fields if f.name.lower() not in OWN_NAMES]
    source = F.col(SOURCE) if SOURCE in rows.columns else F.lit(None).cast("string").alias(SOURCE)
    return rows.select(*CURATED_NAMES, source, *more)


def _gain(snapshot: Snapshot, rows: DataFrame, path: str) -> None:
    """Adds the new columns of written ``rows`` to a snapshot."""
    known = {f.name.lower(): f for f in _added(snapshot)}
    for f in rows.schema.fields:
        if f.name.lower() in OWN_NAMES:
            continue
        column = T.StructField(f.name, f.dataType)
        if known.setdefault(f.name.lower(), column) != column:
            raise ConcurrentChangeError(f"{path}: another job added column {f.name} otherwise; run this one again")
    snapshot.columns = [f.jsonValue() for f in known.values()]


def _write(df: DataFrame, path: str, rebalance: bool = True, max_records_per_file: int | None = None) -> tuple[str, list[str]]:
    """Writes rows in the dataset's layout to a new folder; its name and its partitions."""
    load = f"w{uuid.uuid4().hex}"
    if rebalance:
        df = df.hint("rebalance", "pickup_date")
    writer = df.write.partitionBy("pickup_date")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    folder = f"{path}/{DATA}/load={load}"
    writer.parquet(folder)
    return load, [n for n in folder_names(df.sparkSession, folder) if n.startswith(_PREFIX)]


def write_curated(
    enriched: DataFrame,
    path: str,
    mode: str = "overwrite",
    dynamic: bool = False,
    rebalance: bool = True,
    max_records_per_file: int | None = None,
    work: str | None = None,
    batch: int | None = None,
    holds: Sequence[str] = (),
) -> bool:
    """Write enriched trips partitioned by pickup_date; False if that was done before.

    ``mode='overwrite'`` replaces the whole dataset; ``'append'`` adds rows and
    removes nothing. ``dynamic=True`` overwrites only the dates present in
    ``enriched`` and leaves the others alone. ``work`` names a write that must
    take effect once, however often it is repeated; with ``batch``, it names a
    stream, of which each batch takes effect once. ``holds`` names works that
    this write includes. A full overwrite forgets the works before it.

    Columns of ``enriched`` beyond the curated layout are added to the dataset.
    A later write fills the column of the same name, whatever its case; a value
    that the column's type can't hold unchanged stops the write.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"curated write mode must be overwrite or append, not {mode!r}")
    spark, path = enriched.sparkSession, path.rstrip("/")
    before = snapshots.current(spark, path) or Snapshot()

    def done(snapshot: Snapshot) -> bool:
        return snapshot.streams.get(work, -1) >= batch if batch is not None else work in snapshot.works

    if done(before):
        return False
    anew = mode == "overwrite" and not dynamic
    rows = _in_layout(enriched, Snapshot() if anew else before)
    load, names = _write(rows, path, rebalance, max_records_per_file)

    def change(snapshot: Snapshot) -> bool:
        if done(snapshot):
            return False
        if anew:
            for name in snapshot.parts:
                snapshot.put(name, [])
            snapshot.works, snapshot.columns = [], []
        _gain(snapshot, rows, path)
        for name in names:
            now = snapshot.parts.get(name, Part()).loads
            # Rows that another job added to a date meanwhile stay.
            stay = [old for old in now if mode == "append" or old not in before.parts.get(name, Part()).loads]
            snapshot.put(name, [*stay, load])
        snapshot.sizes[load] = len(names)
        if batch is not None:
            snapshot.streams[work] = batch
        snapshot.works += [w for w in dict.fromkeys([*([work] if work and batch is None else []), *holds]) if w not in snapshot.works]
        return True

    return snapshots.update(spark, path, change)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True once a write to ``path`` was published."""
    return snapshots.current(spark, path.rstrip("/")) is not None


def curated_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """The dataset's current version, to read it several times unchanged."""
    snapshot = snapshots.current(spark, path.rstrip("/"))
    if snapshot is None:
        raise IncompleteOutputError(f"{path}: no completed write")
    return snapshot


def read_curated(
    spark: SparkSession,
    path: str,
    first: dt.date | str | None = None,
    last: dt.date | str | None = None,
    dates: Iterable[dt.date | None] | None = None,
    keep: Sequence[str] = (),
    snapshot: Snapshot | None = None,
) -> DataFrame:
    """Read the curated dataset, optionally only pickup dates first..last inclusive.

    Only folders of dates inside the range are listed and read; NULL dates fall
    outside any range. ``dates`` names single dates instead, None for the NULL
    date. Columns that writes added come after the curated layout. ``keep`` can
    add the column naming each trip's delivery.
    """
    path = path.rstrip("/")
    snapshot = snapshot or curated_snapshot(spark, path)
    names = None if dates is None else [_folder(d) for d in dates]
    if first is not None or last is not None:
        low, high = (dt.date.fromisoformat(str(d)) if d is not None else None for d in (first, last))
        known = ((n, _date(n)) for n in (snapshot.parts if names is None else names))
        names = [n for n, d in known if d is not None and (low is None or d >= low) and (high is None or d <= high)]
    added = _added(snapshot)
    schema = T.StructType(
        [*CURATED_SCHEMA.fields, *added, T.StructField(SOURCE, T.StringType()), T.StructField("load", T.StringType())]
    )
    columns = [*CURATED_NAMES, *[_quoted(f.name) for f in added], *keep]
    folders = snapshot.folders(path, names)
    if not folders:
        return spark.createDataFrame([], schema).select(*columns)
    df = spark.read.schema(schema).option("basePath", f"{path}/{DATA}").parquet(*folders)
    if first is not None:
        df = df.where(F.col("pickup_date") >= F.lit(first).cast("date"))
    if last is not None:
        df = df.where(F.col("pickup_date") <= F.lit(last).cast("date"))
    return df.select(*columns)


def curated_dates(snapshot: Snapshot, changed_since: int | None = None) -> list[dt.date | None]:
    """Pickup dates with trips; with ``changed_since``, all that changed after that version."""
    names = [n for n, p in snapshot.parts.items() if p.loads] if changed_since is None else snapshot.changed_since(changed_since)
    return [_date(n) for n in names]


def restate_days(
    restated: DataFrame,
    path: str,
    days: Iterable[dt.date | str],
    work: str | None = None,
) -> DataFrame:
    """Replace whole pickup dates of the curated dataset with re-issued trips.

    Only rows of the listed ``days`` are written, and every other date stays
    as it was. With ``work``, repeating a restatement that took effect does
    nothing, also after later writes to the same days. Re-issued rows of other
    dates are not written; the returned side report counts them per
    pickup_date. A listed day with no re-issued row is refused.
    """
    wanted = sorted({dt.date.fromisoformat(str(d)) for d in days})
    if not wanted:
        raise ValueError("no days to restate")
    in_scope = F.col("pickup_date").isin(*wanted)
    present = {
        r.pickup_date
        for r in restated.where(in_scope).groupBy("pickup_date").count().collect()
    }
    empty = [d.isoformat() for d in wanted if d not in present]
    if empty:
        raise ValueError(f"re-issue holds no trip for restated day(s) {', '.join(empty)}")
    write_curated(restated.where(in_scope), path, mode="overwrite", dynamic=True, work=work)
    return (
        restated.where(~in_scope | F.col("pickup_date").isNull())
        .groupBy("pickup_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _replace(
    spark: SparkSession,
    path: str,
    before: Snapshot,
    dates: Sequence[str],
    rows: DataFrame,
    rebalance: bool = True,
    packed: int = 0,
    holds: Sequence[str] = (),
) -> None:
    """Writes ``rows`` and publishes them in place of all that ``before`` lists for ``dates``."""
    load, names = _write(rows, path, rebalance)

    def change(snapshot: Snapshot) -> bool:
        for name in sorted({*dates, *names}):
            old, now = (s.parts.get(name, Part()).loads for s in (before, snapshot))
            if not set(old) <= set(now) and name in dates:
                raise ConcurrentChangeError(f"{path}: {name} was changed by another job; run this one again")
            stay = [x for x in now if x not in old] if name in dates else now
            new = [load] if name in names else []
            snapshot.put(name, [*stay, *new], packed if not stay else 0)
        _gain(snapshot, rows, path)
        snapshot.sizes[load] = len(names)
        snapshot.works += [w for w in holds if w not in snapshot.works]
        return True

    snapshots.update(spark, path, change)


def replace_delivery(enriched: DataFrame, path: str, source: str, holds: Sequence[str] = ()) -> None:
    """Replace all trips that the delivery ``source`` brought, whatever their date.

    ``enriched`` holds the right trips, under the same source name. Only dates
    with a trip of the wrong delivery are rewritten, without those trips.
    Running it again gives the same rows. ``holds`` names works that the dataset
    then includes, as for ``write_curated``.
    """
    spark, path = enriched.sparkSession, path.rstrip("/")
    before = curated_snapshot(spark, path)
    wrong = F.col(SOURCE).eqNullSafe(F.lit(source))
    held = read_curated(spark, path, keep=[SOURCE], snapshot=before).where(wrong).select("pickup_date").distinct()
    dates = [r.pickup_date for r in held.collect()]
    others = read_curated(spark, path, dates=dates, keep=[SOURCE], snapshot=before).where(~wrong)
    right = _in_layout(enriched.withColumn(SOURCE, F.lit(source)), before)
    rows = others.unionByName(right, allowMissingColumns=True)
    _replace(spark, path, before, [_folder(d) for d in dates], rows, holds=holds)


def compact_curated(spark: SparkSession, path: str, last_closed: dt.date | str, target_bytes: int = 128 * 2**20) -> DataFrame:
    """Merge the files of closed dates into files of about ``target_bytes``.

    Dates up to ``last_closed`` are closed. Rows stay as they are, and a date
    that fits into one file ends with one. Dates compacted before
    and unchanged since are left alone, as are those that have no more files
    than they need. Returns ``pickup_date``, ``files_before`` and
    ``files_after`` of the dates rewritten.
    """
    path, last = path.rstrip("/"), dt.date.fromisoformat(str(last_closed))
    before = curated_snapshot(spark, path)
    closed = [n for n, p in before.parts.items() if p.loads and p.packed != target_bytes and _date(n) is not None and _date(n) <= last]
    report = "pickup_date date, files_before bigint, files_after bigint"
    if not closed:
        return spark.createDataFrame([], report)
    # The binary source lists files; their contents are not asked for.
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    files = listed.load(before.folders(path, closed)).select("length", F.regexp_extract("path", f"{_PREFIX}([0-9-]+)", 1).alias("date"))
    needed = F.greatest(F.ceil(F.sum("length") / target_bytes), F.lit(1)).cast("int")
    sizes = files.groupBy("date").agg(F.count(F.lit(1)).alias("files"), needed.alias("needed")).where("files > needed").orderBy("date").collect()
    if not sizes:
        return spark.createDataFrame([], report)
    dates, starts, total = [dt.date.fromisoformat(r.date) for r in sizes], [], 0
    for r in sizes:
        starts.append(total)
        total += r.needed
    # Each file to write is one task: its number is the date's first plus a share of the rows.
    plan = spark.createDataFrame(
        [(d, s, r.needed) for d, s, r in zip(dates, starts, sizes, strict=True)], "pickup_date date, _first int, _files int"
    )
    rows = read_curated(spark, path, dates=dates, keep=[SOURCE, "_metadata"], snapshot=before)
    share = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.col("_files")).cast("int")
    dealt = rows.join(F.broadcast(plan), "pickup_date").repartitionById(total, F.col("_first") + share)
    packed = _in_layout(dealt.drop("_metadata", "_first", "_files"), before)
    _replace(spark, path, before, [_folder(d) for d in dates], packed, rebalance=False, packed=target_bytes)
    return spark.createDataFrame([(d, r.files, r.needed) for d, r in zip(dates, sizes, strict=True)], report)


def _counted(column: Column) -> Column:
    return F.count(F.when(column, F.lit(1)))


def write_rejected(trips: DataFrame, path: str, source_column: str | None = None) -> dict[str, int]:
    """Quarantine the trips cleaning drops, with their first broken rule, at ``path``.

    Rejected rows are written apart from the clean trips (Parquet, by reason).
    Returns the input, clean and rejected counts from one aggregation over
    the input and checks that clean plus rejected equals input and that the
    written folder holds every rejected row.
    """
    keep = (source_column,) if source_column else ()
    rejected = rejected_trips(trips, keep=keep)
    rejected.write.mode("overwrite").partitionBy("reason").parquet(path)
    counts = conform_trips(trips, keep=keep).agg(F.count(F.lit(1)).alias("rows"), _counted(valid_trip()).alias("clean")).first()
    written = trips.sparkSession.read.schema(rejected.schema).parquet(path).count()
    result = {"input": counts["rows"], "clean": counts["clean"], "rejected": written}
    if result["clean"] + result["rejected"] != result["input"]:
        raise RuntimeError(f"rows unaccounted for while quarantining: {result}")
    return result
