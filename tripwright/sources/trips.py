"""Reading monthly trip files into one typed table.

Monthly files do not share one physical schema: a column may be int64 in one
month and int32 or double in another, and a name may change letter case.
Parquet cannot read such files through one scan, not even with an explicit
schema, so each schema gets a scan of its own whose columns are matched to the
target layout by name (ignoring case) and converted with ``try_cast``. The
scans are then unioned by name. Finding the schemas costs one footer read per
file (many at a time, cached per file version, see ``metadata``); no rows are
read before the plan runs.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.schema import OWN_NAMES, REQUIRED_TRIP_COLUMNS, TRIP_COLUMNS
from tripwright.sources.metadata import is_folder, parquet_files, parquet_schema, remember, remembered
from tripwright.workspace import hadoop_fs, path_exists

# File name of one month of trips under a landing folder; {year} and {month}
# are filled from the 'YYYY-MM' month text.
DEFAULT_MONTH_FILE = "yellow_tripdata_{year}_{month}.parquet"

# Footers read at a time; each is a small job on the cluster.
FOOTER_READS = 16

_MONTH_RE = re.compile(r"^(\d{4})-(\d{2})$")


class UnusableFilesError(ValueError):
    """Trip files that cannot be read as trips."""


class MissingColumnsError(UnusableFilesError):
    """A trip file lacks columns the job needs."""


class MissingMonthsError(FileNotFoundError):
    """Requested months have no file."""


def read_trips(spark: SparkSession, input_paths: Sequence[str]) -> DataFrame:
    """Plain multi-file read of files that share one schema (repeats kept)."""
    return spark.read.parquet(*input_paths)


def _resolve(schema: T.StructType, source: str) -> dict[str, T.StructField]:
    """Map lower-cased names to stored fields, rejecting names equal but for case."""
    fields: dict[str, T.StructField] = {}
    for f in schema.fields:
        key = f.name.lower()
        if key in fields:
            raise MissingColumnsError(
                f"{source}: columns {fields[key].name!r} and {f.name!r} differ only in case"
            )
        fields[key] = f
    return fields


def conform_trips(
    df: DataFrame,
    source: str = "input",
    required: Iterable[str] = REQUIRED_TRIP_COLUMNS,
    columns: Sequence[tuple[str, T.DataType]] = TRIP_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project one scan onto the target layout.

    Names match ignoring case; each value is converted with ``try_cast`` (a
    double becomes an int by truncation, an unconvertible value becomes NULL);
    optional columns absent from the scan are NULL. Raises
    ``MissingColumnsError`` naming ``source`` when a required column is absent.
    Columns named in ``keep`` pass through unchanged after the target columns.
    """
    stored = _check_columns(df.schema, source, required)
    out: list[Column] = []
    for name, dtype in columns:
        field = stored.get(name.lower())
        if field is None:
            out.append(F.lit(None).cast(dtype).alias(name))
        elif field.dataType == dtype:
            out.append(F.col(f"`{field.name}`").alias(name))
        elif isinstance(field.dataType, (T.FloatType, T.DoubleType)) and isinstance(
            dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
        ):
            c = F.col(f"`{field.name}`")
            out.append(F.when(~F.isnan(c), c.try_cast(dtype)).alias(name))
        else:
            out.append(F.col(f"`{field.name}`").try_cast(dtype).alias(name))
    return df.select(*out, *[F.col(f"`{k}`") for k in keep])


def read_drifted_trips(
    spark: SparkSession,
    paths: Sequence[str] | Mapping[str, str],
    source_column: str | None = None,
    unknown_columns: bool = False,
) -> DataFrame:
    """Read trip files with differing schemas into the target trip layout.

    ``paths`` is a list of files, or a mapping from a source label (such as
    the month text) to its file. With ``source_column`` set, each row carries
    its label (its path when a list was given). Every row is kept, repeats
    and strays included. Files of one schema share a scan, so a thousand
    files in two layouts are two scans.

    With ``unknown_columns``, columns that the target layout lacks come last,
    as they are stored, NULL for files without them. Left out are names that
    the curated dataset derives itself, such as ``pickup_date``.

    All files are checked before any row is read: one ``UnusableFilesError``
    names every file that cannot be read or lacks a required column.
    """
    labelled = list(paths.items()) if isinstance(paths, Mapping) else [(p, p) for p in paths]
    if not labelled:
        raise ValueError("no trip files given")
    groups: dict[str, tuple[T.StructType, list[tuple[str, str]]]] = {}
    for label, files, schema in _checked_files(spark, labelled):
        groups.setdefault(schema.json(), (schema, []))[1].extend((label, file) for file in files)
    scans = [_scan_group(spark, schema, files, source_column, unknown_columns) for schema, files in groups.values()]
    return reduce(lambda one, other: one.unionByName(other, allowMissingColumns=unknown_columns), scans)


def _scan_group(
    spark: SparkSession, schema: T.StructType, files: list[tuple[str, str]], source_column: str | None, unknown_columns: bool
) -> DataFrame:
    """One scan over files of one schema, in the target layout, with their labels if asked for."""
    scan = spark.read.schema(schema).parquet(*[path for _, path in files])
    more = [f.name for f in schema.fields if f.name.lower() not in OWN_NAMES] if unknown_columns else []
    if source_column is None:
        return conform_trips(scan, keep=more)
    labels = {label for label, _ in files}
    if len(labels) == 1:
        return conform_trips(scan, keep=more).withColumn(source_column, F.lit(labels.pop()))
    # One row per file, never per trip.
    each = [(label, file) for label, path in files for file in (parquet_files(spark, path) if is_folder(spark, path) else [path])]
    known = spark.createDataFrame([(_reported_path(spark, file), label) for label, file in each], "_file string, _label string")
    tagged = conform_trips(scan.select("*", F.col("_metadata.file_path").alias("_file")), keep=["_file", *more])
    label = F.coalesce("_label", F.raise_error(F.concat(F.lit("no label for file "), "_file")).cast("string"))
    return tagged.join(F.broadcast(known), "_file", "left").select(
        *[n for n, _ in TRIP_COLUMNS], *[F.col(f"`{n}`") for n in more], label.alias(source_column)
    )


def _reported_path(spark: SparkSession, path: str) -> str:
    """A file's path as Spark reports it for the file's rows."""
    fs, place = hadoop_fs(spark, path)
    # Made again from its text, as Spark does: that decides how many slashes follow the scheme.
    _, same = hadoop_fs(spark, fs.makeQualified(place).toString())
    return str(same.toUri().toString())


def _checked_files(spark: SparkSession, labelled: Sequence[tuple[str, str]]) -> list[tuple[str, list[str], T.StructType]]:
    """(label, files, schema) of every input, by many small footer reads side by side."""

    def look(item: tuple[str, str]) -> list[tuple[str, list[str], T.StructType]] | Exception:
        label, path = item
        try:
            groups = _schema_groups(spark, path)
            for files, schema in groups:
                _check_columns(schema, files[0] if len(files) == 1 else path)
            return [(label, files, schema) for files, schema in groups]
        except UnusableFilesError as error:
            return error
        except (PySparkException, Py4JJavaError) as error:
            return UnusableFilesError(f"{path}: cannot be read ({str(error).strip().splitlines()[0]})")

    with ThreadPoolExecutor(FOOTER_READS) as pool:
        looked = list(pool.map(look, labelled))
    errors = [found for found in looked if isinstance(found, Exception)]
    if errors:
        kind = MissingColumnsError if all(isinstance(e, MissingColumnsError) for e in errors) else UnusableFilesError
        raise kind("; ".join(map(str, errors)))
    return [group for found in looked for group in found]


def _check_columns(schema: T.StructType, source: str, required: Iterable[str] = REQUIRED_TRIP_COLUMNS) -> dict[str, T.StructField]:
    """Stored fields by lower-cased name; an error if a required one is absent."""
    stored = _resolve(schema, source)
    missing = [name for name in required if name.lower() not in stored]
    if missing:
        raise MissingColumnsError(f"{source}: missing required column(s) {', '.join(missing)}")
    return stored


def _schema_groups(spark: SparkSession, path: str) -> list[tuple[list[str], T.StructType]]:
    """Files under ``path`` grouped by stored schema: [(files, schema)].

    A single file, or a folder whose files merge into one schema (checked by
    one distributed footer read), is one group. Only a folder whose files
    disagree, such as a re-delivery written by another writer, is split by
    each file's own schema, so each group gets a scan it can read.
    """
    if not is_folder(spark, path):
        return [([path], parquet_schema(spark, path))]
    known = remembered(spark, path, "schema_groups")
    if known is not None:
        return [(files, T.StructType.fromJson(json.loads(schema))) for files, schema in known]
    groups = _split_by_schema(spark, path)
    remember(spark, path, "schema_groups", [(files, schema.json()) for files, schema in groups])
    return groups


def _split_by_schema(spark: SparkSession, path: str) -> list[tuple[list[str], T.StructType]]:
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
        names = [f.name.lower() for f in merged.fields]
        if len(names) == len(set(names)):
            return [([path], merged)]
    except Exception as exc:
        if "CANNOT_MERGE" not in str(exc):
            raise
    groups: dict[str, tuple[list[str], T.StructType]] = {}
    for file in parquet_files(spark, path):
        schema = parquet_schema(spark, file)
        groups.setdefault(schema.json(), ([], schema))[0].append(file)
    return list(groups.values())


def _parse_month(month: str) -> tuple[str, str]:
    m = _MONTH_RE.match(month)
    if not m or not 1 <= int(m.group(2)) <= 12:
        raise ValueError(f"not a YYYY-MM month: {month!r}")
    return m.group(1), m.group(2)


def month_path(root: str, month: str, pattern: str = DEFAULT_MONTH_FILE) -> str:
    """Path of one month's trip file under ``root``."""
    year, mm = _parse_month(month)
    return f"{root.rstrip('/')}/{pattern.format(year=year, month=mm)}"


def read_months(
    spark: SparkSession,
    root: str,
    months: Sequence[str],
    pattern: str = DEFAULT_MONTH_FILE,
    source_column: str = "source_month",
) -> DataFrame:
    """Read the trip files of the requested 'YYYY-MM' months.

    A month asked for twice is read once. Rows are chosen by file, never by
    date. When any month has no file, one ``MissingMonthsError`` lists them all.
    """
    return read_drifted_trips(spark, existing_months(spark, root, months, pattern), source_column=source_column)


def existing_months(
    spark: SparkSession, root: str, months: Sequence[str], pattern: str = DEFAULT_MONTH_FILE
) -> dict[str, str]:
    """Month -> path of its trip file; one ``MissingMonthsError`` lists every month without one."""
    distinct = list(dict.fromkeys(months))
    for m in distinct:
        _parse_month(m)
    chosen = {m: month_path(root, m, pattern) for m in distinct}
    missing = [m for m, p in chosen.items() if not path_exists(spark, p)]
    if missing:
        raise MissingMonthsError(f"no trip file for month(s): {', '.join(missing)}")
    return chosen


def schema_drift_report(
    spark: SparkSession,
    paths: Mapping[str, str],
    columns: Sequence[tuple[str, T.DataType]] = TRIP_COLUMNS,
) -> DataFrame:
    """How each file's stored columns differ from the target layout.

    One row per (source, column) for every target column and every stored
    column outside the target: stored name and type, target type, and a status
    of 'same', 'renamed' (only the case differs), 'retyped', 'missing' or 'extra'.
    Only footers are read.
    """
    target = {name.lower(): (name, dtype) for name, dtype in columns}
    rows = []
    for label, path in paths.items():
        stored = {f.name.lower(): f for f in parquet_schema(spark, path).fields}
        for key, (name, dtype) in target.items():
            f = stored.get(key)
            if f is None:
                rows.append((label, name, None, None, dtype.simpleString(), "missing"))
                continue
            if f.name != name:
                status = "renamed"
            elif f.dataType != dtype:
                status = "retyped"
            else:
                status = "same"
            rows.append(
                (label, name, f.name, f.dataType.simpleString(), dtype.simpleString(), status)
            )
        for key, f in stored.items():
            if key not in target:
                rows.append((label, f.name, f.name, f.dataType.simpleString(), None, "extra"))
    schema = (
        "source_month string, column string, stored_name string, "
        "stored_type string, target_type string, status string"
    )
    return spark.createDataFrame(rows, schema)
