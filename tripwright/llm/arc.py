"""Legacy ARC web archives to WARC, and reading both.

An ARC file opens with a version block; version 1 describes each record by
five fields on one line, version 2 by ten. Only the declared length says where
a record ends. The converter keeps every captured block byte for byte and
derives what WARC asks for and ARC lacks: a record identifier from the
record's place, an ISO date, a record type and a payload digest. Payloads
captured again become revisit records that point to the first capture.

Files are read by Spark's binary source and written by its text source, which
passes bytes through unchanged, so any storage that Spark knows will do. One
archive is one row on reading and is decompressed as a stream.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from io import BufferedReader, BytesIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields of a record's header line by ARC version; the first is the URL.
HEADER_FIELDS = {1: 5, 2: 10}

# Payloads shorter than this are stored again rather than referred to.
REVISIT_MIN_BYTES = 100

# Lists of repeated payloads up to this many rows are broadcast to the records.
BROADCAST_MAX_ROWS = 200_000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8_000_000

_ARC = (
    "archive string, offset bigint, url string, ip string, date string, mime string, "
    "http binary, payload binary, payload_digest string"
)
_WARC = (
    "record_id string, record_type string, url string, date string, refers_to string, "
    "http binary, payload binary, payload_digest string"
)


def _stream(content: bytes) -> BufferedReader | BytesIO:
    raw = BytesIO(content)
    return BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def _exactly(stream, length: int, what: str) -> bytes:
    block = stream.read(length)
    if len(block) < length:
        raise ValueError(f"{what} declares {length} bytes but only {len(block)} are left")
    return block


def _http_and_payload(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's header with its blank line, and what follows it."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (b"", block) if end < 0 else (block[: end + 4], block[end + 4 :])


def parse_arc(content: bytes) -> Iterator[dict]:
    """Captured records of one ARC file; the version block itself is not one."""
    stream, version, offset = _stream(content), 1, 0
    while line := stream.readline():
        at, offset = offset, offset + len(line)
        if not line.strip():
            continue
        url, *fields = line.rstrip(b"\r\n").rsplit(b" ", HEADER_FIELDS[version] - 1)
        if url.startswith(b"filedesc:"):
            # The first line always has five fields in version 1 and ten in
            # version 2; its length is the last field of either.
            block = _exactly(stream, int(line.split()[-1]), "the version block")
            version, offset = int(block.split()[0]), offset + len(block)
            if version not in HEADER_FIELDS:
                raise ValueError(f"unknown ARC version {version}")
            continue
        if len(fields) != HEADER_FIELDS[version] - 1:
            raise ValueError(f"not an ARC version {version} header at byte {at}: {line[:200]!r}")
        block = _exactly(stream, int(fields[-1]), f"the record at byte {at}")
        offset += len(block)
        http, payload = _http_and_payload(block)
        ip, date, mime = (f.decode("latin-1") for f in fields[:3])
        yield {
            "offset": at, "url": url.decode("utf-8", "replace"), "ip": ip, "date": date, "mime": mime,
            "http": http, "payload": payload, "payload_digest": hashlib.sha256(payload).hexdigest(),
        }


def parse_warc(content: bytes) -> Iterator[dict]:
    """Response, resource and revisit records of one WARC file."""
    stream = _stream(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.partition(b":")
            fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
        http, payload = _http_and_payload(_exactly(stream, int(fields["content-length"]), fields.get("warc-record-id", "a record")))
        kind = fields["warc-type"]
        if kind not in ("response", "resource", "revisit"):
            continue
        revisit = kind == "revisit"
        yield {
            "record_id": fields["warc-record-id"], "record_type": kind, "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"), "refers_to": fields.get("warc-refers-to"), "http": http,
            "payload": None if revisit else payload,
            "payload_digest": fields.get("warc-payload-digest", "").rpartition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
        }


def _read(spark: SparkSession, path: str, parse, schema: str) -> DataFrame:
    columns = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"], strict=True):
                held, size = [], 0
                for record in parse(content):
                    held.append({"archive": name, **record})
                    size += len(record["payload"] or b"") + 500
                    if size > _BATCH_BYTES:
                        yield pd.DataFrame(held, columns=columns)
                        held, size = [], 0
                if held:
                    yield pd.DataFrame(held, columns=columns)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files under ``path``, plain or gzipped, one row each."""
    return _read(spark, path, parse_arc, _ARC)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Captures of all WARC files under ``path``; revisits have no payload of their own."""
    return _read(spark, path, parse_warc, _WARC)


def _record_id() -> Column:
    """A UUID made from the record's archive and its place there, the same in every run."""
    name = F.element_at(F.split("archive", "/"), -1)
    digest = F.sha2(F.concat_ws("\n", name, F.col("offset").cast("string"), "url", "date", "payload_digest").cast("binary"), 256)
    parts = [F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(
        F.lit("<urn:uuid:"), parts[0], F.lit("-"), parts[1], F.lit("-8"), parts[2], F.lit("-a"), parts[3], F.lit("-"), parts[4], F.lit(">")
    )


def _iso_date(date: Column) -> Column:
    """YYYYMMDDhhmmss, possibly cut short, as an ISO instant."""
    full = F.concat(date, F.substr(F.lit("19700101000000"), F.char_length(date) + 1, F.lit(14)))
    return F.regexp_replace(full, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*", "$1-$2-$3T$4:$5:$6Z")


def convert_to_warc(records: DataFrame, path: str, order: Column | None = None) -> None:
    """Writes ARC ``records`` (from ``read_arc``) as gzipped WARC files under ``path``.

    Of records with equal payloads of at least ``REVISIT_MIN_BYTES`` the first
    by ``order`` (default: date, then place) is kept in full, the others refer
    to it. Only digests are compared across records; payloads stay where they
    were read unless the list of repeated payloads is too long to broadcast.
    """
    order = F.struct("date", "archive", "offset") if order is None else order
    known = records.withColumn("record_id", _record_id())
    repeated = (
        known.where(F.octet_length("payload") >= REVISIT_MIN_BYTES)
        .groupBy("payload_digest")
        .agg(F.min(F.struct(order.alias("order"), "record_id")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.col("payload_digest").alias("_digest"), F.col("first.record_id").alias("original"))
        .checkpoint()
    )
    if repeated.count() <= BROADCAST_MAX_ROWS:
        repeated = F.broadcast(repeated)
    joined = known.join(repeated, F.col("payload_digest") == F.col("_digest"), "left")
    revisit = F.col("original").isNotNull() & (F.col("original") != F.col("record_id"))
    captured = F.octet_length("http") > 0
    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").when(captured, "response").otherwise("resource")),
        line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", _iso_date(F.col("date"))),
        line("WARC-Target-URI", F.col("url")),
        line("WARC-IP-Address", F.when(~F.col("ip").isin("", "-", "0.0.0.0"), F.col("ip"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: "), "original")),
        line("Content-Type", F.when(captured, "application/http; msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    joined.select(F.concat(header.cast("binary"), block).cast("string").alias("value")).write.option(
        "lineSep", "\r\n\r\n"
    ).option("compression", "gzip").text(path)
