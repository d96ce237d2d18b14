"""Removing long repeated passages, the earliest copy of each kept.

The corpus is read as a De Bruijn graph over words: a window of ``window``
consecutive words is an edge between its first and its last ``window - 1``
words. A passage held by several documents is a path of edges that occur more
than once.

1. Sieve. A repeated window repeats its anchor too, the smallest hash among its
   8-word runs. Anchors are far fewer than windows; those met in two documents
   set two bits in a bitmap of fixed size. Windows whose anchor's bits are unset
   occur once and leave the race at no cost. (On a corpus too large for the
   bitmap more windows stay in; the result is the same.)
2. Edges. The remaining windows are grouped by hash for the first document that
   holds each, and joined back to all their places.
3. Compaction. Neighbouring windows that continue each other in the same first
   document, place by place, are one nonbranching path: one row, however long.
4. Verification. Every path is checked against its coordinates in the source:
   a 128-bit digest of all its words there must equal that of the words here
   before anything is removed.

Repeats inside one document need no exchange. Counts and minimums combine
before each shuffle, and joins on very common passages can be split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.workspace import stored

WINDOW = 20
ANCHOR = 8

# Bits of the anchor bitmap: 16 MB, whatever the size of the corpus.
SIEVE_BITS = 1 << 27

# Source documents to look up passages in, and digests found there, that are broadcast, at most.
BROADCAST_MAX_ROWS = 200_000

# Words handled at a time within a task.
_CHUNK_WORDS = 500_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values."""
    n = len(hashes) - size + 1
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= _FACTOR
        out += hashes[k : k + n]
    return out ^ (out >> np.uint64(31))


def _least(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


class _Windows:
    """All windows of a few documents: hash, anchor, document and start of each."""

    def __init__(self, hashes: list[np.ndarray], window: int):
        sizes = np.array([len(h) for h in hashes])
        flat = np.concatenate(hashes)
        if len(flat) < window:
            self.hash = self.anchor = np.empty(0, np.uint64)
            self.doc = self.start = np.empty(0, np.int64)
            return
        anchor = min(ANCHOR, window)
        ends = np.cumsum(sizes)
        at = np.arange(len(flat) - window + 1)
        doc = np.repeat(np.arange(len(sizes)), sizes)[: len(at)]
        whole = at + window <= ends[doc]
        self.hash = _runs(flat, window)[whole]
        self.anchor = _least(_runs(flat, anchor), window - anchor + 1)[whole]
        self.doc = doc[whole]
        self.start = (at - (ends - sizes)[doc])[whole]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Rows and word hashes of the documents, a bounded number of words at a time."""
    digest = xxhash.xxh3_64_intdigest
    for batch in batches:
        texts = batch.column("body")
        begin, held, hashes = 0, 0, []
        for i in range(len(texts)):
            words = _words(texts[i].as_py())
            hashes.append(np.fromiter(map(digest, words), np.uint64, len(words)))
            held += len(words)
            if held >= _CHUNK_WORDS or i == len(texts) - 1:
                yield batch.slice(begin, i + 1 - begin), hashes
                begin, held, hashes = i + 1, 0, []


def _anchor_sieve(rows: DataFrame, window: int) -> np.ndarray:
    """Bitmap of the anchors that more than one document may hold."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes in _chunks(batches):
            w = _Windows(hashes, window)
            new = np.ones(len(w.anchor), bool)
            new[1:] = (w.anchor[1:] != w.anchor[:-1]) | (w.doc[1:] != w.doc[:-1])
            yield pa.record_batch({"anchor": pa.array(w.anchor[new].view(np.int64))})

    width = SIEVE_BITS.bit_length() - 1
    bits = F.array(*[F.shiftrightunsigned("anchor", k * width).bitwiseAND(SIEVE_BITS - 1) + 1 for k in (0, 1)])
    bit = F.col("bit")
    slices = (
        rows.mapInArrow(anchors, "anchor bigint")
        .groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select(F.explode(bits).alias("bit"))
        .select(F.bitmap_bucket_number(bit).alias("slice"), F.bitmap_bit_position(bit).alias("bit"))
        .groupBy("slice")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    sieve = np.zeros(SIEVE_BITS // 8, np.uint8)
    for row in slices.collect():
        part = np.frombuffer(row["bits"], np.uint8)
        sieve[(row["slice"] - 1) * len(part) :][: len(part)] = part
    return sieve


def _may_repeat(w: _Windows, sieve: np.ndarray) -> np.ndarray:
    """Whether both bits of a window's anchor are set."""
    width, found = np.uint64(SIEVE_BITS.bit_length() - 1), np.ones(len(w.anchor), bool)
    for k in range(2):
        bit = (w.anchor >> np.uint64(k) * width) & np.uint64(SIEVE_BITS - 1)
        found &= (sieve[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return found


def _first_in_doc(w: _Windows) -> np.ndarray:
    """Whether a window is the first of its kind in its own document."""
    order = np.lexsort((w.start, w.hash, w.doc))
    h, d = w.hash[order], w.doc[order]
    first = np.ones(len(order), bool)
    first[order[1:]] = (h[1:] != h[:-1]) | (d[1:] != d[:-1])
    return first


def _digest(words: list[bytes], start: int, end: int) -> bytes:
    return xxhash.xxh3_128_digest(b" ".join(words[start:end]))


def _judge(words: list[bytes], window: int, paths: list) -> tuple[int, bytes]:
    """How many words go, and the rest joined by single spaces.

    ``paths`` are (first window, windows, digest of the words at the source). A
    path whose words differ from its source's stays.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    w = _Windows([hashes], window)
    change = np.zeros(len(words) + window + 1, np.int64)
    again = w.start[~_first_in_doc(w)]
    np.add.at(change, again, 1)
    np.add.at(change, again + window, -1)
    for start, n, source in paths:
        end = start + n - 1 + window
        if end <= len(words) and bytes(source) == _digest(words, start, end):
            change[start] += 1
            change[end] -= 1
    gone = np.cumsum(change)[: len(words)] > 0
    return int(gone.sum()), b" ".join(x for x, g in zip(words, gone.tolist(), strict=True) if not g)


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, digest_only: bool = False
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the words left) per row.

    A word goes if a window covering it also starts earlier: in a document
    with a smaller ID or further up in the same one. Windows are judged on
    the input, not on what is left. NULL text has no words. Rows without an
    ID come after all others and are no source for each other; rows sharing
    an ID do not remove each other's words. With ``digest_only``, ``kept`` is
    the SHA-256 of the words left, which spares moving the texts on.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    # IDs may be missing or shared, so places in a text go by its ID and content.
    content = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    rows = docs.select(F.col(doc_id).alias("id"), content.alias("content"), F.col(text).alias("body"))
    sieve = docs.sparkSession.sparkContext.broadcast(_anchor_sieve(rows, window))

    def edges_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for part, hashes in _chunks(batches):
            w = _Windows(hashes, window)
            # Rows equal in ID and content have the same places: one stands for all.
            new = np.ones(part.num_rows, bool)
            for row, key in enumerate(zip(part.column("id").to_pylist(), part.column("content").to_pylist(), strict=True)):
                new[row] = key not in seen
                seen.add(key)
            keep = np.flatnonzero(_may_repeat(w, sieve.value) & new[w.doc])
            w.hash, w.doc, w.start = w.hash[keep], w.doc[keep], w.start[keep]
            one = _first_in_doc(w)
            yield pa.record_batch(
                {
                    "edge": pa.array(w.hash[one].view(np.int64)),
                    "id": part.column("id").take(pa.array(w.doc[one])),
                    "content": part.column("content").take(pa.array(w.doc[one])),
                    "start": pa.array(w.start[one].astype(np.int32)),
                }
            )

    edges = rows.mapInArrow(edges_of, f"edge bigint, id {kind}, content bigint, start int")
    # Both min_by see the rows in one order, so they take the same one of several with the least ID.
    first = edges.groupBy("edge").agg(
        F.min("id").alias("source"),
        F.min_by("content", "id").alias("source_content"),
        F.min_by("start", "id").alias("source_start"),
    )
    places = edges.join(first, "edge").where("source IS NOT NULL AND (id > source OR id IS NULL)")

    # Neighbouring windows with neighbouring sources have the same shift, and
    # the same difference between their start and their rank. Equal rows of
    # different tasks repeat a start, which then keeps its rank.
    shift = F.col("start") - F.col("source_start")
    pair = ["id", "content", "source", "source_content", "shift"]
    rank = F.dense_rank().over(Window.partitionBy(*pair).orderBy("start"))
    paths = stored(
        places.withColumn("shift", shift)
        .select(*pair, "start")
        .withColumn("run", F.col("start") - rank)
        .groupBy(*pair, "run")
        .agg(F.min("start").alias("start"), (F.max("start") - F.min("start") + 1).alias("n"))
        .select(*pair[:-1], (F.col("start") - F.col("shift")).alias("source_start"), "start", "n"),
        "repeat-paths",
    )
    proven = _with_source_digest(paths, rows, window, kind)
    per_doc = proven.groupBy(F.col("id").alias("_id"), F.col("content").alias("_content")).agg(
        F.collect_list(F.struct("start", "n", "digest")).alias("paths")
    )

    def summary(words: list[bytes], found: list) -> tuple[int, int, str]:
        removed, kept = _judge(words, window, found)
        kept_text = hashlib.sha256(kept).hexdigest() if digest_only else kept.decode("utf-8", "surrogatepass")
        return len(words), removed, kept_text

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, hashes in _chunks(batches):
            texts = part.column("body")
            w = _Windows(hashes, window)
            waiting = np.zeros(len(texts), bool)
            waiting[w.doc[_may_repeat(w, sieve.value)]] = True
            done = [None if wait else summary(_words(t.as_py()), []) for t, wait in zip(texts, waiting, strict=True)]
            bodies = pa.array([t.as_py() if wait else None for t, wait in zip(texts, waiting, strict=True)], pa.string())
            yield _records(part.column("id"), done, content=part.column("content"), body=bodies)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for row in range(batch.num_rows):
                if batch.column("n_words")[row].is_valid:
                    done.append(tuple(batch.column(c)[row].as_py() for c in ("n_words", "n_removed", "kept")))
                else:
                    found = batch.column("paths")[row].as_py() or []
                    done.append(summary(_words(batch.column("body")[row].as_py()), [(p["start"], p["n"], p["digest"]) for p in found]))
            yield _records(batch.column("id"), done)

    out = f"id {kind}, n_words bigint, n_removed bigint, kept string"
    settled = rows.mapInArrow(settle, out + ", content bigint, body string")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content"))
    return (
        settled.join(per_doc, same, "left")
        .drop("_id", "_content", "content")
        .mapInArrow(finish, out)
        .withColumnRenamed("id", doc_id)
    )


def _records(ids: pa.Array, done: list, **more: pa.Array) -> pa.RecordBatch:
    columns = {"n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()}
    made = {c: pa.array([None if d is None else d[k] for d in done], t) for k, (c, t) in enumerate(columns.items())}
    return pa.record_batch({"id": ids, **made, **more})


def _with_source_digest(paths: DataFrame, rows: DataFrame, window: int, kind: str) -> DataFrame:
    """``paths`` plus ``digest``, that of all their words at the source.

    Equal hashes of windows do not prove equal words, not even many in a row:
    two different passages whose hashes collide do so in every window around them.
    """
    place = ["source", "source_content", "source_start", "n"]
    spots = F.collect_list(F.struct("source_start", "n")).alias("spots")
    wanted = stored(paths.select(*place).distinct().groupBy("source", "source_content").agg(spots), "repeat-sources")
    if wanted.count() <= BROADCAST_MAX_ROWS:
        wanted = F.broadcast(wanted)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words = _words(batch.column("body")[row].as_py())
                found = [(s["source_start"], s["n"]) for s in batch.column("spots")[row].as_py()]
                own = pa.array([row] * len(found), pa.int32())
                yield pa.record_batch(
                    {
                        "source": batch.column("source").take(own),
                        "source_content": batch.column("source_content").take(own),
                        "source_start": pa.array([s for s, _ in found], pa.int32()),
                        "n": pa.array([n for _, n in found], pa.int32()),
                        "digest": pa.array([_digest(words, s, s + n - 1 + window) for s, n in found], pa.binary()),
                    }
                )

    digests = stored(
        rows.join(wanted, (F.col("id") == F.col("source")) & (F.col("content") == F.col("source_content")))
        .select("source", "source_content", "body", "spots")
        .mapInArrow(digest, f"source {kind}, source_content bigint, source_start int, n int, digest binary")
        .dropDuplicates(place),
        "repeat-digests",
    )
    # All copies of a text refer to one place, so its paths should not have to meet in one task.
    if digests.count() <= BROADCAST_MAX_ROWS:
        digests = F.broadcast(digests)
    return paths.join(digests, place).select("id", "content", "start", "n", "digest")
