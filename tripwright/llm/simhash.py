"""Near-duplicate detection by SimHash fingerprints and vantage-point trees.

Each document gets a 64-bit fingerprint in which every bit is the majority
vote of its hashed word shingles; documents whose fingerprints differ in few
bits are near duplicates. The search for such pairs runs on distinct
fingerprints, so exact copies cost nothing:

1. Shards. A fingerprint is cut into more than ``max_bits`` slices. Two
   fingerprints within ``max_bits`` differ in at most ``max_bits`` slices and
   agree on all others. Every fingerprint goes to one shard per choice of so
   many agreeing slices, found by their leading bits; these overlapping shards
   keep every pair together somewhere. The number of bits grows with the data
   and, once one slice has too few, so does the number of slices: a shard
   stays about as large at any scale.
2. Trees. A task builds a vantage-point tree over its shard: a node splits its
   points at the median Hamming distance from a vantage point. A search
   descends only into sides that the triangle inequality leaves open.
3. Links. A shard returns a spanning forest of its links, at most one row per
   fingerprint, instead of all pairs; components are then joined up by Spark.

Shards beyond ``shard_rows`` (a cluster of near copies) are split into pieces,
and each pair of pieces becomes a task of its own, so no task outgrows memory.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.text import set_aside
from tripwright.operators.graph import component_labels
from tripwright.workspace import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SHARD_ROWS = 50_000

# Fingerprints a shard should hold on average, and points in a tree's leaf.
_SHARD_TARGET = 4_096
_LEAF = 64

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as an unsigned 64-bit number; 0 for a text without words.

    A bit is set if it is set in more than half of the shingles' hashes,
    repeats included. Texts shorter than a shingle are one shingle.
    """
    words = _WORD.findall((text or "").encode("utf-8", "surrogatepass").translate(_LOWER))
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    votes, total = np.zeros(64, np.int64), len(words) - size + 1
    bounds = list(zip(starts[:total].tolist(), ends[size - 1 :].tolist(), strict=True))
    for at in range(0, total, 65_536):
        block = [digest(line[a:b], _SEED) for a, b in bounds[at : at + 65_536]]
        bits = np.unpackbits(np.array(block, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``content`` (hash of the text) and ``fingerprint`` (bigint) per row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["body"]], np.uint64)
            yield batch[["doc_id", "content"]].assign(fingerprint=prints.view(np.int64))

    body = F.coalesce(F.col(text), F.lit(""))
    source = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(body).alias("content"), body.alias("body"))
    kind = docs.schema[doc_id].dataType.simpleString()
    return source.mapInPandas(run, f"doc_id {kind}, content bigint, fingerprint bigint")


class VantagePointTree:
    """Exact range search over 64-bit fingerprints under Hamming distance."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.nodes: list[tuple] = []
        self._build(np.arange(len(points)))

    def _build(self, members: np.ndarray) -> int:
        at = len(self.nodes)
        self.nodes.append(())
        vantage = self.points[members[0]]
        away = np.bitwise_count(self.points[members] ^ vantage)
        # The inner side holds at least the vantage point; it holds all points
        # only if none is farther than the median, and then nothing can be split.
        radius = int(np.median(away))
        inner = away <= radius
        if len(members) <= _LEAF or inner.all():
            self.nodes[at] = (members,)
        else:
            self.nodes[at] = (vantage, radius, self._build(members[inner]), self._build(members[~inner]))
        return at

    def within(self, queries: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks of (query index, point index) at most ``reach`` bits apart."""
        open_nodes = [(0, np.arange(len(queries)))]
        while open_nodes:
            at, asking = open_nodes.pop()
            node = self.nodes[at]
            if len(node) == 1:
                members = node[0]
                rows = max(1, 4_000_000 // len(members))
                for k in range(0, len(asking), rows):
                    part = asking[k : k + rows]
                    q, p = np.nonzero(np.bitwise_count(queries[part, None] ^ self.points[members]) <= reach)
                    yield part[q], members[p]
                continue
            vantage, radius, inner, outer = node
            away = np.bitwise_count(queries[asking] ^ vantage).astype(np.int64)
            for child, wanted in ((inner, away <= radius + reach), (outer, away > radius - reach)):
                if wanted.any():
                    open_nodes.append((child, asking[wanted]))


def spanning_links(points: np.ndarray, queries: np.ndarray, reach: int) -> list[tuple[int, int]]:
    """Links between near fingerprints, enough to connect them all, without cycles."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    links = []
    for q, p in VantagePointTree(points).within(queries, reach):
        a, b = queries[q], points[p]
        for x, y in zip(a[a != b].tolist(), b[a != b].tolist(), strict=True):
            rx, ry = root(x), root(y)
            if rx != ry:
                parent[max(rx, ry)] = min(rx, ry)
                links.append((x, y))
    return links


def _shard_shape(rows: int, max_bits: int) -> tuple[int, int]:
    """Slices to cut a fingerprint into, and the leading bits of each that choose a shard."""
    wanted = max(0, round(math.log2(max(1, rows) / _SHARD_TARGET)))
    for slices in range(max_bits + 1, 2 * max_bits + 2):
        lead = math.ceil(wanted / (slices - max_bits))
        if lead <= 64 // slices:
            break
    return slices, min(lead, 64 // slices)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (``a``, ``b``) connecting all fingerprints at most ``max_bits`` apart.

    ``prints`` holds distinct values in a bigint column ``fingerprint``.
    """
    slices, lead = _shard_shape(prints.count(), max_bits)
    width = 64 // slices

    def leading(k: int) -> Column:
        return F.shiftrightunsigned(F.col("fingerprint"), k * width + width - lead).bitwiseAND((1 << lead) - 1)

    keys = [
        F.struct(
            F.lit(choice).alias("slice"),
            reduce(Column.bitwiseOR, [F.shiftleft(leading(k), i * lead) for i, k in enumerate(agreeing)]).alias("lead"),
        )
        for choice, agreeing in enumerate(combinations(range(slices), slices - max_bits))
    ]
    placed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("shard"))
    large = (
        placed.groupBy("shard")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > shard_rows)
        .select("shard", F.ceil(F.col("n") / shard_rows).cast("int").alias("pieces"))
    )
    # Piece i meets piece j in the task (i, j) with i <= j.
    pieces = F.coalesce("pieces", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), pieces).cast("int")
    tasks = F.transform(
        F.sequence(F.lit(0), pieces - 1),
        lambda other: F.struct(F.least(other, own).alias("i"), F.greatest(other, own).alias("j")),
    )
    dealt = placed.join(large, "shard", "left").select(
        "fingerprint", "shard", own.alias("piece"), F.explode(tasks).alias("task")
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        values = group["fingerprint"].to_numpy().view(np.uint64)
        i, j = group["i"].iloc[0], group["j"].iloc[0]
        piece = group["piece"].to_numpy()
        points, queries = values[piece == i], values[piece == j]
        links = spanning_links(points, queries, max_bits) if len(points) and len(queries) else []
        return pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return (
        dealt.select("fingerprint", "shard.slice", "shard.lead", "piece", "task.i", "task.j")
        .groupBy("slice", "lead", "i", "j")
        .applyInPandas(search, "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One row per input row: ``doc_id``, ``content``, ``fingerprint``, ``component_id``, ``keep``.

    ``component_id`` is the smallest ID reachable over links between near
    fingerprints. Texts without words all have fingerprint 0 and are linked
    like any other. A NULL ID is never a component's ID unless the component
    has no other. ``keep`` marks one document of each component: the one with
    the smallest ID and, among rows repeating that ID, the smallest content
    hash; exact repeats of that row are marked too.
    """
    rows = stored(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "content"))
    prints = stored(rows.groupBy("fingerprint").agg(first.alias("first")), "distinct-fingerprints")
    labels = component_labels(near_links(prints.select("fingerprint"), max_bits))
    labelled = prints.join(labels, prints["fingerprint"] == labels["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    chosen = labelled.groupBy("component").agg(F.min("first").alias("chosen"))
    of_print = labelled.join(chosen, "component").select("fingerprint", "chosen")
    return rows.join(of_print, "fingerprint").select(
        "doc_id",
        "content",
        "fingerprint",
        F.col("chosen.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("chosen.doc_id")) & (F.col("content") == F.col("chosen.content"))).alias("keep"),
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **search) -> DataFrame:
    """``docs`` with one document of each near-duplicate component left."""
    kept = near_duplicates(docs, doc_id, text, **search).where("keep")
    kept = kept.select(F.col("doc_id").alias("_id"), F.col("content").alias("_content")).distinct()
    docs, restore = set_aside(docs, "_text_hash", "_id", "_content")
    keyed = docs.withColumn("_text_hash", F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    return restore(
        keyed.join(kept, keyed[doc_id].eqNullSafe(kept["_id"]) & (keyed["_text_hash"] == kept["_content"]), "left_semi")
        .dropDuplicates([doc_id, "_text_hash"])
        .drop("_text_hash")
    )
