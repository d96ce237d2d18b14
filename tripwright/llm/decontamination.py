"""Benchmark decontamination by winnowed fingerprints.

A document is contaminated where it repeats a window of ten consecutive words
of a benchmark item (or a whole shorter item). Both sides hash every run of
five words and keep the smallest hash of each window, so equal windows always
keep equal fingerprints: no shared window can be missed. Fingerprints are
joined, and each hit is extended to its full windows, which are compared word
by word, so a hash collision cannot report a false one.

The benchmark is the small side. Its fingerprints are joined by broadcast in
blocks of a fixed number of rows, so a large benchmark means more passes, not
a larger broadcast, and neither a passage copied into a third of all documents
nor a common phrase gathers in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.llm.text import let, set_aside, split_words
from tripwright.workspace import checkpoint_root

WINDOW = 10
GRAM = 5

# Rows of the benchmark broadcast at a time.
BLOCK_ROWS = 500_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BREAK_CHARS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def tokens(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return split_words(F.translate(text, _UPPER, _UPPER.lower()), _BREAK_CHARS, _BREAKS)


def _sliding(values: Column, size: int, combine) -> Column:
    """``combine`` of every ``size`` consecutive values; empty for shorter arrays."""
    starts = F.slice(values, F.lit(1), F.greatest(F.size(values) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda v, i: combine([v, *[F.get(values, i + k) for k in range(1, size)]]))


def winnow(words: Column, window: int) -> Column:
    """For every ``window`` consecutive words, the smallest hash of its word runs."""
    gram = min(GRAM, window)
    hashes = _sliding(words, gram, lambda ws: F.xxhash64(*ws))
    if window == gram:
        return hashes
    return let(hashes, lambda h: _sliding(h, window - gram + 1, lambda hs: F.least(*hs)))


def _window_text(words: Column, start: Column, size: int) -> Column:
    return F.array_join(F.slice(words, start + 1, F.lit(size)), " ")


def benchmark_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Every window of every item: ``size``, ``print``, ``window`` (its words), ``items`` holding it.

    An item shorter than ``window`` words is one window; one without words has none.
    """
    words = items.select(F.col(item_id).cast("string").alias("item"), tokens(F.col(text)).alias("words")).where(F.size("words") > 0)
    words = words.withColumn("size", F.least(F.size("words"), F.lit(window)))
    by_size = [
        words.where(F.col("size") == n)
        .select("item", "size", "words", F.posexplode(winnow(F.col("words"), n)).alias("start", "print"))
        .select("item", "size", "print", _window_text(F.col("words"), F.col("start"), n).alias("window"))
        for n in range(1, window + 1)
    ]
    every = reduce(DataFrame.unionByName, by_size)
    return every.groupBy("size", "print", "window").agg(F.sort_array(F.collect_set("item")).alias("items"))


def find_overlaps(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    window: int = WINDOW,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``docs`` plus ``n_words``, ``n_hit`` (words inside shared windows) and ``hit_items``.

    One row per input row. NULL or empty texts have no words and no hits, and
    items without words match nothing. Words of an item without an ID are hit
    but the item cannot be listed. Rows repeating both ID and text get the
    same result.
    """
    checkpoint_root(docs.sparkSession)
    docs, restore = set_aside(docs, "_content", "_hit_id", "_hit_content")
    bench = benchmark_windows(items, item_id, text, window).checkpoint()
    sizes = {r["size"]: r["n"] for r in bench.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()}
    content = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    source = docs.select(F.col(doc_id).alias("_id"), content.alias("_content"), tokens(F.col(text)).alias("words"))
    found = []
    for size, rows in sorted(sizes.items()):
        prints = source.withColumn("prints", winnow(F.col("words"), size))
        blocks = -(-rows // block_rows)
        for block in range(blocks):
            part = bench.where((F.col("size") == size) & (F.pmod("print", F.lit(blocks)) == block))
            candidates = prints.select("*", F.explode(F.array_distinct("prints")).alias("print")).join(
                F.broadcast(part.select("print").distinct()), "print"
            )
            starts = F.filter(
                F.transform("prints", lambda p, i: F.when(p == F.col("print"), i)), lambda i: i.isNotNull()
            )
            spots = candidates.select("_id", "_content", "words", F.explode(starts).alias("start")).select(
                "_id", "_content", "start", _window_text(F.col("words"), F.col("start"), size).alias("window")
            )
            found.append(
                spots.join(F.broadcast(part.select("window", "items")), "window").select(
                    "_id", "_content", F.struct("start", (F.col("start") + size).alias("end")).alias("span"), "items"
                )
            )
    rest = docs.drop("n_words", "n_hit", "hit_items").select(
        "*", content.alias("_content"), F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(_WORD)).cast("bigint").alias("n_words")
    )
    if not found:
        return restore(rest.drop("_content")).select("*", F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<string>").alias("hit_items"))
    covered = F.aggregate(
        F.sort_array("spans"),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("at")),
        lambda s, x: F.struct(
            (s.getField("n") + F.greatest(x.getField("end") - F.greatest(x.getField("start"), s.getField("at")), F.lit(0))).alias("n"),
            F.greatest(x.getField("end"), s.getField("at")).alias("at"),
        ),
        lambda s: s.getField("n").cast("bigint"),
    )
    hits = (
        reduce(DataFrame.unionByName, found)
        .groupBy("_id", "_content")
        .agg(F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
        .select(
            F.col("_id").alias("_hit_id"),
            F.col("_content").alias("_hit_content"),
            covered.alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten("items"))).alias("hit_items"),
        )
    )
    same = rest[doc_id].eqNullSafe(hits["_hit_id"]) & (rest["_content"] == hits["_hit_content"])
    return restore(
        rest.join(hits, same, "left").select(
            *[F.col(f"`{c}`") for c in rest.columns if c != "_content"],
            F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
            F.coalesce("hit_items", F.array().cast("array<string>")).alias("hit_items"),
        )
    )
