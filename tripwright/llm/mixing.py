"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is dealt in blocks of equal numbers of words. Every source is cut into
shards of documents; the shards compete for the blocks with their share of
the source's target as votes, and each block goes to the highest quotient
votes / (2 * blocks won + 1). Shards with integer quotas are then filled
independently of each other: a shard's documents stand in a seeded random
order around a circle, and its quota of blocks is taken from a seeded start on.
A quota above the shard's size goes round again, so repeats are spread evenly
and no document is used more often than the cap allows.

Apart from one summary row per shard, nothing passes through the driver, and
a source holding a third of all documents is many shards, not one task.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.text import set_aside

BLOCK_WORDS = 16
SHARD_DOCS = 10_000
MAX_REPEATS = 3
WEIGHTS = (1.0, 2.0, 3.0)

_WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: float = MAX_REPEATS) -> np.ndarray:
    """Shares of the total size by weight, none above ``max_repeats`` times its own size.

    What a capped source leaves is shared again among the others by weight
    until no target is above its cap.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        left = sizes.sum() - targets[~open_].sum()
        share = left * weights / weights[open_].sum()
        over = open_ & (share > max_repeats * sizes)
        if not over.any():
            targets[open_] = share[open_]
            break
        targets[over] = max_repeats * sizes[over]
        open_ &= ~over
    return targets


def sainte_lague(votes: Sequence[float], seats: int, caps: Sequence[int]) -> np.ndarray:
    """``seats`` dealt one by one to the highest votes / (2 * won + 1), ties to the first.

    No party gets more than its cap. Seats that are certain are dealt at once:
    a divisor known to be too large gives a lower bound of every result.
    """
    votes, caps = np.asarray(votes, float), np.asarray(caps, np.int64)
    seats = int(min(seats, caps[votes > 0].sum()))

    def won(divisor: float) -> np.ndarray:
        # Largest n with votes / (2n - 1) >= divisor.
        return np.minimum(np.floor((votes / divisor + 1) / 2), caps).astype(np.int64)

    if seats <= 0:
        return np.zeros(len(votes), np.int64)
    high, low = votes.max() * 2, votes[votes > 0].min() / (2.0 * max(1, caps.max()) + 1)
    for _ in range(100):
        middle = (high * low) ** 0.5
        high, low = (middle, low) if won(middle).sum() <= seats else (high, middle)
    quotas = won(high)
    queue = [(-v / (2 * q + 1), i) for i, (v, q, c) in enumerate(zip(votes, quotas, caps, strict=True)) if v > 0 and q < c]
    heapq.heapify(queue)
    for _ in range(seats - int(quotas.sum())):
        _, i = heapq.heappop(queue)
        quotas[i] += 1
        if quotas[i] < caps[i]:
            heapq.heappush(queue, (-votes[i] / (2 * quotas[i] + 1), i))
    return quotas


def _quotas(shards: pd.DataFrame, weights: Sequence[float], max_repeats: int, block: int) -> pd.DataFrame:
    """Targets per source and word quotas per shard from one summary row per shard."""
    names = [None if pd.isna(s) else s for s in shards["_source"]]
    sources = sorted(set(names), key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(sources)}
    of = np.array([place[s] for s in names], int)
    # Shards in a fixed order, so that ties are broken alike in every run.
    order = np.lexsort((shards["_shard"].to_numpy(), of))
    of, names = of[order], [names[i] for i in order]
    part, words = shards["_shard"].to_numpy()[order], shards["words"].to_numpy(np.int64)[order]
    sizes = np.bincount(of, weights=words, minlength=len(sources))
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], max_repeats)
    votes = np.divide(targets[of] * words, sizes[of], out=np.zeros(len(words)), where=sizes[of] > 0)
    # A last, shorter block counts as one, so small sources reach their target too.
    caps = -(-max_repeats * words // block)
    won = sainte_lague(votes, round(targets.sum() / block), caps)
    return pd.DataFrame(
        {
            "_of": pd.Series(names, dtype=object),
            "_part": part,
            "_words": words,
            "source_size": sizes[of].astype(np.int64),
            "target": targets[of],
            "_quota": np.minimum(won * block, max_repeats * words),
        }
    )


def mix_sources(
    docs: DataFrame,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shard_docs: int = SHARD_DOCS,
    seed: int = 42,
) -> DataFrame:
    """``docs`` plus ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    Sources stand in code-point order, NULL last, and get ``weights`` in turn.
    ``taken`` counts the words the mix uses of a document, repeats included;
    it is 0 for documents left out and never above ``max_repeats * size``.
    The result depends on the rows and ``seed`` alone, not on how they are
    partitioned; rows equal in ID and text are interchangeable.
    """
    docs, restore = set_aside(docs, "_draw", "_source", "_pieces", "_shard", "_end", "_of", "_part", "_words", "_quota")
    content = F.coalesce(F.col(text), F.lit(""))
    spark = docs.sparkSession
    pieces = docs.groupBy(F.col(source).alias("_source")).agg(F.ceil(F.count(F.lit(1)) / shard_docs).cast("int").alias("_pieces"))
    sized = docs.drop("size", "source_size", "target", "taken").withColumns(
        {
            "size": F.regexp_count(content, F.lit(_WORD)).cast("bigint"),
            "_draw": F.xxhash64(F.lit(seed), F.col(doc_id).cast("string"), content),
        }
    )
    placed = sized.join(pieces, sized[source].eqNullSafe(pieces["_source"])).withColumn(
        "_shard", F.pmod(F.shiftrightunsigned("_draw", 20), F.col("_pieces")).cast("int")
    )
    shards = placed.groupBy("_source", "_shard").agg(F.sum("size").alias("words")).toPandas()
    quotas = spark.createDataFrame(
        _quotas(shards, weights, max_repeats, block_words),
        "_of string, _part int, _words bigint, source_size bigint, target double, _quota bigint",
    )

    circle = Window.partitionBy("_source", "_shard").orderBy("_draw", doc_id)
    after = F.sum("size").over(circle.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    length, end = F.col("_words"), F.col("_end")
    begin = end - F.col("size")
    start = F.pmod(F.xxhash64(F.lit(seed), "_source", "_shard"), length)
    rest = F.pmod("_quota", length)

    def overlap(low, high):
        return F.greatest(F.least(end, high) - F.greatest(begin, low), F.lit(0))

    taken = F.floor(F.col("_quota") / length) * F.col("size") + overlap(start, start + rest) + overlap(
        start - length, start + rest - length
    )
    same = placed["_source"].eqNullSafe(quotas["_of"]) & (placed["_shard"] == quotas["_part"])
    return restore(
        placed.withColumn("_end", after)
        .join(quotas, same)
        .withColumn("taken", F.when(F.col("size") > 0, taken).otherwise(0).cast("bigint"))
        .drop("_draw", "_source", "_pieces", "_shard", "_end", "_of", "_part", "_words", "_quota")
    )
