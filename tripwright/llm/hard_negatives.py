"""Hard negatives for contrastive training: near rows of another label.

For every anchor and each of its nearest rows of the same label (its
positives), the search finds the highest-scoring rows of other labels that
stay clearly below the positive's score. Scores are inner products of vectors
rounded down to whole steps, so they are exact and ties are real.

Anchors are taken in blocks of bounded size, and each block is clustered. A
task goes through its part of the rows; for each cluster it sorts them once by
an upper bound of their score with any member, from the row's length and its
angle to the cluster. Every member walks that shared list and stops as soon as
the bound shows that no later row can enter its result. All rows are candidates
of all anchors, and only the best few of each task are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.llm.vectors import is_complete
from tripwright.workspace import new_run_dir, stored

STEPS = 256
POSITIVES = 5
NEGATIVES = 3

# A negative's score lies between these hundredths of its positive's.
BAND = (50, 95)

# Numbers in one block of anchors (32 MB), rows sorted at a time, and rows walked at a time.
BLOCK_VALUES = 4_000_000
LIST_ROWS = 16_384
STRIDE = 512


def quantised(vectors: pd.Series, width: int, steps: int) -> np.ndarray:
    """Each component times ``steps``, rounded down; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        out[row, : len(vector)] = vector
    return np.floor(out * steps)


def _angles(lengths: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Angles to unit centres; a zero vector is at a right angle to everything."""
    return np.arccos(np.clip(products / np.where(lengths > 0, lengths, 1)[:, None], -1, 1))


def cluster(vectors: np.ndarray, number: int, rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Unit centres and each vector's cluster, by a few rounds of spherical k-means."""
    lengths = np.linalg.norm(vectors, axis=1)
    units = vectors / np.where(lengths > 0, lengths, 1)[:, None]
    centres = units[np.random.default_rng(0).choice(len(units), min(number, len(units)), replace=False)]
    for _ in range(rounds):
        owner = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, owner, units)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.where(size > 0, size, 1), centres)
    return centres, (units @ centres.T).argmax(axis=1)


class SharedLists:
    """The best rows of many searches, fed with rows part by part.

    A search asks for the ``k`` highest scores from ``low`` to ``high`` with
    anchor ``of``; ties go to the smaller ID. It takes rows of the anchor's
    own label, but not the anchor itself, or only rows of other labels.
    """

    def __init__(self, anchors: pd.DataFrame, vectors: np.ndarray, searches: pd.DataFrame, k: int, same_label: bool):
        self.rows, self.labels, self.vectors = anchors["row"].to_numpy(), anchors["label"].to_numpy(), vectors
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.k, self.same_label = k, same_label
        self.of, self.low, self.high = (searches[c].to_numpy() for c in ("of", "low", "high"))
        self.centres, owner = cluster(vectors, max(1, int(len(vectors) ** 0.5 / 2)))
        angles = _angles(self.lengths, vectors @ self.centres.T)
        self.clusters = []
        for c in range(len(self.centres)):
            members = np.flatnonzero((owner == c) & np.isin(np.arange(len(vectors)), self.of))
            if len(members):
                long = members[self.lengths[members] > 0]
                self.clusters.append((c, members, angles[long, c].max(initial=0.0)))
        # A search's floor is the score that a further row must reach.
        self.floor = self.low.astype(float)
        self.best = pd.DataFrame({"search": np.zeros(0, int), "id": np.zeros(0, np.int64), "score": np.zeros(0)})

    def feed(self, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.linalg.norm(vectors, axis=1)
        angles = _angles(lengths, vectors @ self.centres.T)
        for c, members, radius in self.clusters:
            bound = lengths * np.cos(np.maximum(angles[:, c] - radius, 0))
            order = np.argsort(-bound, kind="stable")
            for at in range(0, len(order), STRIDE):
                # Lowest floor of each anchor's searches; slack covers rounding of angles.
                floor = np.full(len(self.vectors), np.inf)
                np.minimum.at(floor, self.of, self.floor)
                top = bound[order[at]]
                members = members[self.lengths[members] * top + 1e-6 * (1 + self.lengths[members] * abs(top)) >= floor[members]]
                if not len(members):
                    break
                part = order[at : at + STRIDE]
                scores = self.vectors[members] @ vectors[part].T
                fits = (labels[part] == self.labels[members][:, None]) == self.same_label
                if self.same_label:
                    fits &= rows[part] != self.rows[members][:, None]
                m, p = np.nonzero(fits & (scores >= floor[members][:, None]))
                if len(m):
                    self._add(members[m], ids[part[p]], scores[m, p])

    def _add(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offers scores to all searches of their anchors and keeps the best ``k`` of each."""
        first, last = np.searchsorted(self.of, anchors), np.searchsorted(self.of, anchors, "right")
        number = last - first
        pick = np.repeat(np.arange(len(anchors)), number)
        search = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number) + first[pick]
        fits = (scores[pick] >= self.floor[search]) & (scores[pick] <= self.high[search])
        if not fits.any():
            return
        new = pd.DataFrame({"search": search[fits], "id": ids[pick[fits]], "score": scores[pick[fits]]})
        touched = self.best["search"].isin(new["search"])
        mixed = pd.concat([self.best[touched], new]).sort_values(["search", "score", "id"], ascending=[True, False, True])
        mixed = mixed[mixed.groupby("search").cumcount() < self.k]
        full = mixed.groupby("search")["score"].agg(["size", "min"])
        full = full[full["size"] == self.k]
        self.floor[full.index] = full["min"]
        self.best = pd.concat([self.best[~touched], mixed])


def _search(rows: DataFrame, width: int, steps: int, lists: Callable[[], SharedLists], k: int) -> DataFrame:
    """Runs searches over all ``rows``: ``search``, ``id``, ``score`` and ``rank`` from 1."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, held, size = lists(), [], 0

        def feed() -> None:
            part = pd.concat(held)
            found.feed(part["id"].to_numpy(), part["row"].to_numpy(), part["label"].to_numpy(), quantised(part["vector"], width, steps))

        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size >= LIST_ROWS:
                feed()
                held, size = [], 0
        if size:
            feed()
        yield found.best.astype({"score": "int64"})

    best = rows.mapInPandas(run, "search int, id bigint, score bigint")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    band: tuple[int, int] = BAND,
    steps: int = STEPS,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``is_anchor`` is a condition on ``vectors``. Higher scores come first, ties
    by smaller ID. Rows with a NULL label or ID, or a vector that is NULL,
    empty or holds a NULL or an infinite or undefined number take no part. Of vectors of
    different lengths, the shorter counts as ending in zeros. Rows that repeat
    an ID are rows of their own, so a copy of an anchor can be its positive. A
    pair without a row in its band is missing from the result, and an
    empty table gives an empty result. Scores are exact up to 2^53.
    """
    spark = vectors.sparkSession
    usable = F.col(label).isNotNull() & F.col(vec_id).isNotNull() & is_complete(F.col(vector))
    rows = stored(
        vectors.where(usable).select(
            F.col(vec_id).cast("bigint").alias("id"),
            F.xxhash64(F.col(label).cast("string")).alias("label"),
            F.col(vector).alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "candidates",
    )
    shape = rows.agg(F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width = shape["width"] or 1
    blocks = -(-shape["anchors"] * width // block_values)
    result = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    folder = new_run_dir(spark, "hard-negatives")
    spark.createDataFrame([], result).write.parquet(f"{folder}/block=none")
    for block in range(blocks):
        # One block of anchors is on the driver at a time.
        anchors = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("row"), F.lit(blocks)) == block)).toPandas()
        if anchors.empty:
            continue
        points = quantised(anchors["vector"], width, steps)
        anchors = anchors[["id", "row", "label"]]
        every = pd.DataFrame({"of": np.arange(len(anchors)), "low": -np.inf, "high": np.inf})
        near = _search(rows, width, steps, lambda a=anchors, p=points, s=every: SharedLists(a, p, s, positives, True), positives)
        pairs = near.toPandas().sort_values(["search", "rank"], ignore_index=True)
        score = pairs["score"]
        pairs = pairs.assign(of=pairs["search"], low=-(-band[0] * score // 100), high=band[1] * score // 100)
        pairs = pairs[pairs["low"] <= pairs["high"]].reset_index(drop=True)
        if pairs.empty:
            continue
        hard = _search(
            rows, width, steps, lambda a=anchors, p=points, s=pairs[["of", "low", "high"]]: SharedLists(a, p, s, negatives, False), negatives
        )
        known = pd.DataFrame(
            {"search": pairs.index, "anchor_id": anchors["id"].to_numpy()[pairs["of"]], "positive_id": pairs["id"], "positive_score": pairs["score"]}
        )
        # At most ``positives`` rows for each anchor of the block.
        of_search = spark.createDataFrame(known, "search int, anchor_id bigint, positive_id bigint, positive_score bigint")
        hard.join(F.broadcast(of_search), "search").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.parquet(f"{folder}/block={block}")
    return spark.read.schema(result).parquet(folder).drop("block")
