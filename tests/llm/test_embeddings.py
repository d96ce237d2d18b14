"""Embedding near duplicates and hard negatives against brute force.

All vectors here are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwright.llm.cover_tree import NearPairs
from tripwright.llm.embedding_dedup import near_embeddings
from tripwright.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, space string"
ODD = [
    (900, None, 1, "kept"), (901, [], 1, "kept"), (902, [0.0] * 8, 1, "kept"), (903, [None] + [1.0] * 7, 1, "kept"),
    (904, [float("nan")] * 8, 1, "kept"), (905, [float("inf")] * 8, 1, "kept"), (906, [1.0] * 8, None, "kept"), (907, [1.0] * 3, 1, "kept"),
]


def _vectors(seed=1, groups=12, size=25, width=8):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, width))
    near = centres[:, None] + rng.normal(scale=0.12, size=(groups, size, width))
    points = np.concatenate([near.reshape(-1, width), rng.normal(size=(60, width))])
    points = np.concatenate([points, points[:5], points[:5] * 2])
    return points, rng.integers(0, 3, len(points))


def _table(spark, points, labels):
    rows = [(i, p.tolist(), int(c), "kept") for i, (p, c) in enumerate(zip(points, labels, strict=True))]
    return spark.createDataFrame(rows + ODD, SCHEMA).repartition(5)


@pytest.mark.parametrize("sizes", [{}, {"cell_rows": 20, "piece_rows": 15}])
def test_near_embeddings_match_brute_force(spark, sizes):
    points, labels = _vectors()
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    reach = near.copy()
    for _ in range(8):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    got = {r.vec_id: r for r in near_embeddings(_table(spark, points, labels), **sizes).collect()}
    assert len(got) == len(points) + len(ODD)
    for i in range(len(points)):
        least = int(np.flatnonzero(reach[i])[0])
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, least, i == least)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in ODD)


def test_near_embeddings_of_repeated_rows_and_an_empty_table(spark):
    rows = [(7, [1.0, 0.0], 1, ""), (7, [1.0, 0.0], 1, ""), (8, [2.0, 0.0], 1, ""), (None, [0.0, 1.0], 1, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in near_embeddings(table).where("vec_id IS NOT NULL").collect())
    assert got == [(7, 2, 7, True), (7, 2, 7, True), (8, 2, 7, False)]
    assert near_embeddings(table.limit(0)).count() == 0


def test_tree_search_compares_only_pairs_with_a_host():
    points, _ = _vectors(seed=4)
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    hosts, weights = np.arange(len(units)) % 3 > 0, np.arange(len(units)) % 4 + 1
    near = units @ units.T >= 0.93
    np.fill_diagonal(near, False)
    near &= hosts[:, None] | hosts
    assert (NearPairs(units, weights, 0.93, hosts).links == near @ weights).all()


@pytest.mark.parametrize("block_values", [4_000_000, 60])
def test_hard_negatives_match_brute_force(spark, block_values):
    points, labels = _vectors(seed=2)
    table = _table(spark, points, labels)
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block_values=block_values)
    whole = np.floor(points * 256).astype(int)
    # The short vector takes part, ending in zeros.
    whole, labels = np.vstack([whole, [256] * 3 + [0] * 5, [0] * 8]), np.append(labels, [1, 1])
    ids = np.append(np.arange(len(points)), [907, 902])
    want = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            hard = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            want += [(ids[a], ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(hard[:3])]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_hard_negatives_of_an_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
