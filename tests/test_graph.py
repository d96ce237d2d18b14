"""Graph operators against brute-force versions on a made-up flow table."""

from __future__ import annotations

import numpy as np
import pytest

from tripwright.operators.graph import component_labels, connected_components, pagerank

# Made-up trips between locations: (from, to, trips). Location 5 only
# receives trips (a dangling node), 1 has a self-loop, 9 and 10 form their own
# component, and one trip has no drop-off location.
FLOWS = [(1, 2, 30), (2, 1, 10), (2, 3, 25), (3, 1, 5), (1, 1, 4), (3, 5, 7), (4, 2, 9),
         (9, 10, 12), (10, 9, 1), (6, None, 3)]


@pytest.fixture(scope="module")
def flow_trips(spark):
    rows = [(u, v) for u, v, w in FLOWS for _ in range(w)]
    return spark.createDataFrame(rows, "PULocationID int, DOLocationID int")


def _power_iteration(edges, nodes, d=0.85):
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v, c in edges:
        if u is not None and v is not None:
            w[idx[u], idx[v]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        spread = r[out == 0].sum() / n
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = (1 - d) / n + d * (flow + spread)
    return {v: r[idx[v]] for v in nodes}


def test_pagerank_matches_power_iteration(flow_trips):
    nodes = sorted({u for u, _, _ in FLOWS} | {v for _, v, _ in FLOWS if v is not None})
    want = _power_iteration(FLOWS, nodes)
    got = {r.LocationID: r.score for r in pagerank(flow_trips).collect()}
    assert got.keys() == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - want[v]) <= 1e-6 * want[v]


def _union_find(edges, nodes, threshold):
    weight = {}
    for u, v, c in edges:
        if u is None or v is None or u == v:
            continue
        key = (min(u, v), max(u, v))
        weight[key] = weight.get(key, 0) + c
    parent = {v: v for v in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), c in weight.items():
        if c >= threshold:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in nodes}


@pytest.mark.parametrize("share", [0.0001, 0.06, 0.2])
def test_components_match_union_find(flow_trips, share):
    nodes = sorted({u for u, _, _ in FLOWS} | {v for _, v, _ in FLOWS if v is not None})
    n = sum(c for _, _, c in FLOWS)
    want = _union_find(FLOWS, nodes, share * n)
    got = {r.LocationID: r.component for r in connected_components(flow_trips, min_share=share).collect()}
    assert got == want


def test_long_path_is_one_component(spark):
    path = [(i * 7919 % 1009, (i + 1) * 7919 % 1009) for i in range(400)]
    got = component_labels(spark.createDataFrame(path, "a long, b long")).collect()
    nodes = {x for link in path for x in link}
    assert sorted(r.node for r in got) == sorted(nodes)
    assert {r.component for r in got} == {min(nodes)}


def test_component_labels_ignore_repeats_self_links_and_nulls(spark):
    links = [("b", "a"), ("a", "b"), ("c", "b"), ("x", "x"), (None, "a"), ("z", "y")]
    got = {r.node: r.component for r in component_labels(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "y": "y", "z": "y"}


def test_component_labels_of_no_links(spark):
    assert component_labels(spark.createDataFrame([], "a long, b long")).collect() == []


def test_unsettled_pagerank_is_an_error(flow_trips):
    with pytest.raises(RuntimeError, match="not converged"):
        pagerank(flow_trips, max_iter=2)
