"""Graph analytics over trip flows between locations.

Nodes are location IDs and edges aggregated trip counts, so the graph is
built by one aggregation over trips. The iterations then work on the small
node and edge tables only; each step is a join and an aggregation, and the
lineage is cut with ``checkpoint()`` into the session's checkpoint folder
every few steps, so the plan stays small and a lost executor recomputes at
most the steps since the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.workspace import checkpoint_root


def flow_pairs(clean: DataFrame) -> DataFrame:
    """Trips per (src, dst) location pair, NULL IDs kept, checkpointed.

    This is the only pass over trips; nodes, edges and the trip total all
    come from this table, which has at most one row per pair of locations.
    """
    return (
        clean.groupBy(
            F.col("PULocationID").cast("bigint").alias("src"),
            F.col("DOLocationID").cast("bigint").alias("dst"),
        )
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
        .checkpoint()
    )


def flow_nodes(pairs: DataFrame) -> DataFrame:
    """Distinct non-NULL location IDs used as pickup or drop-off (bigint ``node``)."""
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.where(F.col("node").isNotNull()).distinct()


def flow_edges(pairs: DataFrame) -> DataFrame:
    """Directed edges (src, dst, w) between known locations, self-loops included."""
    return pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


# Key of the extra node that carries the dangling nodes' rank mass; location
# IDs are int values, so no real node can take the smallest bigint.
_MASS = -(2**63)


def pagerank(
    clean: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-6,
    max_iter: int = 500,
    checkpoint_every: int = 10,
) -> DataFrame:
    """PageRank of locations over trip flows; scores sum to 1.

    r(v) = (1 - d) / N + d * (sum over edges u->v of r(u) w(u,v) / W(u)
    + sum over dangling nodes (W = 0) of r / N).

    The dangling sum is kept as the rank of one extra node M, so one step is
    a single linear map x' = b + d * P^T x over the N + 1 nodes, run as one
    join and one aggregation that read the previous ranks once:

    * a real edge u->v carries w(u,v) / W(u);
    * M -> v carries 1 / N for every real v (spreading the dangling mass);
    * u -> M carries the share of u's flow into dangling nodes, M -> M
      carries |dangling| / N, and M's constant term is
      |dangling| * (1 - d) / N, so M's next value is exactly the next
      dangling sum.

    All edge tables are linear in nodes plus edges. Steps are chained in
    blocks of ``checkpoint_every`` and each block is checkpointed. A step
    contracts the error by ``d``, so after a step that changed the ranks by
    delta (L1) every score is within delta * d / (1 - d) of the fixed point,
    and every score is at least (1 - d) / N; iteration stops once that bound
    is ten times below ``rel_tol`` relative to the smallest possible score.
    Ranks that have not settled after ``max_iter`` steps are an error, never
    a result.
    """
    checkpoint_root(clean.sparkSession)
    pairs = flow_pairs(clean)
    nodes = flow_nodes(pairs).checkpoint()
    n = nodes.count()
    edges = flow_edges(pairs)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    real = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p"))
    dangling = nodes.join(out_w.select(F.col("src").alias("node")), "node", "left_anti").checkpoint()
    n_dangling = dangling.count()
    into_mass = (
        real.join(dangling.select(F.col("node").alias("dst")), "dst")
        .groupBy("src")
        .agg(F.sum("p").alias("p"))
        .select("src", F.lit(_MASS).cast("bigint").alias("dst"), "p")
    )
    spread = nodes.select(
        F.lit(_MASS).cast("bigint").alias("src"), F.col("node").alias("dst"), F.lit(1.0 / n).alias("p")
    )
    self_mass = nodes.sparkSession.range(1).select(
        F.lit(_MASS).cast("bigint").alias("src"),
        F.lit(_MASS).cast("bigint").alias("dst"),
        F.lit(n_dangling / n).alias("p"),
    )
    links = real.unionByName(into_mass).unionByName(spread).unionByName(self_mass).checkpoint()
    base_real = (1.0 - damping) / n
    bases = nodes.select("node", F.lit(base_real).alias("b")).unionByName(
        nodes.sparkSession.range(1).select(
            F.lit(_MASS).cast("bigint").alias("node"), F.lit(n_dangling * base_real).alias("b")
        )
    ).checkpoint()
    ranks = bases.select(
        "node",
        F.when(F.col("node") == _MASS, F.lit(n_dangling / n)).otherwise(F.lit(1.0 / n)).alias("r"),
    ).checkpoint()

    def step(cur: DataFrame) -> DataFrame:
        contrib = (
            cur.join(links, cur["node"] == links["src"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("r") * F.col("p")).alias("_c"))
        )
        return bases.join(contrib, "node", "left").select(
            "node", (F.col("b") + F.lit(damping) * F.coalesce(F.col("_c"), F.lit(0.0))).alias("r")
        )

    tol = 0.1 * rel_tol * (1.0 - damping) ** 2 / (damping * n)
    done, delta = 0, float("inf")
    while delta >= tol:
        if done >= max_iter:
            raise RuntimeError(f"PageRank has not converged after {done} steps (change {delta:g}, wanted {tol:g})")
        block = min(checkpoint_every, max_iter - done)
        nxt = ranks
        for _ in range(block):
            nxt = step(nxt)
        ranks = nxt.checkpoint()
        done += block
        delta = (
            step(ranks).select("node", F.col("r").alias("_next"))
            .join(ranks, "node")
            .agg(F.sum(F.abs(F.col("_next") - F.col("r"))).alias("d"))
            .first()["d"]
        )
    return ranks.where(F.col("node") != _MASS).select(
        F.col("node").alias("LocationID"), F.col("r").alias("score")
    )


def component_labels(links: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: (``node``, ``component``).

    ``links`` holds pairs ``a``, ``b`` of any one orderable type, in either
    order and repeated at will; every node of a link between two different
    nodes is returned with the smallest node of its component. Rows with a
    NULL end and self-links carry no information and are ignored.

    Links are rewired until each component is a star around its smallest
    node. One round first points every node's larger neighbours at its
    smallest neighbour, then does the same for its smaller ones, so paths
    shrink by a constant factor and the number of rounds grows with the
    logarithm of the component's size. Rounds run until the stars are
    complete; there is no limit that could return unfinished labels. A node
    with very many links only meets them in joins, which adaptive execution
    splits, and in minimums, which combine before the shuffle.
    """
    checkpoint_root(links.sparkSession)
    stars = (
        links.where("a IS NOT NULL AND b IS NOT NULL")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b")
        .distinct()
        .checkpoint()
    )
    while not _all_stars(stars):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        larger = (
            both.join(least, "a")
            .where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .distinct()
        )
        parent = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(parent, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = parent.select("a", F.col("m").alias("b")).unionByName(smaller).distinct().checkpoint()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _all_stars(stars: DataFrame) -> bool:
    """Whether every linked node either has one parent or is a parent itself, never both."""
    roles = stars.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        stars.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    unfinished = (
        roles.groupBy("node")
        .agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        .where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0)))
    )
    return unfinished.isEmpty()


def connected_components(clean: DataFrame, min_share: float = 0.0001) -> DataFrame:
    """Connected components of substantial flows; each node's component is its smallest ID.

    An undirected edge joins u != v when trips u->v plus v->u number at
    least ``min_share`` of all clean trips.
    """
    checkpoint_root(clean.sparkSession)
    pairs = flow_pairs(clean)
    total = pairs.agg(F.sum("w").alias("n")).first()["n"] or 0
    undirected = (
        flow_edges(pairs)
        .where(F.col("src") != F.col("dst"))
        .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.sum("w").alias("w"))
        .where(F.col("w") >= F.lit(min_share * total))
    )
    return (
        flow_nodes(pairs)
        .join(component_labels(undirected.select("a", "b")), "node", "left")
        .select(F.col("node").alias("LocationID"), F.coalesce("component", "node").alias("component"))
    )
