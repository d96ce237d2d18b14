"""Near duplicates among embeddings: all pairs of one label above a cosine.

Equal vectors are compared once and count as often as they occur. The search
is a dual traversal of cover trees whose top level is spread over the cluster:

1. Cells. Centres picked from a bounded sample are the top of each label's
   tree. Every vector goes to the nearest centre; a cell's radius is the
   largest distance found over all of its vectors.
2. Visits. A vector also visits each later cell that may hold something near
   it, by the cell's radius. Each near pair so meets in exactly one cell.
3. Trees. A task builds a cover tree over the vectors of a cell and searches it
   against itself. Cells beyond ``piece_rows``, such as a large cluster
   of near copies, are split into pieces that meet pair by pair.

The sample decides where cells lie, never which vectors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.cover_tree import NearPairs, chord, distances
from tripwright.llm.vectors import is_complete, matrix, unit
from tripwright.operators.graph import component_labels
from tripwright.workspace import stored

COSINE = 0.93
CELL_ROWS = 2_048
PIECE_ROWS = 8_192

# Bounds of what the driver sees: numbers in the sample, and cells.
SAMPLE_VALUES = 2_000_000
MAX_CELLS = 2_048


def pick_centres(sample: pd.DataFrame, total: int, cell_rows: int) -> dict[str, np.ndarray]:
    """Per space, enough centres for cells of about ``cell_rows``: each the farthest from those before."""
    centres, wanted = {}, min(MAX_CELLS, total / cell_rows)
    for space, rows in sample.groupby("space", sort=True):
        number = int(wanted * len(rows) / len(sample))
        if number < 2:
            continue
        points = unit(matrix(rows["vector"]))
        chosen, nearest = [0], distances(points, points[[0]])[:, 0]
        while len(chosen) < number and nearest.max() > 0:
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, distances(points, points[[chosen[-1]]])[:, 0])
        centres[space] = points[chosen]
    return centres


def _place(points: DataFrame, centres: dict[str, np.ndarray]) -> DataFrame:
    """Adds each vector's ``cell`` and how far ``away`` its centre is."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, rows in batch.groupby("space"):
                cell, away = np.zeros(len(rows), np.int32), np.zeros(len(rows))
                if space in centres:
                    apart = distances(unit(matrix(rows["vector"])), centres[space])
                    cell, away = apart.argmin(axis=1).astype(np.int32), apart.min(axis=1)
                yield rows.assign(cell=cell, away=away)

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in points.schema.fields)
    return points.mapInPandas(run, f"{fields}, cell int, away double")


def _visits(placed: DataFrame, centres: dict[str, np.ndarray], radii: dict[tuple[str, int], float], reach: float) -> DataFrame:
    """Adds ``cells``: a vector's own cell first, then the later ones that may hold a near vector."""
    covers = {s: np.array([radii.get((s, k), -np.inf) for k in range(len(c))]) for s, c in centres.items()}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, rows in batch.groupby("space"):
                home = rows["cell"].to_numpy()
                cells = [[int(c)] for c in home]
                if space in centres:
                    near = distances(unit(matrix(rows["vector"])), centres[space]) <= covers[space] + reach + 1e-7
                    near &= np.arange(len(covers[space])) > home[:, None]
                    for row, cell in np.argwhere(near):
                        cells[row].append(int(cell))
                yield rows[["point", "space", "copies", "vector"]].assign(cells=cells)

    vector = placed.schema["vector"].dataType.simpleString()
    return placed.mapInPandas(run, f"point bigint, space string, copies bigint, vector {vector}, cells array<int>")


def near_links(points: DataFrame, cosine: float = COSINE, cell_rows: int = CELL_ROWS, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """``point``, ``n`` and ``other``: parts of the number of near vectors, and links that connect them.

    ``points`` holds distinct vectors (``point``, ``space``, ``copies``,
    ``vector``); those of one space have one length and are compared.
    """
    shape = points.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    rows = SAMPLE_VALUES // (shape["width"] or 1)
    sample = points.select("space", "vector").orderBy(F.xxhash64("point"), "point").limit(rows).toPandas()
    centres = pick_centres(sample, shape["n"], cell_rows)
    placed = stored(_place(points, centres), "embedding-cells")
    of_cells = placed.where(F.col("space").isin(list(centres))).groupBy("space", "cell").agg(F.max("away").alias("radius"))
    radii = {(r.space, r.cell): r.radius for r in of_cells.collect()}

    members = _visits(placed, centres, radii, chord(cosine)).select(
        "point", "space", "copies", "vector", F.posexplode("cells").alias("visit", "cell")
    )
    large = (
        members.groupBy("space", "cell")
        .agg(F.ceil(F.count(F.lit(1)) / piece_rows).cast("int").alias("pieces"))
        .where("pieces > 1")
    )
    # Piece i meets piece j in the task (i, j) with i <= j.
    pieces = F.coalesce("pieces", F.lit(1))
    own = F.pmod(F.xxhash64("point"), pieces).cast("int")
    tasks = F.transform(
        F.sequence(F.lit(0), pieces - 1), lambda other: F.struct(F.least(other, own).alias("i"), F.greatest(other, own).alias("j"))
    )
    dealt = members.join(large, ["space", "cell"], "left").select(
        "point", "space", "copies", "vector", "cell", (F.col("visit") == 0).alias("home"), own.alias("piece"), F.explode(tasks).alias("task")
    )

    def search(group: pd.DataFrame) -> pd.DataFrame:
        first = group["piece"].to_numpy() == group["i"].iloc[0]
        found = NearPairs(
            unit(matrix(group["vector"])),
            group["copies"].to_numpy(),
            cosine,
            group["home"].to_numpy(),
            None if group["i"].iloc[0] == group["j"].iloc[0] else first,
        )
        linked = found.links > 0
        ids = group["point"].to_numpy()
        return pd.DataFrame({"point": ids[linked], "n": found.links[linked], "other": ids[found.component[linked]]})

    return (
        dealt.select("point", "space", "copies", "vector", "cell", "home", "piece", "task.i", "task.j")
        .groupBy("space", "cell", "i", "j")
        .applyInPandas(search, "point bigint, n bigint, other bigint")
    )


def near_embeddings(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    cosine: float = COSINE,
    cell_rows: int = CELL_ROWS,
    piece_rows: int = PIECE_ROWS,
) -> DataFrame:
    """One row per input row: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and their cosine, in
    double precision, is at least ``cosine``. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest ID reachable over links,
    and ``kept`` marks the row that has it. A row links with nothing if its
    label or vector is NULL, or its vector is empty, all zero or holds a NULL
    or an infinite or undefined number; nor do vectors of different lengths
    link. Rows that repeat an ID are judged by their own vectors. An empty
    table gives an empty result.
    """
    v = F.col(vector)
    usable = F.col(label).isNotNull() & is_complete(v) & F.coalesce(F.exists(v, lambda x: x != 0), F.lit(False))
    space = F.concat_ws("/", F.size(v).cast("string"), F.col(label).cast("string"))
    # Two differently seeded hashes stand for a vector, so that no array is a join key.
    rows = vectors.select(
        F.col(vec_id).alias("vec_id"),
        F.when(usable, space).alias("space"),
        F.xxhash64(v).alias("key"),
        F.xxhash64(F.lit("second"), v).alias("key2"),
        v.alias("vector"),
    )
    keys = ["space", "key", "key2"]
    points = stored(
        rows.where("space IS NOT NULL")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"), F.first("vector").alias("vector"))
        .withColumn("point", F.monotonically_increasing_id()),
        "distinct-embeddings",
    )
    links = stored(near_links(points.select("point", "space", "copies", "vector"), cosine, cell_rows, piece_rows), "embedding-links")
    labels = component_labels(links.select(F.col("point").alias("a"), F.col("other").alias("b")))
    known = (
        points.select("point", *keys, "copies", "least")
        .join(links.groupBy("point").agg(F.sum("n").alias("n")), "point", "left")
        .join(labels, F.col("point") == F.col("node"), "left")
        .withColumn("component", F.coalesce("component", "point"))
    )
    smallest = known.groupBy("component").agg(F.min("least").alias("component_id"))
    judged = known.join(smallest, "component").select(*keys, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), "component_id")
    return (
        rows.drop("vector")
        .join(judged, keys, "left")
        .select(
            "vec_id",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
