"""Grid density clustering of snapshot points (an approximate DBSCAN).

Each fit standardises its two features (z-scores of that fit's points) and
bins the points into square cells of side ``eps / sqrt(2)``, so any two
points of a cell lie within ``eps`` of each other.  A cell holding at least
``min_points`` points is *dense*; its points are core points.  Dense cells
whose coordinates differ by at most one step on each axis are linked, and
each connected group of dense cells is one cluster.  A point in a sparse
cell next to a dense cell joins that cell's cluster (the smallest label if
several); every other point is noise, cluster -1.

The work never forms pairs of points: cells are counted with an aggregate,
links are at most eight per dense cell, and components are found by
iterative min-label propagation over the links, one join and one aggregate
per round.  Rounds are bounded by the longest chain of dense cells; the
labels are checkpointed every few rounds so lineage stays short.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from panelscope.session import cut_lineage

NOISE = -1
DEFAULT_EPS = 0.5
DEFAULT_MIN_POINTS = 3
CHECKPOINT_EVERY = 4

_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def _neighbour_cells(cells: DataFrame, fit: Sequence[str]) -> DataFrame:
    """Each cell with the coordinates of itself and its eight neighbours."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _OFFSETS])
    return cells.select(*fit, "cx", "cy", F.explode(offsets).alias("o")).select(
        *fit, "cx", "cy", (F.col("cx") + F.col("o.dx")).alias("nx"), (F.col("cy") + F.col("o.dy")).alias("ny")
    )


def grid_density_clusters(
    points: DataFrame,
    fit: Sequence[str],
    features: Sequence[str] = ("x", "y"),
    eps: float = DEFAULT_EPS,
    min_points: int = DEFAULT_MIN_POINTS,
) -> DataFrame:
    """Adds ``cluster`` (0, 1, ... by ascending centre; -1 for noise) and
    ``core`` (point in a dense cell) to every point, per fit."""
    fit = list(fit)
    x, y = features
    side = eps / math.sqrt(2.0)
    stats = points.groupBy(*fit).agg(
        F.avg(x).alias("_mx"), F.stddev_pop(x).alias("_sx"),
        F.avg(y).alias("_my"), F.stddev_pop(y).alias("_sy"),
    )

    def z(c: str, m: str, s: str):
        return F.when(F.col(s) > 0, (F.col(c) - F.col(m)) / F.col(s)).otherwise(F.lit(0.0))

    binned = points.join(F.broadcast(stats), fit).select(
        *points.columns,
        F.floor(z(x, "_mx", "_sx") / side).cast("long").alias("cx"),
        F.floor(z(y, "_my", "_sy") / side).cast("long").alias("cy"),
    )
    counts = binned.groupBy(*fit, "cx", "cy").agg(F.count(F.lit(1)).alias("n"))
    # A cell's first label is its own coordinates; structs compare field by
    # field, so the minimum label of a component is its lowest cell.
    dense = cut_lineage(
        counts.where(F.col("n") >= min_points)
        .select(*fit, "cx", "cy")
        .withColumn("label", F.struct(F.col("cx").alias("lx"), F.col("cy").alias("ly")))
    )
    links = _neighbour_cells(dense.select(*fit, "cx", "cy"), fit).join(
        dense.select(*fit, F.col("cx").alias("nx"), F.col("cy").alias("ny")), [*fit, "nx", "ny"], "left_semi"
    )

    labels = dense
    cached = []
    for round_no in count(1):
        spread = (
            links.join(
                labels.select(*fit, F.col("cx").alias("nx"), F.col("cy").alias("ny"), F.col("label").alias("nl")),
                [*fit, "nx", "ny"],
            )
            .groupBy(*fit, "cx", "cy")
            .agg(F.min("nl").alias("label"))
        )
        # Lineage is cut every CHECKPOINT_EVERY rounds; in between, the new
        # labels are cached (and recomputed from the last checkpoint if lost).
        if round_no % CHECKPOINT_EVERY == 0:
            updated = cut_lineage(spread)
            for c in cached:
                c.unpersist()
            cached = []
        else:
            updated = spread.persist(StorageLevel.MEMORY_AND_DISK)
            cached.append(updated)
        changed = (
            updated.join(labels.select(*fit, "cx", "cy", F.col("label").alias("old")), [*fit, "cx", "cy"])
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    labels = cut_lineage(labels)
    for c in cached:
        c.unpersist()

    # Sparse cells next to a dense cell take the smallest neighbouring label.
    border = (
        _neighbour_cells(counts.where(F.col("n") < min_points).select(*fit, "cx", "cy"), fit)
        .join(
            labels.select(*fit, F.col("cx").alias("nx"), F.col("cy").alias("ny"), "label"),
            [*fit, "nx", "ny"],
        )
        .groupBy(*fit, "cx", "cy")
        .agg(F.min("label").alias("label"))
    )
    cell_labels = labels.select(*fit, "cx", "cy", "label", F.lit(True).alias("core")).unionByName(
        border.withColumn("core", F.lit(False))
    )
    labelled = binned.join(cell_labels, [*fit, "cx", "cy"], "left")
    centres = (
        labelled.where(F.col("label").isNotNull())
        .groupBy(*fit, "label")
        .agg(F.avg(x).alias("_cx"), F.avg(y).alias("_cy"))
    )
    numbered = centres.select(
        *fit, "label",
        (F.row_number().over(Window.partitionBy(*fit).orderBy("_cx", "_cy", "label")) - 1).cast("int").alias("cluster"),
    )
    return labelled.join(numbered, [*fit, "label"], "left").select(
        *points.columns,
        F.coalesce("cluster", F.lit(NOISE)).cast("int").alias("cluster"),
        F.coalesce("core", F.lit(False)).alias("core"),
    )
