"""K-means fits of snapshot points, with stable cluster numbers.

Points are ``(fit keys..., entity, x, y, ...)``.  All fits advance together:
the fit is a grouping key, so a step is one aggregate with a row for each cluster of
each fit, however many fits there are.  The first centres are drawn one after
another, each with a chance in proportion to the squared distance from those
before it.  Then points go to their nearest centre and centres to the mean of
their points.  A fit ends when no point changes its cluster, or when its cost
no longer falls, which can only happen by rounding.

Cluster ids depend on the draw, so clusters are renumbered 0, 1, ... by
ascending centre (first feature, then second).  Centroids, sizes, costs and
compositions are recomputed from the assignments with grouped aggregates,
never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscope.session import cut_lineage
from panelscope.spec import PANEL, PanelSpec

SEED = 1

# Centres of every fit: points as lists of their features.
Centres = dict[int, list[list[float]]]


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Packs the columns into one unscaled vector, in the given order."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def _with_centres(points: DataFrame, name: str, centres: Centres) -> DataFrame:
    """Adds the array of centres of each point's fit; fits without any drop out."""
    table = points.sparkSession.createDataFrame(list(centres.items()), f"fit int, {name} array<array<double>>")
    # One short row for each fit.
    return points.join(F.broadcast(table), "fit")


def _nearest(centres: str, features: Sequence[str]) -> Column:
    """``distance`` (squared) and number ``i`` of the nearest centre, the lower of equal ones."""

    def measured(centre: Column, i: Column) -> Column:
        away = sum(((F.col(f) - centre[n]) ** 2 for n, f in enumerate(features)), F.lit(0.0))
        return F.struct(away.alias("distance"), i.alias("i"))

    return F.array_min(F.transform(centres, measured))


def _drawn_centres(points: DataFrame, ks: dict[int, int], features: Sequence[str], seed: int) -> Centres:
    """Up to ``ks[fit]`` different points of each fit to start from."""
    # Of keys ln(u) / weight, the largest belongs to each point with a chance
    # in proportion to its weight.  The draw depends on the point alone.
    draw = F.log((F.pmod(F.xxhash64(F.lit(seed), *features), F.lit(1 << 52)) + 1) / float(1 << 52))
    centres: Centres = {fit: [] for fit in ks}
    for step in range(max(ks.values())):
        asked = _with_centres(points, "centres", {fit: found for fit, found in centres.items() if len(found) == step < ks[fit]})
        weight = _nearest("centres", features)["distance"] if step else F.lit(1.0)
        drawn = asked.withColumn("weight", weight).where("weight > 0")
        rows = drawn.groupBy("fit").agg(F.max_by(F.array(*features), F.struct(draw / F.col("weight"), *features)).alias("c"))
        for fit, centre in rows.collect():
            centres[fit].append(centre)
    return {fit: found for fit, found in centres.items() if found}


def kmeans_fits(
    points: DataFrame, ks: dict[int, int], features: Sequence[str] = ("x", "y"), seed: int = SEED
) -> DataFrame:
    """Adds ``prediction`` to points whose ``fit`` is a key of ``ks``.

    ``ks`` maps each fit to its largest number of clusters.  ``points`` are
    read once for each step, so they should be stored already.
    """
    centres = _drawn_centres(points, ks, features, seed)
    settled: Centres = {}
    before, cost = centres, dict.fromkeys(centres, float("inf"))
    while centres:
        both = _with_centres(_with_centres(points, "centres", centres), "before", before)
        near, last = _nearest("centres", features), _nearest("before", features)
        placed = both.select("fit", *features, near.alias("near"), (near["i"] != last["i"]).alias("moved"))
        moved, costs, means = dict.fromkeys(centres, before is centres), dict.fromkeys(centres, 0.0), {}
        groups = placed.groupBy("fit", F.col("near.i").alias("i")).agg(
            F.array(*[F.avg(f) for f in features]).alias("mean"), F.max("moved").alias("moved"), F.sum("near.distance").alias("cost")
        )
        for row in groups.orderBy("fit", "i").collect():
            means[row.fit, row.i] = row["mean"]
            moved[row.fit] |= row.moved
            costs[row.fit] += row.cost
        settled |= {fit: found for fit, found in centres.items() if not moved[fit] or costs[fit] >= cost[fit]}
        # A centre without points stays where it is.
        before = {fit: found for fit, found in centres.items() if fit not in settled}
        centres = {fit: [means.get((fit, i), c) for i, c in enumerate(found)] for fit, found in before.items()}
        cost = costs
    assigned = _with_centres(points, "centres", settled)
    return assigned.withColumn("prediction", _nearest("centres", features)["i"]).drop("centres")


def kmeans_assign(
    points: DataFrame,
    k: int,
    features: Sequence[str] = ("x", "y"),
    seed: int = SEED,
    checkpoint: bool = True,
) -> DataFrame:
    """Fits k-means on ``points`` and adds the raw ``prediction`` column.

    The points are checkpointed in the shared folder first.  Pass
    ``checkpoint=False`` for points that are already materialised.
    """
    data = points.withColumn("fit", F.lit(0))
    return kmeans_fits(cut_lineage(data) if checkpoint else data, {0: k}, features, seed).drop("fit")


def renumber(assigned: DataFrame, fit: Sequence[str], features: Sequence[str] = ("x", "y")) -> DataFrame:
    """Replaces raw ids with ``cluster`` 0, 1, ... by ascending centre."""
    x, y = features
    centres = assigned.groupBy(*fit, "prediction").agg(
        F.avg(x).alias("_cx"), F.avg(y).alias("_cy")
    )
    order = Window.partitionBy(*fit).orderBy("_cx", "_cy", "prediction")
    ids = centres.select(
        *fit, "prediction", (F.row_number().over(order) - 1).cast("int").alias("cluster")
    )
    return assigned.join(F.broadcast(ids), [*fit, "prediction"]).drop("prediction")


def cluster_snapshots(
    points: DataFrame,
    fits: Sequence[tuple[int, object]],
    spec: PanelSpec = PANEL,
    features: Sequence[str] = ("x", "y"),
) -> DataFrame:
    """One k-means per ``(k, date)`` in ``fits``, on that date's points, all fitted together.

    Output: the point columns plus ``k`` and ``cluster``.  The number of fits
    is the length of ``fits``, independent of the data size; equal fits count once.
    """
    wanted = [(i, int(k), date) for i, (k, date) in enumerate(dict.fromkeys(fits))]
    table = points.sparkSession.createDataFrame(wanted, f"fit int, k int, {spec.date} date")
    data = cut_lineage(points.join(F.broadcast(table), spec.date).select(*points.columns, "k", "fit"))
    assigned = kmeans_fits(data, {i: k for i, k, _ in wanted}, features)
    return renumber(assigned.drop("fit"), ["k", spec.date], features)


def cluster_centroids(
    assignments: DataFrame, fit: Sequence[str], features: Sequence[str] = ("x", "y")
) -> DataFrame:
    """Per fit and cluster: ``size, center_x, center_y`` and the fit's ``cost``
    (sum of squared distances of all its points to their own centre)."""
    x, y = features
    centres = assignments.groupBy(*fit, "cluster").agg(
        F.count(F.lit(1)).cast("long").alias("size"),
        F.avg(x).alias("center_x"),
        F.avg(y).alias("center_y"),
    )
    sq = (F.col(x) - F.col("center_x")) ** 2 + (F.col(y) - F.col("center_y")) ** 2
    cost = (
        assignments.join(F.broadcast(centres), [*fit, "cluster"])
        .groupBy(*fit)
        .agg(F.sum(sq).alias("cost"))
    )
    return centres.join(cost, list(fit))


def cluster_composition(assignments: DataFrame, fit: Sequence[str], by: str = "continent") -> DataFrame:
    """Per fit, cluster and ``by`` value: ``members``, ``cluster_size``, ``share``."""
    counts = assignments.groupBy(*fit, "cluster", by).agg(F.count(F.lit(1)).cast("long").alias("members"))
    size = F.sum("members").over(Window.partitionBy(*fit, "cluster")).cast("long")
    return counts.withColumn("cluster_size", size).withColumn(
        "share", F.col("members") / F.col("cluster_size")
    )
