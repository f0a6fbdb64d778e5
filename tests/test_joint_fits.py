"""K-means fits that advance together.  The points are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from panelscope.operators.clustering import cluster_snapshots

POINTS = "date date, location string, x double, y double"
DAY1, DAY2, DAY3 = (dt.date(2021, 1, d) for d in (1, 2, 3))


def made_up_points():
    rng = np.random.default_rng(8)
    xy = rng.normal(size=(300, 2)) + rng.integers(0, 4, (300, 1)) * 6
    rows = [(DAY1 if i < 200 else DAY2, f"place {i}", float(x), float(y)) for i, (x, y) in enumerate(xy)]
    # A day with fewer different points than clusters.
    return rows + [(DAY3, f"place {i}", float(i % 2), 0.0) for i in range(9)]


def test_every_fit_is_stable(spark):
    points = spark.createDataFrame(made_up_points(), POINTS).repartition(4)
    fits = [(2, DAY1), (4, DAY1), (7, DAY1), (3, DAY2), (5, DAY3), (2, DAY1)]
    rows = cluster_snapshots(points, fits).toPandas()
    assert len(rows) == 3 * 200 + 100 + 9
    found = {}
    for (k, date), fit in rows.groupby(["k", "date"]):
        xy, own = fit[["x", "y"]].to_numpy(), fit["cluster"].to_numpy()
        centres = np.stack([xy[own == c].mean(axis=0) for c in range(own.max() + 1)])
        away = ((xy[:, None] - centres) ** 2).sum(axis=2)
        assert (away[np.arange(len(xy)), own] <= away.min(axis=1) + 1e-9).all()
        assert centres.tolist() == sorted(centres.tolist())
        found[k, date] = len(centres), away.min(axis=1).sum()
    assert {fit: n for fit, (n, _) in found.items()} == {(2, DAY1): 2, (4, DAY1): 4, (7, DAY1): 7, (3, DAY2): 3, (5, DAY3): 2}
    assert found[7, DAY1][1] < found[4, DAY1][1] < found[2, DAY1][1] and found[5, DAY3][1] == 0


def test_jobs_hardly_grow_with_the_number_of_fits(spark):
    points = spark.createDataFrame(made_up_points(), POINTS).withColumn("date", F.lit(DAY1)).cache()
    context = spark.sparkContext

    def jobs(name, fits):
        context.setJobGroup(name, name)
        cluster_snapshots(points, fits).count()
        return len(context.statusTracker().getJobIdsForGroup(name))

    assert jobs("eight fits", [(k, DAY1) for k in range(1, 9)]) < 3 * jobs("one fit", [(8, DAY1)])


def test_no_points(spark):
    assert cluster_snapshots(spark.createDataFrame([], POINTS), [(2, DAY1)]).count() == 0
