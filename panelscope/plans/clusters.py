"""Snapshot clustering of locations.

Burden: cumulative cases per million against cumulative excess deaths per
million, on the first (k = 2) and last (k = 3) report day of the latter.
Development: human development index against reproduction rate, k = 3 on
the first and last day of the window.  Features are unscaled, as in the
analysis, so the wider feature dominates the distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.operators.cleaning import is_reported, reported
from panelscope.operators.clustering import (
    cluster_centroids,
    cluster_composition,
    cluster_snapshots,
)
from panelscope.operators.density import grid_density_clusters
from panelscope.plans.base import clean_base

FIT = ["k", "date"]
BURDEN_X = "total_cases_per_million"
BURDEN_Y = "excess_mortality_cumulative_per_million"
DEVELOPMENT_X = "human_development_index"
DEVELOPMENT_Y = "reproduction_rate"
ELBOW_KS = range(2, 9)


def _points(clean: DataFrame, x: str, y: str, require: list[str]) -> DataFrame:
    return reported(clean, require).select(
        "date", "location", "continent", F.col(x).alias("x"), F.col(y).alias("y")
    )


def burden_points(clean: DataFrame) -> DataFrame:
    return _points(clean, BURDEN_X, BURDEN_Y, [BURDEN_Y])


def development_points(clean: DataFrame) -> DataFrame:
    return _points(clean, DEVELOPMENT_X, DEVELOPMENT_Y, [DEVELOPMENT_X, DEVELOPMENT_Y])


def _burden_assignments(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    clean = clean_base(spark, data_dir, countries_only)
    ends = clean.where(is_reported(BURDEN_Y)).agg(F.min("date"), F.max("date")).first()
    if ends[0] is None:
        return burden_points(clean).limit(0).withColumn("k", F.lit(0)).withColumn("cluster", F.lit(0))
    return cluster_snapshots(burden_points(clean), [(2, ends[0]), (3, ends[1])])


def _development_assignments(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    clean = clean_base(spark, data_dir, countries_only)
    ends = clean.agg(F.min("date"), F.max("date")).first()
    if ends[0] is None:
        return development_points(clean).limit(0).withColumn("k", F.lit(0)).withColumn("cluster", F.lit(0))
    return cluster_snapshots(development_points(clean), [(3, ends[0]), (3, ends[1])])


def _assignment_rows(a: DataFrame) -> DataFrame:
    return a.select(F.col("k").cast("int"), "date", "location", "x", "y", F.col("cluster").cast("int"))


def _centroid_rows(a: DataFrame) -> DataFrame:
    return cluster_centroids(a, FIT).select(
        F.col("k").cast("int"), "date", F.col("cluster").cast("int"), "size", "center_x", "center_y", "cost"
    )


def _composition_rows(a: DataFrame) -> DataFrame:
    return cluster_composition(a, FIT).select(
        F.col("k").cast("int"), "date", F.col("cluster").cast("int"), "continent",
        "members", "cluster_size", "share",
    )


def burden_clusters(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Burden cluster of every point on the first and last report day."""
    return _assignment_rows(_burden_assignments(spark, data_dir, countries_only))


def burden_cluster_centroids(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Size, centre and fit cost of each burden cluster."""
    return _centroid_rows(_burden_assignments(spark, data_dir, countries_only))


def burden_cluster_composition(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Continents of each burden cluster, as counts and shares."""
    return _composition_rows(_burden_assignments(spark, data_dir, countries_only))


def development_clusters(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Development cluster of every point on the first and last day."""
    return _assignment_rows(_development_assignments(spark, data_dir, countries_only))


def development_cluster_centroids(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Size, centre and fit cost of each development cluster."""
    return _centroid_rows(_development_assignments(spark, data_dir, countries_only))


def development_cluster_composition(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Continents of each development cluster, as counts and shares."""
    return _composition_rows(_development_assignments(spark, data_dir, countries_only))


def kmeans_cost_by_k(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Cost of the last-report-day burden fit for k = 2..8, for the elbow.

    Output: ``k, date, points, clusters, cost`` where ``clusters`` counts the
    non-empty clusters and ``cost`` is the sum of squared distances of the
    points to their own centre.
    """
    clean = clean_base(spark, data_dir, countries_only)
    last = clean.where(is_reported(BURDEN_Y)).agg(F.max("date")).first()[0]
    if last is None:
        return spark.createDataFrame([], "k int, date date, points long, clusters int, cost double")
    fits = cluster_snapshots(burden_points(clean), [(k, last) for k in ELBOW_KS])
    return cluster_centroids(fits, FIT).groupBy(*FIT).agg(
        F.sum("size").cast("long").alias("points"),
        F.count(F.lit(1)).cast("int").alias("clusters"),
        F.first("cost").alias("cost"),
    )


def density_clusters(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Burden points of the first and last report day clustered by density.

    Unlike k-means, density clustering leaves outlying locations as noise
    (cluster -1) instead of forcing them into a cluster.  Output:
    ``date, location, continent, x, y, cluster, core``.
    """
    clean = clean_base(spark, data_dir, countries_only)
    ends = clean.where(is_reported(BURDEN_Y)).agg(F.min("date"), F.max("date")).first()
    pts = burden_points(clean)
    if ends[0] is not None:
        pts = pts.where(F.col("date").isin(ends[0], ends[1]))
    else:
        pts = pts.limit(0)
    return grid_density_clusters(pts, ["date"]).select(
        "date", "location", "continent", "x", "y", "cluster", "core"
    )
