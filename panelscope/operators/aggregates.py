"""Grouped daily totals and means, and period changes of a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscope.functions.stats import safe_pct_change
from panelscope.operators.cleaning import is_reported
from panelscope.spec import PANEL, PanelSpec


def daily_totals(df: DataFrame, metrics: Sequence[str], by: Sequence[str] = (), spec: PanelSpec = PANEL) -> DataFrame:
    """Sums each metric per date (and optional groups), one aggregate pass."""
    return df.groupBy(spec.date, *by).agg(*[F.sum(m).alias(m) for m in metrics])


def group_grid(df: DataFrame, groups: Sequence[str], spec: PanelSpec = PANEL) -> DataFrame:
    """Every date of ``df`` times every listed group value.

    The group list is a literal array (its length is the caller's list), so
    the grid is an ``explode`` over the distinct dates and no join is needed.
    """
    return df.select(spec.date).distinct().select(
        spec.date, F.explode(F.array(*[F.lit(g) for g in groups])).alias(spec.group)
    )


def group_daily_mean(
    df: DataFrame, metric: str, groups: Sequence[str], spec: PanelSpec = PANEL
) -> DataFrame:
    """Unweighted mean of reported (non-zero) values per date and group.

    Every date times every listed group gets a row; the mean is null and
    ``reporting`` 0 where no row reports.
    """
    means = (
        df.where(F.col(spec.group).isin(list(groups)))
        .groupBy(spec.date, spec.group)
        .agg(
            F.avg(F.when(is_reported(metric), F.col(metric))).alias(f"mean_{metric}"),
            F.count_if(is_reported(metric)).cast("long").alias("reporting"),
        )
    )
    return group_grid(df, groups, spec).join(means, [spec.date, spec.group], "left").select(
        spec.date, spec.group, f"mean_{metric}",
        F.coalesce("reporting", F.lit(0)).cast("long").alias("reporting"),
    )


def group_daily_weighted_mean(
    df: DataFrame, metric: str, weight: str, groups: Sequence[str], spec: PanelSpec = PANEL
) -> DataFrame:
    """``sum(metric * weight) / sum(weight)`` per date and group over rows
    where both are reported; null where none are, every date x group."""
    ok = is_reported(metric) & is_reported(weight)
    sums = (
        df.where(F.col(spec.group).isin(list(groups)))
        .groupBy(spec.date, spec.group)
        .agg(
            F.sum(F.when(ok, F.col(metric) * F.col(weight))).alias("_num"),
            F.sum(F.when(ok, F.col(weight))).alias("_den"),
        )
    )
    return group_grid(df, groups, spec).join(sums, [spec.date, spec.group], "left").select(
        spec.date, spec.group,
        F.when(F.col("_den") != 0, F.try_divide("_num", "_den")).alias("weighted_rate"),
        F.col("_den").alias("population_covered"),
    )


def reported_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: the mean over its own reported values and how many there are."""
    agg = df.agg(
        *[F.avg(F.when(is_reported(c), F.col(c))).alias(f"_m{i}") for i, c in enumerate(cols)],
        *[F.count_if(is_reported(c)).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"_m{i}").alias("mean"),
                F.col(f"_n{i}").cast("long").alias("reporting"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return agg.select(F.inline(entries))


def period_change(
    series: DataFrame, value: str, by: Sequence[str] = (), spec: PanelSpec = PANEL
) -> DataFrame:
    """First and last date and value per group and the percentage change.

    ``min_by`` / ``max_by`` pick the values at the end dates in one grouped
    aggregate, with no self-join.
    """
    return series.groupBy(*by).agg(
        F.min(spec.date).alias("first_date"),
        F.max(spec.date).alias("last_date"),
        F.min_by(value, spec.date).alias("first_value"),
        F.max_by(value, spec.date).alias("last_value"),
    ).withColumn("pct_change", safe_pct_change("first_value", "last_value"))


def divergence_from_mean(
    rows: DataFrame, means: DataFrame, cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Per row and column: ``value``, ``mean``, ``divergence`` =
    100 * (value - mean) / mean (null when the mean is 0 or null) and
    ``above_mean``.

    ``means`` has one row per column (``feature, mean``), a size set by the
    column list, so it is broadcast to the unpivoted rows.
    """
    long = rows.select(*keep, *cols).unpivot(list(keep), list(cols), "feature", "value")
    divergence = F.when(
        F.col("mean") != 0, F.try_divide((F.col("value") - F.col("mean")) * F.lit(100.0), F.col("mean"))
    )
    return (
        long.join(F.broadcast(means.select("feature", "mean")), "feature")
        .withColumn("divergence", divergence)
        .withColumn("above_mean", F.col("value") > F.col("mean"))
    )
