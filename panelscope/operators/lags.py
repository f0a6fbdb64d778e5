"""How many days one measure follows another, per entity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscope.functions.stats import pearson_r
from panelscope.spec import PANEL, PanelSpec


def daily_increase(measure: Column, spec: PanelSpec = PANEL) -> Column:
    """``measure`` less its value on the calendar day before; null if either is."""
    history = Window.partitionBy(spec.entity).orderBy(F.unix_date(spec.date))
    follows = F.date_sub(spec.date, 1) == F.lag(spec.date).over(history)
    return F.when(follows, measure - F.lag(measure).over(history))


def best_lags(
    days: DataFrame, cause: str, outcomes: Mapping[str, Column], max_lag: int, min_pairs: int, spec: PanelSpec = PANEL
) -> DataFrame:
    """The lag at which each outcome correlates best with ``cause``.

    ``days`` has one row per entity and day; null stands for no report.  Each
    day meets only the ``max_lag`` days before it, so one shuffle by entity
    serves all lags, and the pairs are summed up where they arise.  Lags with
    fewer than ``min_pairs`` pairs or an undefined correlation do not count.
    Equal correlations, to nine decimals, go to the shorter lag.
    """
    recent = Window.partitionBy(spec.entity).orderBy(F.unix_date(spec.date)).rangeBetween(-max_lag, 0)
    report = F.when(F.col(cause).isNotNull(), F.struct(F.col(spec.date).alias("day"), F.col(cause).alias("cause")))
    pairs = (
        days.select(spec.entity, spec.date, *[c.alias(name) for name, c in outcomes.items()], F.collect_list(report).over(recent).alias("causes"))
        .where(F.coalesce(*outcomes).isNotNull())
        .select(spec.entity, spec.date, *outcomes, F.inline("causes"))
        .groupBy(spec.entity, F.date_diff(spec.date, "day").alias("lag_days"))
    )

    def fit(name: str) -> Column:
        paired = F.when(F.col(name).isNotNull(), F.col("cause"))
        return F.struct(F.lit(name).alias("outcome"), F.count(name).alias("pairs"), pearson_r(paired, name).alias("r"))

    fits = pairs.agg(F.array(*[fit(name) for name in outcomes]).alias("fits")).select(spec.entity, "lag_days", F.inline("fits"))
    best = F.max_by(F.struct("lag_days", "pairs", "r"), F.struct(F.round("r", 9), -F.col("lag_days")))
    return (
        fits.where((F.col("pairs") >= min_pairs) & F.col("r").isNotNull())
        .groupBy(spec.entity, "outcome")
        .agg(best.alias("best"))
        .select(spec.entity, "outcome", "best.*")
    )
