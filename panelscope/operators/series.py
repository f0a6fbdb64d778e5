"""Report dates, coverage counts and per-entity series of a sparse measure.

Zero means "not reported", so a sparse weekly measure is reported where it
is non-zero; negative values are reports.  Every count here is one grouped
aggregate with map-side partial aggregation, so a roll-up entity holding a
large share of the rows adds no skew to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscope.operators.cleaning import is_reported
from panelscope.spec import PANEL, ROLLUP_CONTINENT, PanelSpec


def report_dates(df: DataFrame, metric: str, spec: PanelSpec = PANEL) -> DataFrame:
    """Dates on which any row reports ``metric``, with the reporting row count."""
    return (
        df.where(is_reported(metric))
        .groupBy(spec.date)
        .agg(F.count(F.lit(1)).cast("long").alias("reporting"))
    )


def report_counts(df: DataFrame, metric: str, by: str | None = None, spec: PanelSpec = PANEL) -> DataFrame:
    """Per ``by`` (default: entity): reporting rows and all rows."""
    by = by or spec.entity
    return df.groupBy(by).agg(
        F.count_if(is_reported(metric)).cast("long").alias("reports"),
        F.count(F.lit(1)).cast("long").alias("days"),
    )


def series_index(df: DataFrame, metric: str, spec: PanelSpec = PANEL) -> DataFrame:
    """Numbers each entity's reports 1, 2, ... in date order.

    The window is partitioned by entity, so series are numbered in parallel.
    """
    w = Window.partitionBy(spec.entity).orderBy(spec.date)
    return (
        df.where(is_reported(metric))
        .select(spec.entity, spec.date, metric)
        .withColumn("report_index", F.row_number().over(w))
        .select(spec.entity, spec.date, "report_index", metric)
    )


def complete_reporters(df: DataFrame, metric: str, spec: PanelSpec = PANEL) -> DataFrame:
    """Entities that report ``metric`` on every report date.

    Report dates are taken over all rows of ``df``.  An entity is complete
    when the number of distinct report dates it reports on equals the number
    of report dates (relational division by counting).  Output:
    ``entity, group, reports`` with the entity's group from
    :func:`entity_groups`; empty when there are no report dates.
    """
    reports = df.where(is_reported(metric)).select(spec.entity, spec.date)
    n_dates = reports.agg(F.count_distinct(spec.date)).scalar()
    per_entity = reports.groupBy(spec.entity).agg(F.count_distinct(spec.date).alias("reports"))
    complete = per_entity.where(F.col("reports") == n_dates)
    return complete.join(entity_groups(df, spec), spec.entity).select(
        spec.entity, spec.group, F.col("reports").cast("long").alias("reports")
    )


def entity_series(
    df: DataFrame, members: DataFrame, metric: str, spec: PanelSpec = PANEL
) -> DataFrame:
    """``entity, series``: each member's reported values as an array in date order.

    Members report on every report date, so the arrays of all members are
    aligned position by position.  The array length is the number of report
    dates, bounded by the panel's day span.
    """
    rows = df.where(is_reported(metric)).join(members.select(spec.entity), spec.entity, "left_semi")
    return rows.groupBy(spec.entity).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(spec.date).alias("d"), F.col(metric).alias("v")))),
            lambda s: s["v"],
        ).alias("series")
    )


def align_series(df: DataFrame, metric: str, entities: Sequence[str], spec: PanelSpec = PANEL) -> DataFrame:
    """One row per date, one column per listed entity (a wide pivot).

    Pivot values are passed explicitly, so Spark runs no discovery job; the
    list should stay small, since every entity becomes a column.
    """
    return (
        df.where(F.col(spec.entity).isin(list(entities)))
        .groupBy(spec.date)
        .pivot(spec.entity, list(entities))
        .agg(F.first(metric))
    )


def entity_groups(df: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """One group label per entity: its real group where any row has one.

    Rows whose group label was missing carry the roll-up fill value; a
    location with such rows still belongs to the group its other rows name, the
    first in code point order if they name several.
    Entities with only filled labels keep the roll-up value.
    """
    real = F.when(F.col(spec.group) != ROLLUP_CONTINENT, F.col(spec.group))
    return df.groupBy(spec.entity).agg(
        F.coalesce(F.min(real), F.lit(ROLLUP_CONTINENT)).alias(spec.group)
    )
