"""Projection, filtering and filling of a keyed panel."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelscope.spec import LABEL_FILLS, PANEL, PanelSpec


def double_columns(df: DataFrame) -> list[str]:
    """Names of the double columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]


def date_range(
    df: DataFrame, start: dt.date | str, end: dt.date | str, spec: PanelSpec = PANEL
) -> DataFrame:
    """Keeps rows whose date lies in ``[start, end]``, both ends included."""
    lo = F.lit(start).cast("date")
    hi = F.lit(end).cast("date")
    return df.where(F.col(spec.date).between(lo, hi))


def is_reported(c: Column | str) -> Column:
    """True when a measure is a real report: not null, not NaN and not 0.

    Zero stands for "not reported" in this panel; negative values (upstream
    corrections) are reports.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col) & (col != 0)


def reported(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keeps rows where every listed measure is reported (non-zero)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & is_reported(c)
    return df.where(cond)


def exclude_entities(df: DataFrame, names: Iterable[str], spec: PanelSpec = PANEL) -> DataFrame:
    """Removes the rows of the named entities (exact names)."""
    return df.where(~F.col(spec.entity).isin(list(names)))


def fill_labels(df: DataFrame, mapping: Mapping[str, str] = LABEL_FILLS) -> DataFrame:
    """Fills null labels per column, e.g. roll-ups' continent with 'OWID'."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(mapping[c])).alias(c) if c in mapping else F.col(c)
            for c in df.columns
        ]
    )


def fill_measures(df: DataFrame, value: float = 0.0) -> DataFrame:
    """Replaces null and NaN with ``value`` in every double column."""
    doubles = set(double_columns(df))
    return df.select(
        *[
            F.when(F.col(c).isNull() | F.isnan(c), F.lit(value)).otherwise(F.col(c)).alias(c)
            if c in doubles
            else F.col(c)
            for c in df.columns
        ]
    )


def per_capita(
    df: DataFrame, numerator: str, denominator: str, name: str
) -> DataFrame:
    """Drops rows with a zero denominator and adds ``numerator / denominator``."""
    return df.where(F.col(denominator) != 0).withColumn(
        name, F.try_divide(F.col(numerator), F.col(denominator))
    )


def snapshot(df: DataFrame, at: str = "last", spec: PanelSpec = PANEL) -> DataFrame:
    """Rows of the first date, the last date, or both (``at`` = 'first',
    'last' or 'both'); the end dates enter as scalar subqueries."""
    first = df.agg(F.min(spec.date)).scalar()
    last = df.agg(F.max(spec.date)).scalar()
    d = F.col(spec.date)
    cond = {"first": d == first, "last": d == last, "both": (d == first) | (d == last)}[at]
    return df.where(cond)


def preview(df: DataFrame, cols: Iterable[str], n: int = 5, order_by: Iterable[str] = ()) -> DataFrame:
    """A bounded set of rows for display: optional order, then ``limit``."""
    order_by = list(order_by)
    out = df.orderBy(*order_by) if order_by else df
    return out.select(*cols).limit(n)
