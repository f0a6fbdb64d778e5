"""Profiles of a table: shape, schema, null counts, labels and duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscope.spec import PANEL, PanelSpec


def schema_report(df: DataFrame) -> list[tuple[int, str, str]]:
    """``(position, name, type)`` per column, 1-based; read from the schema only."""
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``position, column_name, data_type, null_count, row_count``.

    A single aggregate counts the rows and each column's nulls (NaN is a value,
    not a null); the one result row is then exploded per column.
    """
    cols = schema_report(df)
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(name).isNull()).alias(f"_n{pos}") for pos, name, _ in cols],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(pos).cast("int").alias("position"),
                F.lit(name).alias("column_name"),
                F.lit(dtype).alias("data_type"),
                F.col(f"_n{pos}").cast("long").alias("null_count"),
            )
            for pos, name, dtype in cols
        ]
    )
    return counts.select(F.inline(entries), F.col("_rows").cast("long").alias("row_count"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per label column and distinct value (null included), the row count."""
    return (
        df.select(*[F.col(c).cast("string") for c in cols])
        .unpivot([], list(cols), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str] | None = None, spec: PanelSpec = PANEL) -> DataFrame:
    """Keys delivered more than once: ``keys..., copies, versions``.

    ``copies`` counts the key's rows and ``versions`` its distinct rows (all
    columns compared, null = null, NaN = NaN).  Both steps are aggregates
    with map-side combining, so a heavily repeated row or key is merged
    before each shuffle.
    """
    keys = list(keys or spec.key)
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy(*keys)
        .agg(
            F.sum("_copies").cast("long").alias("copies"),
            F.count(F.lit(1)).cast("long").alias("versions"),
        )
        .where(F.col("copies") > 1)
    )


def sorted_head(
    df: DataFrame, by: str, n: int = 5, tiebreak: Sequence[str] = (), cols: Sequence[str] | None = None
) -> DataFrame:
    """First ``n`` rows by ``by`` ascending with nulls first, then the tiebreak."""
    order = [F.col(by).asc_nulls_first()] + [F.col(c).asc() for c in tiebreak]
    out = df.orderBy(*order).limit(n)
    return out.select(*cols) if cols else out
