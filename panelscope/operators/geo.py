"""Map dimension, per-date map frames and their colour intensities.

Shapes are an opaque WKT column carried through joins by code; nothing is
computed on the geometry.  The boundary table is not hinted for broadcast:
it grows with the areas and its geometry strings are large, so Spark's own
size check (and AQE's runtime statistics) decides between a broadcast and a
shuffled join.  Per-date extremes are a grouped aggregate over at most one
row per date and shape, joined back on date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscope.spec import BOUNDARY_EXCLUDED_NAMES, PANEL, PanelSpec


def boundary_dimension(
    boundaries: DataFrame, exclude: Sequence[str] = tuple(BOUNDARY_EXCLUDED_NAMES)
) -> DataFrame:
    """``iso_code, location, geometry`` from the shape export, excluded names
    dropped (exact match); repeated rows and shared codes stay."""
    return boundaries.where(~F.col("admin").isin(list(exclude))).select(
        F.col("adm0_a3").alias("iso_code"), F.col("admin").alias("location"), "geometry"
    )


def code_coverage(panel_codes: DataFrame, shape_codes: DataFrame, code: str = "iso_code") -> DataFrame:
    """Codes found on one side only: ``code, side`` ('panel_only' / 'boundary_only')."""
    p = panel_codes.select(code).distinct().withColumn("_p", F.lit(True))
    b = shape_codes.select(code).distinct().withColumn("_b", F.lit(True))
    return (
        p.join(b, code, "full_outer")
        .where(F.col("_p").isNull() | F.col("_b").isNull())
        .select(code, F.when(F.col("_p").isNull(), "boundary_only").otherwise("panel_only").alias("side"))
    )


def with_daily_extent(df: DataFrame, value: str, spec: PanelSpec = PANEL) -> DataFrame:
    """Adds ``lo`` and ``hi``: the date's minimum and maximum non-null value."""
    extent = df.groupBy(spec.date).agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
    return df.join(extent, spec.date, "left")


def linear_intensity(value: Column | str, lo: Column | str = "lo", hi: Column | str = "hi") -> Column:
    """Scales a value to [0, 1] between lo and hi; 0 when they are equal."""
    v, l, h = (F.col(c) if isinstance(c, str) else c for c in (value, lo, hi))
    return F.when(v.isNull(), F.lit(None)).when(h == l, F.lit(0.0)).otherwise((v - l) / (h - l))


def two_slope_intensity(
    value: Column | str, center: float, lo: Column | str = "lo", hi: Column | str = "hi"
) -> Column:
    """Maps lo, the centre and hi to 0, 0.5 and 1, linear in between.

    Each half is 0 when its own denominator is 0; null for a null value.
    """
    v, l, h = (F.col(c) if isinstance(c, str) else c for c in (value, lo, hi))
    c = F.lit(center)
    below = F.when(c - l == 0, F.lit(0.0)).otherwise(F.lit(0.5) * (v - l) / (c - l))
    above = F.when(h - c == 0, F.lit(0.0)).otherwise(F.lit(0.5) + F.lit(0.5) * (v - c) / (h - c))
    return F.when(v.isNull(), F.lit(None)).when(v <= c, below).otherwise(above)


def shapes_on_dates(shapes: DataFrame, dates: Sequence[object], spec: PanelSpec = PANEL) -> DataFrame:
    """Every shape on every listed date.

    ``dates`` is a short list (one entry per day of a bounded window), so the
    grid is an ``explode`` of a literal array on each shape row: no join.
    """
    arr = F.array(*[F.lit(d).cast("date") for d in dates]) if dates else F.array().cast("array<date>")
    return shapes.select(F.explode(arr).alias(spec.date), *shapes.columns)


# Characters of geometry that a task keeps in memory while it writes them for every date.
SHAPES_PER_TASK = 8_000_000


def shapes_by_date(shapes: DataFrame, found: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """The columns of both for every row of ``found`` and every shape with its code (null equals null).

    Each shape is dealt out once, not once a date.  The rows of a task come in order of
    date, so that a writer partitioned by date neither deals nor sorts them again.
    """
    size = shapes.agg(F.sum(F.length("geometry"))).first()[0] or 0
    tasks = size // SHAPES_PER_TASK + 1
    key = F.coalesce(F.concat(F.lit("="), spec.code), F.lit("")).alias("_key")
    shapes = shapes.select("*", key).repartition(tasks, "_key")
    found = found.select("*", key).drop(spec.code).repartition(tasks, "_key").sortWithinPartitions(spec.date)
    # Always true.  Without it, Spark takes the order below a join for useless and drops it.
    found = found.where(F.spark_partition_id() >= 0)
    return shapes.hint("shuffle_hash").join(found, "_key").drop("_key")


def valued_shapes(
    shapes: DataFrame, dates: Sequence[object], values: DataFrame, value: str, spec: PanelSpec = PANEL
) -> DataFrame:
    """Every shape on every listed date with its code's ``value`` and the daily extent.

    Values and extents are found by code, and the shapes join last.
    """
    codes = shapes_on_dates(shapes.select(F.col(spec.code)).distinct(), dates, spec)
    found = with_daily_extent(codes.join(values, [spec.date, spec.code], "left"), value, spec)
    return shapes_by_date(shapes, found, spec)


def reported_frames(
    rows: DataFrame, shapes: DataFrame, value: str, keep: Sequence[str] = (), spec: PanelSpec = PANEL
) -> DataFrame:
    """Inner join of reported rows to shapes on code, with the daily extent
    and a linear intensity; location and geometry come from the shape.

    The shapes join last, so that no other join carries them.
    """
    shaped = rows.select(spec.date, spec.code, *keep, value).join(shapes.select(spec.code), spec.code, "left_semi")
    framed = with_daily_extent(shaped, value, spec)
    return shapes_by_date(shapes, framed, spec).select(
        spec.date, *keep, spec.code, "location", "geometry", value, "lo", "hi",
        linear_intensity(value).alias("intensity"),
    )
