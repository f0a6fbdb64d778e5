"""Map-ready frames and scatter frames, written one folder per date."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from panelscope.operators.cleaning import is_reported
from panelscope.operators.geo import (
    boundary_dimension as _boundary_dimension,
    code_coverage,
    reported_frames,
    two_slope_intensity,
    valued_shapes,
)
from panelscope.plans.base import CLEAN_PANEL_CTE, clean_base
from panelscope.plans.clusters import burden_points, development_points
from panelscope.sources.sinks import job_output, publish_partitioned
from panelscope.sources.tables import read_boundaries
from panelscope.spec import CONTINENTS, STUDY_END, STUDY_START, WORLD_CASES_CENTER

WINDOW_DAYS = (STUDY_END - STUDY_START).days + 1


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, D, DT = T.StringType(), T.DoubleType(), T.DateType()

WORLD_FRAME_SCHEMA = _schema(
    ("date", DT), ("iso_code", S), ("location", S), ("geometry", S),
    ("total_cases", D), ("lo", D), ("hi", D), ("intensity", D),
)
EXCESS_FRAME_SCHEMA = _schema(
    ("date", DT), ("iso_code", S), ("location", S), ("geometry", S),
    ("excess_mortality", D), ("lo", D), ("hi", D), ("intensity", D),
)
REPRODUCTION_FRAME_SCHEMA = _schema(
    ("date", DT), ("continent", S), ("iso_code", S), ("location", S), ("geometry", S),
    ("reproduction_rate", D), ("lo", D), ("hi", D), ("intensity", D),
)
SCATTER_SCHEMA = _schema(("date", DT), ("location", S), ("continent", S), ("x", D), ("y", D))


def _write_frames(spark: SparkSession, job: str, data_dir: str, df: DataFrame, schema: T.StructType, dealt: bool = False) -> DataFrame:
    path = job_output(spark, job, data_dir)
    return publish_partitioned(df.select(*schema.fieldNames()), path, dealt=dealt)


def boundary_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map dimension: shapes renamed to iso_code and location, no Antarctica."""
    return _boundary_dimension(read_boundaries(spark, data_dir))


BOUNDARY_DIMENSION_SQL = """
SELECT adm0_a3 AS iso_code, admin AS location, geometry FROM boundaries WHERE admin <> 'Antarctica'"""


def boundary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes in the clean panel without a shape, and shapes matching no panel code."""
    return code_coverage(clean_base(spark, data_dir), boundary_dimension(spark, data_dir))


BOUNDARY_COVERAGE_SQL = f"""WITH {CLEAN_PANEL_CTE},
p AS (SELECT DISTINCT iso_code FROM clean),
b AS (SELECT DISTINCT adm0_a3 AS iso_code FROM boundaries WHERE admin <> 'Antarctica')
SELECT iso_code, 'panel_only' AS side FROM p WHERE iso_code NOT IN (SELECT iso_code FROM b)
UNION ALL
SELECT iso_code, 'boundary_only' FROM b WHERE iso_code NOT IN (SELECT iso_code FROM p)"""


def world_case_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shape on every panel date with its total cases (null if none),
    the date's extent and a two-slope intensity; written by date."""
    # Read twice (its dates, then its values); cached only until written.
    clean = clean_base(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    # The clean panel's dates lie inside the study window, so this list has
    # at most WINDOW_DAYS entries.
    dates = [r["date"] for r in clean.select("date").distinct().collect()]
    if len(dates) > WINDOW_DAYS:
        raise ValueError("more panel dates than days in the study window")
    values = clean.select("date", "iso_code", "total_cases")
    frames = valued_shapes(boundary_dimension(spark, data_dir), sorted(dates), values, "total_cases")
    out = frames.select(
        "date", "iso_code", "location", "geometry", "total_cases", "lo", "hi",
        two_slope_intensity("total_cases", WORLD_CASES_CENTER).alias("intensity"),
    )
    written = _write_frames(spark, "world_case_frames", data_dir, out, WORLD_FRAME_SCHEMA, dealt=True)
    clean.unpersist()
    return written


WORLD_CASE_FRAMES_SQL = f"""WITH {CLEAN_PANEL_CTE},
shapes AS ({BOUNDARY_DIMENSION_SQL}),
grid AS (SELECT d.date, s.* FROM (SELECT DISTINCT date FROM clean) d, shapes s),
f AS (SELECT g.date, g.iso_code, g.location, g.geometry, c.total_cases FROM grid g
      LEFT JOIN clean c ON c.date = g.date AND c.iso_code = g.iso_code),
e AS (SELECT date, min(total_cases) AS lo, max(total_cases) AS hi FROM f GROUP BY date)
SELECT f.*, e.lo, e.hi,
  CASE WHEN total_cases IS NULL THEN NULL
       WHEN total_cases <= {WORLD_CASES_CENTER} THEN CASE WHEN {WORLD_CASES_CENTER} - lo = 0 THEN 0.0 ELSE 0.5 * (total_cases - lo) / ({WORLD_CASES_CENTER} - lo) END
       ELSE CASE WHEN hi - {WORLD_CASES_CENTER} = 0 THEN 0.0 ELSE 0.5 + 0.5 * (total_cases - {WORLD_CASES_CENTER}) / (hi - {WORLD_CASES_CENTER}) END
  END AS intensity
FROM f JOIN e USING (date)"""


def regional_excess_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """European excess-mortality reports joined to shapes, scaled per report day."""
    clean = clean_base(spark, data_dir)
    rows = clean.where((F.col("continent") == "Europe") & is_reported("excess_mortality"))
    out = reported_frames(rows, boundary_dimension(spark, data_dir), "excess_mortality")
    return _write_frames(spark, "regional_excess_frames", data_dir, out, EXCESS_FRAME_SCHEMA, dealt=True)


def _linear_frames_sql(value: str, where: str, extra: str = "") -> str:
    return f"""WITH {CLEAN_PANEL_CTE},
shapes AS ({BOUNDARY_DIMENSION_SQL}),
j AS (SELECT c.date, {extra} s.iso_code, s.location, s.geometry, c.{value} FROM clean c
      JOIN shapes s ON s.iso_code = c.iso_code WHERE {where}),
e AS (SELECT date, min({value}) AS lo, max({value}) AS hi FROM j GROUP BY date)
SELECT j.*, lo, hi, CASE WHEN hi = lo THEN 0.0 ELSE ({value} - lo) / (hi - lo) END AS intensity
FROM j JOIN e USING (date)"""


REGIONAL_EXCESS_FRAMES_SQL = _linear_frames_sql(
    "excess_mortality", "c.continent = 'Europe' AND c.excess_mortality <> 0"
)


def continent_reproduction_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported R of the six continents joined to shapes, one shared daily scale."""
    clean = clean_base(spark, data_dir)
    rows = clean.where(F.col("continent").isin(CONTINENTS) & is_reported("reproduction_rate"))
    out = reported_frames(rows, boundary_dimension(spark, data_dir), "reproduction_rate", keep=["continent"])
    return _write_frames(spark, "continent_reproduction_frames", data_dir, out, REPRODUCTION_FRAME_SCHEMA, dealt=True)


_CONTINENT_LIST = ", ".join(f"'{c}'" for c in CONTINENTS)
CONTINENT_REPRODUCTION_FRAMES_SQL = _linear_frames_sql(
    "reproduction_rate",
    f"c.continent IN ({_CONTINENT_LIST}) AND c.reproduction_rate <> 0",
    "c.continent,",
)


def burden_scatter_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: cumulative cases per million against cumulative excess deaths
    per million for locations reporting the latter; written by date."""
    out = burden_points(clean_base(spark, data_dir))
    return _write_frames(spark, "burden_scatter_frames", data_dir, out, SCATTER_SCHEMA)


BURDEN_SCATTER_FRAMES_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT date, location, continent, total_cases_per_million AS x, excess_mortality_cumulative_per_million AS y
FROM clean WHERE excess_mortality_cumulative_per_million <> 0"""


def development_scatter_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: human development index against reproduction rate where both
    are reported; written by date."""
    out = development_points(clean_base(spark, data_dir))
    return _write_frames(spark, "development_scatter_frames", data_dir, out, SCATTER_SCHEMA)


DEVELOPMENT_SCATTER_FRAMES_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT date, location, continent, human_development_index AS x, reproduction_rate AS y
FROM clean WHERE human_development_index <> 0 AND reproduction_rate <> 0"""

