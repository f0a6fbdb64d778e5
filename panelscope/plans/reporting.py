"""Coverage of the sparse weekly excess-mortality measure.

Report dates are the days on which any row reports excess mortality; the
complete reporters are the locations reporting on all of them, whose series
line up date by date for the co-movement analyses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.operators.cleaning import is_reported
from panelscope.operators.series import (
    align_series,
    complete_reporters as _complete_reporters,
    report_counts,
    report_dates,
    series_index as _series_index,
)
from panelscope.plans.base import CLEAN_PANEL_CTE, LOCATION_CONTINENT_CTE, clean_base

EXCESS = "excess_mortality"
EXCESS_CUMULATIVE = "excess_mortality_cumulative_per_million"


def excess_report_dates(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Days on which any row reports excess mortality, with the row count."""
    return report_dates(clean_base(spark, data_dir, countries_only), EXCESS)


EXCESS_REPORT_DATES_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT date, count(*) AS reporting FROM clean WHERE excess_mortality <> 0 GROUP BY date"""


def location_report_counts(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Per location: days reporting excess mortality and all its days."""
    return report_counts(clean_base(spark, data_dir, countries_only), EXCESS)


LOCATION_REPORT_COUNTS_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT location, count(*) FILTER (WHERE excess_mortality <> 0) AS reports, count(*) AS days
FROM clean GROUP BY location"""


def date_report_coverage(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Per date: locations reporting cumulative excess mortality, all locations."""
    return clean_base(spark, data_dir, countries_only).groupBy("date").agg(
        F.count_if(is_reported(EXCESS_CUMULATIVE)).cast("long").alias("reporting"),
        F.count(F.lit(1)).cast("long").alias("locations"),
    )


DATE_REPORT_COVERAGE_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT date, count(*) FILTER (WHERE {EXCESS_CUMULATIVE} <> 0) AS reporting, count(*) AS locations
FROM clean GROUP BY date"""


def series_index(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Each location's excess-mortality reports numbered in date order."""
    return _series_index(clean_base(spark, data_dir, countries_only), EXCESS)


SERIES_INDEX_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT location, date, CAST(row_number() OVER (PARTITION BY location ORDER BY date) AS INTEGER) AS report_index,
       excess_mortality
FROM clean WHERE excess_mortality <> 0"""


def complete_reporters(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Locations reporting excess mortality on every report date, by continent."""
    out = _complete_reporters(clean_base(spark, data_dir, countries_only), EXCESS)
    return out.select("continent", "location", "reports")


COMPLETE_REPORTERS_CTE = f"""{CLEAN_PANEL_CTE},
reports AS (SELECT * FROM clean WHERE excess_mortality <> 0),
{LOCATION_CONTINENT_CTE},
members AS (
  SELECT lc.continent, r.location, count(DISTINCT r.date) AS reports
  FROM reports r JOIN location_continent lc USING (location) GROUP BY lc.continent, r.location
  HAVING count(DISTINCT r.date) = (SELECT count(DISTINCT date) FROM reports)
)"""

COMPLETE_REPORTERS_SQL = f"WITH {COMPLETE_REPORTERS_CTE}\nSELECT continent, location, reports FROM members"


def aligned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Europe's complete reporters side by side: a row per report date and a
    column per location, holding its excess mortality."""
    clean = clean_base(spark, data_dir)
    members = _complete_reporters(clean, EXCESS).where(F.col("continent") == "Europe")
    # The names become the result's columns.
    names = [r["location"] for r in members.select("location").orderBy("location").collect()]
    rows = clean.where(is_reported(EXCESS))
    return align_series(rows, EXCESS, names).orderBy("date")
