"""Daily totals and means per continent, and changes over the window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.functions.dates import date_label
from panelscope.operators.aggregates import (
    daily_totals,
    group_daily_mean,
    group_daily_weighted_mean,
    period_change,
)
from panelscope.plans.base import CLEAN_PANEL_CTE, clean_base, countries
from panelscope.spec import CONTINENTS

HOSPITAL_MEASURES = ["hosp_patients", "icu_patients"]


def hospital_load(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Patients in hospital and in intensive care summed over all rows per day."""
    totals = daily_totals(clean_base(spark, data_dir, countries_only), HOSPITAL_MEASURES)
    return totals.select("date", date_label("date").alias("date_label"), *HOSPITAL_MEASURES)


HOSPITAL_LOAD_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT date, strftime(date, '%m-%d') AS date_label, sum(hosp_patients) AS hosp_patients,
       sum(icu_patients) AS icu_patients
FROM clean GROUP BY date"""


def hospital_load_change(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Percentage change of the daily hospital and ICU totals over the window."""
    totals = daily_totals(clean_base(spark, data_dir, countries_only), HOSPITAL_MEASURES)
    long = totals.unpivot(["date"], HOSPITAL_MEASURES, "measure", "value")
    return period_change(long, "value", by=["measure"]).select(
        "measure", "first_date", "last_date", "first_value", "last_value", "pct_change"
    )


HOSPITAL_LOAD_CHANGE_SQL = f"""WITH {CLEAN_PANEL_CTE},
totals AS (SELECT date, sum(hosp_patients) AS hosp_patients, sum(icu_patients) AS icu_patients FROM clean GROUP BY date),
long AS (UNPIVOT totals ON hosp_patients, icu_patients INTO NAME measure VALUE value),
ends AS (SELECT measure, min(date) AS first_date, max(date) AS last_date,
                arg_min(value, date) AS first_value, arg_max(value, date) AS last_value
         FROM long GROUP BY measure)
SELECT *, CASE WHEN first_value <> 0 THEN 100.0 * (last_value - first_value) / first_value END AS pct_change FROM ends"""


def continent_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cases, tests and vaccinations per continent, roll-ups excluded."""
    return countries(clean_base(spark, data_dir)).groupBy("date", "continent").agg(
        F.count(F.lit(1)).cast("long").alias("locations"),
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_tests").alias("new_tests"),
        F.sum("new_vaccinations").alias("new_vaccinations"),
    )


CONTINENT_DAILY_TOTALS_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT date, continent, count(*) AS locations, sum(new_cases) AS new_cases, sum(new_tests) AS new_tests,
       sum(new_vaccinations) AS new_vaccinations
FROM clean WHERE continent <> 'OWID' GROUP BY date, continent"""


def continent_reproduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean reported R per continent and day, every day x continent."""
    return group_daily_mean(clean_base(spark, data_dir), "reproduction_rate", CONTINENTS)


_CONTINENT_VALUES = ", ".join(f"('{c}')" for c in CONTINENTS)

CONTINENT_REPRODUCTION_CTE = f"""{CLEAN_PANEL_CTE},
grid AS (SELECT d.date, c.continent FROM (SELECT DISTINCT date FROM clean) d,
         (VALUES {_CONTINENT_VALUES}) c(continent)),
means AS (SELECT date, continent, avg(reproduction_rate) FILTER (WHERE reproduction_rate <> 0) AS m,
                 count(*) FILTER (WHERE reproduction_rate <> 0) AS n
          FROM clean GROUP BY date, continent),
reproduction AS (SELECT g.date, g.continent, means.m AS mean_reproduction_rate, coalesce(means.n, 0) AS reporting
                 FROM grid g LEFT JOIN means USING (date, continent))"""

CONTINENT_REPRODUCTION_SQL = f"WITH {CONTINENT_REPRODUCTION_CTE}\nSELECT * FROM reproduction"


def continent_reproduction_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each continent's change in mean R between the first and last day."""
    means = continent_reproduction(spark, data_dir)
    return period_change(means, "mean_reproduction_rate", by=["continent"]).select(
        "continent", "first_value", "last_value", "pct_change"
    )


CONTINENT_REPRODUCTION_CHANGE_SQL = f"""WITH {CONTINENT_REPRODUCTION_CTE},
ends AS (SELECT continent,
  (SELECT mean_reproduction_rate FROM reproduction r2 WHERE r2.continent = r.continent AND r2.date = (SELECT min(date) FROM clean)) AS first_value,
  (SELECT mean_reproduction_rate FROM reproduction r2 WHERE r2.continent = r.continent AND r2.date = (SELECT max(date) FROM clean)) AS last_value
  FROM (SELECT DISTINCT continent FROM reproduction) r)
SELECT continent, first_value, last_value,
       CASE WHEN first_value <> 0 THEN 100.0 * (last_value - first_value) / first_value END AS pct_change FROM ends"""


def weighted_continent_reproduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population-weighted mean R per continent and day, every day x continent."""
    return group_daily_weighted_mean(
        clean_base(spark, data_dir), "reproduction_rate", "population", CONTINENTS
    )


WEIGHTED_CONTINENT_REPRODUCTION_SQL = f"""WITH {CLEAN_PANEL_CTE},
grid AS (SELECT d.date, c.continent FROM (SELECT DISTINCT date FROM clean) d,
         (VALUES {_CONTINENT_VALUES}) c(continent)),
sums AS (SELECT date, continent,
                sum(reproduction_rate * population) FILTER (WHERE reproduction_rate <> 0 AND population <> 0) AS num,
                sum(population) FILTER (WHERE reproduction_rate <> 0 AND population <> 0) AS den
         FROM clean GROUP BY date, continent)
SELECT g.date, g.continent, CASE WHEN den <> 0 THEN num / den END AS weighted_rate, den AS population_covered
FROM grid g LEFT JOIN sums USING (date, continent)"""


def location_period_change(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Each location's growth in cumulative cases over its days in the window."""
    return period_change(clean_base(spark, data_dir, countries_only), "total_cases", by=["location"]).select(
        "location", "first_date", "last_date", "first_value", "last_value", "pct_change"
    )


LOCATION_PERIOD_CHANGE_SQL = f"""WITH {CLEAN_PANEL_CTE},
ends AS (SELECT location, min(date) AS first_date, max(date) AS last_date,
                arg_min(total_cases, date) AS first_value, arg_max(total_cases, date) AS last_value
         FROM clean GROUP BY location)
SELECT *, CASE WHEN first_value <> 0 THEN 100.0 * (last_value - first_value) / first_value END AS pct_change FROM ends"""
