"""Co-movement of weekly excess mortality between locations, and per-location
correlations of excess mortality with testing and vaccination."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.functions.stats import pearson_r
from panelscope.operators.cleaning import exclude_entities, is_reported, snapshot
from panelscope.operators.correlation import (
    bordering_pairs,
    correlation_extremes,
    entity_correlation,
    listed_correlations,
    pair_correlations,
    pairs_above,
    strong_pairs,
)
from panelscope.operators.lags import best_lags, daily_increase
from panelscope.operators.series import complete_reporters, entity_groups, entity_series
from panelscope.plans.base import CLEAN_PANEL_CTE, LOCATION_CONTINENT_CTE, clean_base, countries, keyed
from panelscope.session import cut_lineage
from panelscope.sources.tables import read_borders
from panelscope.spec import CORRELATION_EXCLUDED_LOCATIONS, MEASURE_COLUMNS

EXCESS = "excess_mortality"
STRONG_R = 0.8
MIN_REPORTS = 6
EXTREMES = 10
MAX_LAG_DAYS = 28


def complete_series(clean: DataFrame, continent: str | None = None) -> DataFrame:
    """Excess-mortality series of the complete reporters (report dates taken over
    all continents), optionally of one continent only."""
    members = complete_reporters(clean, EXCESS)
    if continent is not None:
        members = members.where(F.col("continent") == continent)
    # One short array per member, checkpointed in the shared folder so that
    # counting the members and both sides of a join read it once.
    return cut_lineage(entity_series(clean, members, EXCESS))


def comovement_pairs(clean: DataFrame, continent: str | None = None) -> DataFrame:
    """Pearson r between the series of every pair of complete reporters."""
    series = complete_series(clean, continent)
    return pair_correlations(series, series.count())


def regional_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """r for every pair of European complete excess-mortality reporters."""
    return comovement_pairs(clean_base(spark, data_dir), "Europe")


def _pairs_sql(member_filter: str) -> str:
    return f"""{CLEAN_PANEL_CTE},
reports AS (SELECT * FROM clean WHERE excess_mortality <> 0),
{LOCATION_CONTINENT_CTE},
members AS (
  SELECT location FROM reports JOIN location_continent lc USING (location) WHERE {member_filter}
  GROUP BY location
  HAVING count(DISTINCT date) = (SELECT count(DISTINCT date) FROM reports)
),
s AS (SELECT location, date, excess_mortality AS v FROM reports WHERE location IN (SELECT location FROM members)),
pairs AS (
  SELECT a.location AS entity_a, b.location AS entity_b,
    CASE WHEN max(a.v) = min(a.v) OR max(b.v) = min(b.v) THEN NULL ELSE corr(a.v, b.v) END AS r
  FROM s a JOIN s b ON a.date = b.date AND a.location < b.location
  GROUP BY a.location, b.location
)"""


REGIONAL_COMOVEMENT_SQL = "WITH " + _pairs_sql("lc.continent = 'Europe'") + "\nSELECT * FROM pairs"


def bordering_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly co-moving European pairs (r > 0.8) that share a land border."""
    clean = clean_base(spark, data_dir)
    codes = clean.select(F.col("location").alias("entity"), F.col("iso_code").alias("code")).distinct()
    neighbours = bordering_pairs(codes, read_borders(spark, data_dir))
    return strong_pairs(listed_correlations(complete_series(clean, "Europe"), neighbours), STRONG_R)


BORDERING_COMOVEMENT_SQL = "WITH " + _pairs_sql("lc.continent = 'Europe'") + """,
codes AS (SELECT DISTINCT location, iso_code FROM clean),
b AS (SELECT DISTINCT least(iso_a, iso_b) AS c1, greatest(iso_a, iso_b) AS c2 FROM borders)
SELECT DISTINCT p.entity_a, p.entity_b, p.r FROM pairs p
JOIN codes ca ON ca.location = p.entity_a JOIN codes cb ON cb.location = p.entity_b
JOIN b ON b.c1 = least(ca.iso_code, cb.iso_code) AND b.c2 = greatest(ca.iso_code, cb.iso_code)
WHERE p.r > 0.8"""


def global_comovement(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Pairs of complete reporters of any continent with r > 0.8."""
    return pairs_above(complete_series(clean_base(spark, data_dir, countries_only)), STRONG_R)


GLOBAL_COMOVEMENT_SQL = "WITH " + _pairs_sql("TRUE") + "\nSELECT * FROM pairs WHERE r > 0.8"


def _location_correlation(spark: SparkSession, data_dir: str, y: str, countries_only: bool) -> DataFrame:
    clean = exclude_entities(clean_base(spark, data_dir, countries_only), CORRELATION_EXCLUDED_LOCATIONS)
    return entity_correlation(clean, EXCESS, y, MIN_REPORTS)


def testing_correlation(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Per location: r of excess mortality with smoothed daily tests."""
    return _location_correlation(spark, data_dir, "new_tests_smoothed", countries_only)


def vaccination_correlation(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Per location: r of excess mortality with cumulative vaccinations."""
    return _location_correlation(spark, data_dir, "total_vaccinations", countries_only)


def testing_correlation_extremes(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Ten highest and ten lowest per-location testing correlations."""
    return correlation_extremes(testing_correlation(spark, data_dir, countries_only), EXTREMES)


def vaccination_correlation_extremes(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Ten highest and ten lowest per-location vaccination correlations."""
    return correlation_extremes(vaccination_correlation(spark, data_dir, countries_only), EXTREMES)


_EXCLUDED_SQL = ", ".join(f"'{n}'" for n in CORRELATION_EXCLUDED_LOCATIONS)


def _location_corr_cte(y: str) -> str:
    return f"""{CLEAN_PANEL_CTE},
corrs AS (
  SELECT location, count(*) AS reports,
    CASE WHEN max(excess_mortality) = min(excess_mortality) OR max({y}) = min({y}) THEN NULL
         ELSE corr(excess_mortality, {y}) END AS r
  FROM clean WHERE excess_mortality <> 0 AND location NOT IN ({_EXCLUDED_SQL})
  GROUP BY location HAVING count(*) > 5
),
kept AS (SELECT * FROM corrs WHERE r IS NOT NULL)"""


def _extremes_sql(y: str) -> str:
    return f"""WITH {_location_corr_cte(y)}
SELECT 'highest' AS list, CAST(row_number() OVER (ORDER BY r DESC, location) AS INTEGER) AS rank, location, r FROM kept
QUALIFY rank <= {EXTREMES}
UNION ALL
SELECT 'lowest', CAST(row_number() OVER (ORDER BY r ASC, location) AS INTEGER), location, r FROM kept
QUALIFY row_number() OVER (ORDER BY r ASC, location) <= {EXTREMES}"""


TESTING_CORRELATION_SQL = f"WITH {_location_corr_cte('new_tests_smoothed')}\nSELECT * FROM kept"
VACCINATION_CORRELATION_SQL = f"WITH {_location_corr_cte('total_vaccinations')}\nSELECT * FROM kept"
TESTING_CORRELATION_EXTREMES_SQL = _extremes_sql("new_tests_smoothed")
VACCINATION_CORRELATION_EXTREMES_SQL = _extremes_sql("total_vaccinations")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """r of every two measures across countries on the last day.

    A location counts for a pair if it reports both.  Pairs with too few such
    locations, or with a constant side, give no row.
    """
    clean = clean_base(spark, data_dir)
    last_day = snapshot(clean).join(countries(entity_groups(clean)).select("location"), "location", "left_semi")
    pairs = F.array(
        *[
            F.struct(
                F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(a).alias("x"), F.col(b).alias("y")
            )
            for a, b in combinations(sorted(MEASURE_COLUMNS), 2)
        ]
    )
    return (
        last_day.select(F.inline(pairs))
        .where(is_reported("x") & is_reported("y"))
        .groupBy("feature_a", "feature_b")
        .agg(F.count("*").alias("locations"), pearson_r("x", "y").alias("r"))
        .where((F.col("locations") >= MIN_REPORTS) & F.col("r").isNotNull())
    )


FEATURE_CORRELATIONS_SQL = f"""WITH {CLEAN_PANEL_CTE},
{LOCATION_CONTINENT_CTE},
last_day AS (
  SELECT c.* FROM clean c JOIN location_continent lc USING (location)
  WHERE lc.continent <> 'OWID' AND date = (SELECT max(date) FROM clean)
),
long AS (UNPIVOT (SELECT location, {", ".join(MEASURE_COLUMNS)} FROM last_day)
         ON {", ".join(MEASURE_COLUMNS)} INTO NAME feature VALUE value)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS locations, corr(a.value, b.value) AS r
FROM long a JOIN long b ON a.location = b.location AND a.feature < b.feature
WHERE a.value <> 0 AND b.value <> 0
GROUP BY ALL HAVING count(*) > 5 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value)"""


def outcome_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days by which hospital patients, intensive care and deaths follow new cases, per country.

    Read from all delivered days of the countries in the study window.
    """
    members = countries(entity_groups(clean_base(spark, data_dir))).select("location")

    def report(measure: str) -> Column:
        return F.when(is_reported(measure), F.col(measure))

    outcomes = {
        "hosp_patients": report("hosp_patients"),
        "icu_patients": report("icu_patients"),
        "new_deaths": daily_increase(report("total_deaths")),
    }
    days = keyed(spark, data_dir).panel.join(members, "location", "left_semi").withColumn("new_cases", report("new_cases"))
    return best_lags(days, "new_cases", outcomes, MAX_LAG_DAYS, MIN_REPORTS)


OUTCOME_LAGS_SQL = f"""WITH {CLEAN_PANEL_CTE},
{LOCATION_CONTINENT_CTE},
days AS (
  SELECT location, date, {", ".join(f"CASE WHEN {c} <> 0 AND NOT isnan({c}) THEN {c} END AS {c}" for c in ["new_cases", "hosp_patients", "icu_patients", "total_deaths"])}
  FROM keyed JOIN location_continent lc USING (location) WHERE lc.continent <> 'OWID'
),
outcomes AS (
  SELECT location, date, 'hosp_patients' AS outcome, hosp_patients AS value FROM days
  UNION ALL SELECT location, date, 'icu_patients', icu_patients FROM days
  UNION ALL SELECT d.location, d.date, 'new_deaths', d.total_deaths - b.total_deaths
  FROM days d JOIN days b ON d.location = b.location AND d.date = b.date + 1
),
fits AS (
  SELECT o.location, outcome, CAST(o.date - c.date AS INTEGER) AS lag_days, count(*) AS pairs, corr(value, new_cases) AS r
  FROM outcomes o JOIN days c ON o.location = c.location AND c.date BETWEEN o.date - {MAX_LAG_DAYS} AND o.date
  WHERE value IS NOT NULL AND new_cases IS NOT NULL
  GROUP BY ALL
  HAVING count(*) >= {MIN_REPORTS} AND min(value) < max(value) AND min(new_cases) < max(new_cases)
)
SELECT * FROM fits QUALIFY row_number() OVER (PARTITION BY location, outcome ORDER BY round(r, 9) DESC, lag_days) = 1"""
