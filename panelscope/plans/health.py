"""Health-risk attributes of the locations with the most and fewest excess deaths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.functions.text import signed_percent_label
from panelscope.operators.aggregates import divergence_from_mean, reported_means
from panelscope.operators.cleaning import reported
from panelscope.operators.ranking import extreme_entities
from panelscope.operators.regression import linear_fit
from panelscope.plans.base import CLEAN_PANEL_CTE, clean_base
from panelscope.session import cut_lineage
from panelscope.spec import HEALTH_FEATURES

RANKED_BY = "excess_mortality_cumulative_per_million"
PROFILE_SIZE = 5


def last_day(clean: DataFrame) -> DataFrame:
    """Snapshot: the rows of the panel's latest date."""
    return clean.where(F.col("date") == clean.agg(F.max("date")).scalar())


def health_risk_means(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Mean of each health attribute over the last day's reported values."""
    return reported_means(last_day(clean_base(spark, data_dir, countries_only)), HEALTH_FEATURES)


_HEALTH_MEANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, avg({c}) FILTER (WHERE {c} <> 0) AS mean, "
    f"count(*) FILTER (WHERE {c} <> 0) AS reporting FROM snapshot"
    for c in HEALTH_FEATURES
)

HEALTH_SNAPSHOT_CTE = f"""{CLEAN_PANEL_CTE},
snapshot AS (SELECT * FROM clean WHERE date = (SELECT max(date) FROM clean)),
means AS ({_HEALTH_MEANS_SQL})"""

HEALTH_RISK_MEANS_SQL = f"WITH {HEALTH_SNAPSHOT_CTE}\nSELECT * FROM means"


def health_risk_profile(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """The five highest and lowest cumulative excess deaths, per health
    attribute: value, mean, relative divergence and a signed label."""
    # One row per location, read by the means and both lists.
    snap = cut_lineage(last_day(clean_base(spark, data_dir, countries_only)).select("location", RANKED_BY, *HEALTH_FEATURES))
    means = reported_means(snap, HEALTH_FEATURES)
    listed = extreme_entities(snap, RANKED_BY, HEALTH_FEATURES, PROFILE_SIZE, keep=HEALTH_FEATURES)
    compared = divergence_from_mean(
        listed, means, HEALTH_FEATURES, ["list", "rank", "location", RANKED_BY]
    )
    return compared.select(
        "list", "rank", "location", RANKED_BY, "feature", "value", "mean", "divergence", "above_mean",
        signed_percent_label("divergence").alias("label"),
    )


HEALTH_RISK_PROFILE_SQL = f"""WITH {HEALTH_SNAPSHOT_CTE},
candidates AS (SELECT * FROM snapshot WHERE {" AND ".join(f"{c} <> 0" for c in HEALTH_FEATURES)}),
listed AS (
  SELECT 'highest' AS list, CAST(row_number() OVER (ORDER BY {RANKED_BY} DESC, location) AS INTEGER) AS rank, * FROM candidates
  QUALIFY rank <= {PROFILE_SIZE}
  UNION ALL
  SELECT 'lowest', CAST(row_number() OVER (ORDER BY {RANKED_BY} ASC, location) AS INTEGER), * FROM candidates
  QUALIFY row_number() OVER (ORDER BY {RANKED_BY} ASC, location) <= {PROFILE_SIZE}
),
long AS (UNPIVOT (SELECT list, rank, location, {RANKED_BY}, {", ".join(HEALTH_FEATURES)} FROM listed)
         ON {", ".join(HEALTH_FEATURES)} INTO NAME feature VALUE value),
j AS (SELECT long.*, means.mean, 100.0 * (value - mean) / mean AS divergence FROM long JOIN means USING (feature))
SELECT list, rank, location, {RANKED_BY}, feature, value, mean, divergence, value > mean AS above_mean,
  CASE WHEN round(divergence, 1) >= 0 OR round(divergence, 1) = 0 THEN '+' ELSE '' END
  || printf('%.1f', CASE WHEN round(divergence, 1) = 0 THEN 0.0 ELSE round(divergence, 1) END) || '%' AS label
FROM j"""


def health_risk_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each health attribute adds to cumulative excess deaths, the others held equal.

    A linear fit over the countries that report all of them on the last day.
    """
    rows = reported(last_day(clean_base(spark, data_dir, countries_only=True)), [RANKED_BY, *HEALTH_FEATURES])
    return linear_fit(rows, RANKED_BY, HEALTH_FEATURES).withColumnRenamed("rows", "locations")
