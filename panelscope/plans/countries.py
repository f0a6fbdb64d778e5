"""Findings over countries alone, and areas that neighbouring countries form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.operators.graphs import linked_groups, steps_from
from panelscope.operators.series import entity_groups
from panelscope.plans.base import CLEAN_PANEL_CTE, LOCATION_CONTINENT_CTE, clean_base, countries, only_countries
from panelscope.plans.correlations import STRONG_R, comovement_pairs
from panelscope.plans.leaderboards import TOP_K, metric_board, mortality_board
from panelscope.plans.trends import HOSPITAL_MEASURES
from panelscope.session import cut_lineage
from panelscope.sources.tables import read_borders

RATES = ["total_cases_per_million", "total_deaths_per_million"]
ALL_COUNTRIES = "all countries"
GROWING = 1.0


def countries_only_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily top tens with and without roll-ups, and hospital totals of countries.

    Shows which places in a top ten the world, a continent or an income band takes.
    """
    used = ["date", "location", "iso_code", "continent", "population", "total_deaths", *RATES, *HOSPITAL_MEASURES]
    clean = cut_lineage(clean_base(spark, data_dir).select(*used))
    own = cut_lineage(only_countries(clean))
    boards = [("mortality", mortality_board)] + [(m, lambda rows, m=m: metric_board(rows, m)) for m in RATES]
    found = []
    for metric, board in boards:
        everywhere, alone = (
            board(rows).select("date", "location", F.col(metric).alias(f"value_{name}"), F.col("rank").alias(f"rank_{name}"))
            for name, rows in (("all", clean), ("countries", own))
        )
        found.append(
            everywhere.join(alone, ["date", "location"], "full").select(
                F.lit(metric).alias("metric"), "date", "location",
                F.coalesce("value_all", "value_countries").alias("value"), "rank_all", "rank_countries",
            )
        )
    sums = own.groupBy("date").agg(*[F.sum(m).alias(m) for m in HOSPITAL_MEASURES])
    totals = clean.select("date").distinct().join(sums, "date", "left").fillna(0.0, HOSPITAL_MEASURES)
    totals = totals.unpivot(["date"], HOSPITAL_MEASURES, "metric", "value").select(
        "metric", "date", F.lit(ALL_COUNTRIES).alias("location"), "value",
        F.lit(None).cast("int").alias("rank_all"), F.lit(None).cast("int").alias("rank_countries"),
    )
    return found[0].union(found[1]).union(found[2]).union(totals)


def _both_boards_sql(metric: str, value: str, where: str) -> str:
    rank = f"CAST(row_number() OVER (PARTITION BY date ORDER BY {value} DESC, location) AS INTEGER)"
    return f"""
SELECT '{metric}' AS metric, date, location, coalesce(a.value, c.value) AS value, rank_all, rank_countries
FROM (SELECT date, location, {value} AS value, {rank} AS rank_all FROM clean WHERE {where} QUALIFY rank_all <= {TOP_K}) a
FULL JOIN (SELECT date, location, {value} AS value, {rank} AS rank_countries FROM own WHERE {where} QUALIFY rank_countries <= {TOP_K}) c
USING (date, location)"""


COUNTRIES_ONLY_FINDINGS_SQL = f"""WITH {CLEAN_PANEL_CTE},
{LOCATION_CONTINENT_CTE},
own AS (SELECT c.* FROM clean c JOIN location_continent lc USING (location) WHERE lc.continent <> 'OWID')
""" + "\nUNION ALL".join(
    [_both_boards_sql("mortality", "total_deaths / population", "population <> 0")]
    + [_both_boards_sql(m, m, "TRUE") for m in RATES]
    + [
        f"""
SELECT '{m}', date, '{ALL_COUNTRIES}', coalesce(sum(o.{m}), 0.0), NULL, NULL
FROM (SELECT DISTINCT date FROM clean) LEFT JOIN own o USING (date) GROUP BY date"""
        for m in HOSPITAL_MEASURES
    ]
)


def comovement_by_neighbour_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly European locations move together, by the borders between them.

    ``neighbour_index`` is the smallest number of borders to cross, 0 for locations that share a
    code and null where no way by land exists.
    """
    clean = clean_base(spark, data_dir)
    pairs = cut_lineage(comovement_pairs(clean, "Europe").where("r is not null"))
    members = pairs.select("entity_a").union(pairs.select("entity_b")).distinct()
    codes = clean.select(F.col("location").alias("start"), F.col("iso_code").alias("node")).distinct()
    codes = cut_lineage(codes.join(members, F.col("start") == F.col("entity_a"), "left_semi"))
    ways = steps_from(codes, read_borders(spark, data_dir).select(F.col("iso_a").alias("a"), F.col("iso_b").alias("b")))
    ends = codes.select(F.col("start").alias("entity_b"), "node")
    index = ways.join(ends, "node").groupBy(F.col("start").alias("entity_a"), "entity_b").agg(F.min("steps").alias("neighbour_index"))
    return pairs.join(index, ["entity_a", "entity_b"], "left").groupBy("neighbour_index").agg(
        F.count("*").alias("pairs"), F.avg("r").alias("mean_r"), F.count_if(F.col("r") > STRONG_R).alias("strong_pairs")
    )


def outbreak_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the groups of neighbouring countries with a reproduction rate above 1.

    A region is named after its first location by code point.
    """
    clean = clean_base(spark, data_dir).select("date", "location", "iso_code", "continent", "population", "reproduction_rate")
    members = countries(entity_groups(clean))
    growing = cut_lineage(clean.where(F.col("reproduction_rate") > GROWING).join(members, "location", "left_semi"))
    a, b = (growing.select("date", F.col("location").alias(s), F.col("iso_code").alias(f"iso_{s}")) for s in "ab")
    borders = read_borders(spark, data_dir).select("iso_a", "iso_b").distinct()
    links = a.join(borders, "iso_a").join(b, ["date", "iso_b"])
    groups = linked_groups(
        growing.select(F.col("date").alias("layer"), F.col("location").alias("node")), links.withColumnRenamed("date", "layer")
    )
    named = growing.join(groups.select(F.col("layer").alias("date"), F.col("node").alias("location"), F.col("group").alias("region")), ["date", "location"])
    sizes = named.groupBy("date", "region").agg(F.count("*").alias("region_size"), F.sum("population").alias("region_population"))
    return named.join(sizes, ["date", "region"]).select(
        "date", "location", "reproduction_rate", "region", "region_size", "region_population"
    )


OUTBREAK_REGIONS_SQL = f"""WITH RECURSIVE {CLEAN_PANEL_CTE},
{LOCATION_CONTINENT_CTE},
growing AS (
  SELECT c.date, c.location, c.iso_code, c.reproduction_rate, c.population
  FROM clean c JOIN location_continent lc USING (location) WHERE lc.continent <> 'OWID' AND c.reproduction_rate > 1.0
),
links AS (
  SELECT DISTINCT a.date, a.location AS a, b.location AS b
  FROM growing a JOIN borders ON a.iso_code IN (iso_a, iso_b)
  JOIN growing b ON b.date = a.date AND b.iso_code = CASE WHEN a.iso_code = iso_a THEN iso_b ELSE iso_a END
),
reach AS (
  SELECT date, location, location AS other FROM growing
  UNION
  SELECT r.date, r.location, l.b FROM reach r JOIN links l ON l.date = r.date AND l.a = r.other
),
regions AS (SELECT date, location, min(other) AS region FROM reach GROUP BY date, location)
SELECT g.date, g.location, g.reproduction_rate, r.region,
  count(*) OVER w AS region_size, sum(g.population) OVER w AS region_population
FROM growing g JOIN regions r USING (date, location)
WINDOW w AS (PARTITION BY g.date, r.region)"""
