"""Peaks, roll-up checks and unbroken series of the panel's counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscope.functions.stats import safe_pct_change
from panelscope.operators.series import entity_groups
from panelscope.plans.base import (
    CLEAN_PANEL_CTE,
    KEYED_PANEL_CTE,
    LOCATION_CONTINENT_CTE,
    clean_base,
    countries,
    keyed,
)
from panelscope.spec import CONTINENTS, STUDY_END, STUDY_START

WORLD = "World"
ROLLUPS = [WORLD, *CONTINENTS]
RECONCILED_MEASURES = ["population", "new_cases", "total_cases", "total_deaths", "hosp_patients", "icu_patients"]
CUMULATIVE_MEASURES = [
    "total_cases",
    "total_deaths",
    "total_cases_per_million",
    "total_deaths_per_million",
    "total_vaccinations",
]
LAST_WEEK = STUDY_END - dt.timedelta(days=6)
# Mondays of the weeks that lie wholly in the study window.
MONDAYS = [LAST_WEEK - dt.timedelta(weeks=n) for n in reversed(range((LAST_WEEK - STUDY_START).days // 7 + 1))]


def peak_weeks(days: DataFrame) -> DataFrame:
    """The seven-day run with the most cases per group, and the change since.

    ``days`` has ``level, name, date, cases``, one row per group and day of the
    study window, so a group never holds more than the window's 59 days.  Days
    without a row add nothing.  Ties go to the earliest week.
    """
    weeks = F.transform(
        F.sequence(F.lit(STUDY_START), F.lit(LAST_WEEK)),
        lambda start: F.struct(
            F.aggregate(
                F.filter("days", lambda d: d["date"].between(start, F.date_add(start, 6))),
                F.lit(0.0),
                lambda total, d: total + d["cases"],
            ).alias("cases"),
            (-F.unix_date(start)).alias("earlier"),
            start.alias("start"),
        ),
    )
    found = (
        days.groupBy("level", "name")
        .agg(F.array_sort(F.collect_list(F.struct("date", "cases"))).alias("days"))
        .select("level", "name", weeks.alias("weeks"))
        .select("level", "name", F.array_max("weeks").alias("peak"), F.element_at("weeks", -1)["cases"].alias("last_cases"))
    )
    return found.select(
        "level",
        "name",
        F.col("peak.start").alias("peak_start"),
        F.date_add("peak.start", 6).alias("peak_end"),
        F.col("peak.cases").alias("peak_cases"),
        "last_cases",
        safe_pct_change("peak.cases", "last_cases").alias("pct_change"),
    )


def _levels() -> Column:
    """The groups that a location counts for: itself, its continent and the world."""
    names = [("location", F.col("location")), ("continent", F.col("continent")), ("world", F.lit(WORLD))]
    return F.inline(F.array(*[F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in names]))


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst week of new cases of every country, continent and the world."""
    clean = clean_base(spark, data_dir).select("location", "continent", "date", "new_cases")
    rows = clean.drop("continent").join(countries(entity_groups(clean)), "location")
    days = (
        rows.select(_levels(), "date", "new_cases")
        .groupBy("level", "name", "date")
        .agg(F.sum("new_cases").alias("cases"))
    )
    return peak_weeks(days)


PEAK_PERIODS_SQL = f"""WITH {CLEAN_PANEL_CTE},
{LOCATION_CONTINENT_CTE},
members AS (SELECT c.location, lc.continent, c.date, c.new_cases
            FROM clean c JOIN location_continent lc USING (location) WHERE lc.continent <> 'OWID'),
grouped AS (
  SELECT 'location' AS level, location AS name, date, new_cases FROM members
  UNION ALL SELECT 'continent', continent, date, new_cases FROM members
  UNION ALL SELECT 'world', 'World', date, new_cases FROM members
),
starts AS (SELECT CAST(s AS DATE) AS peak_start FROM range(DATE '{STUDY_START}', DATE '{LAST_WEEK}' + 1, INTERVAL 1 DAY) t(s)),
weeks AS (
  SELECT g.level, g.name, s.peak_start,
    coalesce(sum(new_cases) FILTER (WHERE date BETWEEN s.peak_start AND s.peak_start + 6), 0.0) AS cases
  FROM grouped g CROSS JOIN starts s GROUP BY ALL
),
last_week AS (SELECT level, name, cases AS last_cases FROM weeks WHERE peak_start = DATE '{LAST_WEEK}')
SELECT level, name, peak_start, peak_start + 6 AS peak_end, cases AS peak_cases, last_cases,
  CASE WHEN cases <> 0 THEN 100 * (last_cases - cases) / cases END AS pct_change
FROM weeks JOIN last_week USING (level, name)
QUALIFY row_number() OVER (PARTITION BY level, name ORDER BY cases DESC, peak_start) = 1"""


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published world and continent values against the sums of their members.

    One row per row of a roll-up and measure.  ``missing`` counts the members
    without a report that day: no row, or a 0.
    """
    clean = clean_base(spark, data_dir).select("location", "continent", "date", *RECONCILED_MEASURES)
    is_rollup = F.col("location").isin(ROLLUPS)
    rollup = F.explode(F.array_distinct(F.array("continent", F.lit(WORLD)))).alias("rollup")
    members = countries(entity_groups(clean)).where(~is_rollup).select("location", rollup)
    sizes = members.groupBy("rollup").agg(F.count("*").alias("members"))
    sums = (
        clean.join(members, "location")
        .groupBy("rollup", "date")
        .agg(
            *[F.sum(m).alias(f"{m}_sum") for m in RECONCILED_MEASURES],
            *[F.count_if(F.col(m) != 0).alias(f"{m}_reports") for m in RECONCILED_MEASURES],
        )
    )
    published = clean.where(is_rollup).drop("continent").withColumnRenamed("location", "rollup")
    per_measure = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(m).alias("published"),
                F.coalesce(f"{m}_sum", F.lit(0.0)).alias("summed"),
                F.coalesce(f"{m}_reports", F.lit(0)).alias("reports"),
            )
            for m in RECONCILED_MEASURES
        ]
    )
    return (
        published.join(sums, ["rollup", "date"], "left")
        .join(sizes, "rollup", "left")
        .select("date", "rollup", "members", F.inline(per_measure))
        .select(
            "date", "rollup", "measure", "published", "summed",
            (F.col("published") - F.col("summed")).alias("difference"),
            (F.coalesce("members", F.lit(0)) - F.col("reports")).alias("missing"),
        )
    )


_ROLLUP_NAMES = ", ".join(f"'{name}'" for name in ROLLUPS)

ROLLUP_RECONCILIATION_SQL = f"""WITH {CLEAN_PANEL_CTE},
{LOCATION_CONTINENT_CTE},
long AS (UNPIVOT (SELECT location, date, {", ".join(RECONCILED_MEASURES)} FROM clean)
         ON {", ".join(RECONCILED_MEASURES)} INTO NAME measure VALUE value),
members AS (SELECT * FROM location_continent WHERE continent <> 'OWID' AND location NOT IN ({_ROLLUP_NAMES})),
published AS (SELECT date, location AS rollup, measure, value AS published FROM long WHERE location IN ({_ROLLUP_NAMES})),
compared AS (
  SELECT p.date, p.rollup, p.measure, p.published, coalesce(sum(l.value), 0.0) AS summed,
    count(*) FILTER (WHERE m.location IS NOT NULL AND coalesce(l.value, 0) = 0) AS missing
  FROM published p
  LEFT JOIN members m ON p.rollup = 'World' OR p.rollup = m.continent
  LEFT JOIN long l ON l.location = m.location AND l.date = p.date AND l.measure = p.measure
  GROUP BY ALL
)
SELECT date, rollup, measure, published, summed, published - summed AS difference, missing FROM compared"""


def carried_forward(panel: DataFrame, measures: list[str]) -> DataFrame:
    """One row per location and calendar day, each measure at its latest report.

    Every panel row takes the latest reports so far and then stands for the
    days up to the location's next row.  Null and NaN are no reports, 0 is one.
    """
    history = Window.partitionBy("location").orderBy("date")
    latest = [F.last(F.when(~F.isnan(m), F.col(m)), ignorenulls=True).over(history).alias(m) for m in measures]
    until = F.coalesce(F.date_sub(F.lead("date").over(history), 1), F.col("date"))
    rows = panel.select("location", F.col("date").alias("reported"), until.alias("until"), *latest)
    return rows.select(
        "location", F.explode(F.sequence("reported", "until")).alias("date"), *measures, "reported"
    ).select("location", "date", *measures, (F.col("date") == F.col("reported")).alias("in_panel"))


def carried_forward_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken daily series of the cumulative measures of every location."""
    return carried_forward(keyed(spark, data_dir).panel, CUMULATIVE_MEASURES)


CARRIED_FORWARD_PANEL_SQL = f"""WITH {KEYED_PANEL_CTE},
spans AS (SELECT location, min(date) AS first, max(date) AS last FROM keyed GROUP BY location),
days AS (SELECT location, CAST(unnest(range(first, last + 1, INTERVAL 1 DAY)) AS DATE) AS date FROM spans)
SELECT d.location, d.date,
  {", ".join(f"last_value(CASE WHEN NOT isnan(k.{m}) THEN k.{m} END IGNORE NULLS) OVER w AS {m}" for m in CUMULATIVE_MEASURES)},
  k.location IS NOT NULL AS in_panel
FROM days d LEFT JOIN keyed k ON k.location = d.location AND k.date = d.date
WINDOW w AS (PARTITION BY d.location ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


def weekly_totals(clean: DataFrame, panel: DataFrame) -> DataFrame:
    """``location, population`` and per week ``week_start, cases, deaths, doses``.

    Cases add up the week's days.  Deaths and doses are cumulative, so a week
    has the latest report up to its end, for deaths less the latest one before it.  The
    study window has eight weeks, so a location stays one row until the end.
    """

    def latest(measure: str, day: dt.date) -> Column:
        told = (F.col("date") <= F.lit(day)) & F.col(measure).isNotNull() & ~F.isnan(measure)
        return F.max_by(measure, F.when(told, F.col("date")))

    cases, known = [], []
    for i, monday in enumerate(MONDAYS):
        end, before = monday + dt.timedelta(days=6), monday - dt.timedelta(days=1)
        in_week = F.col("date").between(F.lit(monday), F.lit(end))
        cases.append(F.sum(F.when(in_week, F.col("new_cases")).otherwise(0.0)).alias(f"cases{i}"))
        deaths = latest("total_deaths", end) - latest("total_deaths", before)
        known += [F.coalesce(deaths, F.lit(0.0)).alias(f"deaths{i}"), F.coalesce(latest("total_vaccinations", end), F.lit(0.0)).alias(f"doses{i}")]
    rows = clean.groupBy("location").agg(F.max("population").alias("population"), *cases)
    weeks = [
        F.struct(F.lit(monday).alias("week_start"), *[F.col(f"{c}{i}").alias(c) for c in ("cases", "deaths", "doses")])
        for i, monday in enumerate(MONDAYS)
    ]
    return rows.join(panel.groupBy("location").agg(*known), "location").select("location", "population", F.inline(F.array(*weeks)))


def weekly_situation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly cases, deaths and doses of every country, every continent and the world."""
    clean = clean_base(spark, data_dir)
    totals = weekly_totals(clean, keyed(spark, data_dir).panel).join(countries(entity_groups(clean)), "location")
    groups = totals.select(_levels(), "week_start", "population", "cases", "deaths", "doses").groupBy("level", "name", "week_start")
    sums = groups.agg(*[F.sum(c).alias(c) for c in ("population", "cases", "deaths", "doses")])
    before = Window.partitionBy("level", "name").orderBy("week_start")
    return sums.select(
        "level", "name", "week_start", "cases", "deaths",
        *[safe_pct_change(F.lag(c).over(before), F.col(c)).alias(f"{c}_change") for c in ("cases", "deaths")],
        F.when(F.col("population") != 0, 100 * F.col("doses") / F.col("population")).alias("doses_per_hundred"),
    )


WEEKLY_SITUATION_SQL = f"""WITH {CLEAN_PANEL_CTE},
{LOCATION_CONTINENT_CTE},
carried AS ({CARRIED_FORWARD_PANEL_SQL}),
weeks AS (SELECT CAST(m AS DATE) AS week_start FROM range(DATE '{MONDAYS[0]}', DATE '{LAST_WEEK}' + 1, INTERVAL 7 DAY) t(m)),
members AS (
  SELECT location, lc.continent, max(population) AS population
  FROM clean c JOIN location_continent lc USING (location) WHERE lc.continent <> 'OWID' GROUP BY ALL
),
per_location AS (
  SELECT m.*, week_start,
    coalesce((SELECT sum(new_cases) FROM clean c WHERE c.location = m.location AND c.date BETWEEN week_start AND week_start + 6), 0.0) AS cases,
    (SELECT arg_max(total_deaths, date) FROM carried c WHERE c.location = m.location AND c.date <= week_start + 6) AS deaths_after,
    (SELECT arg_max(total_deaths, date) FROM carried c WHERE c.location = m.location AND c.date < week_start) AS deaths_before,
    (SELECT arg_max(total_vaccinations, date) FROM carried c WHERE c.location = m.location AND c.date <= week_start + 6) AS doses
  FROM members m CROSS JOIN weeks
),
grouped AS (
  SELECT 'location' AS level, location AS name, * FROM per_location
  UNION ALL SELECT 'continent', continent, * FROM per_location
  UNION ALL SELECT 'world', 'World', * FROM per_location
),
sums AS (
  SELECT level, name, week_start, sum(cases) AS cases, sum(coalesce(deaths_after - deaths_before, 0.0)) AS deaths,
    100 * sum(coalesce(doses, 0.0)) / nullif(sum(population), 0) AS doses_per_hundred
  FROM grouped GROUP BY ALL
)
SELECT level, name, week_start, cases, deaths,
  100 * (cases - lag(cases) OVER w) / nullif(lag(cases) OVER w, 0) AS cases_change,
  100 * (deaths - lag(deaths) OVER w) / nullif(lag(deaths) OVER w, 0) AS deaths_change, doses_per_hundred
FROM sums WINDOW w AS (PARTITION BY level, name ORDER BY week_start)"""
