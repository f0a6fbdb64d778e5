"""Daily leaderboards of the clean panel and their changes.

Three boards rank locations per day: deaths per inhabitant (locations with a
population only), cumulative cases per million and cumulative deaths per
million.  Roll-up locations take part like any location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.functions.text import join_names
from panelscope.operators.cleaning import per_capita
from panelscope.operators.ranking import (
    ENTERED,
    LEFT,
    board_changes,
    daily_top_k,
    endpoint_boards,
    rank_movement as _rank_movement,
)
from panelscope.plans.base import CLEAN_PANEL_CTE, clean_base, countries
from panelscope.session import cut_lineage
from panelscope.sources.sinks import job_output, publish_partitioned, published_folder

TOP_K = 10
CONTINENT_TOP_K = 3


def mortality_board(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top k per date by total_deaths / population (population not 0)."""
    rated = per_capita(clean, "total_deaths", "population", "mortality")
    return daily_top_k(rated, "mortality", k, keep=["iso_code"])


def metric_board(clean: DataFrame, metric: str, k: int = TOP_K) -> DataFrame:
    """Top k per date by an upstream metric; filled zeros can rank."""
    return daily_top_k(clean, metric, k, keep=["iso_code"])


def mortality_leaderboard(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Ten highest deaths per inhabitant on every day of the study window."""
    return mortality_board(clean_base(spark, data_dir, countries_only))


def case_rate_leaderboard(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Ten highest cumulative cases per million on every day."""
    return metric_board(clean_base(spark, data_dir, countries_only), "total_cases_per_million")


def death_rate_leaderboard(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Ten highest cumulative deaths per million on every day."""
    return metric_board(clean_base(spark, data_dir, countries_only), "total_deaths_per_million")


def mortality_board_changes(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Entrants and leavers of the mortality board since the previous board date."""
    return board_changes(mortality_leaderboard(spark, data_dir, countries_only))


def case_rate_board_changes(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Entrants and leavers of the case-rate board since the previous board date."""
    return board_changes(case_rate_leaderboard(spark, data_dir, countries_only))


def mortality_endpoint_boards(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """The full mortality board on its first and last board dates."""
    return endpoint_boards(
        cut_lineage(mortality_leaderboard(spark, data_dir, countries_only)), ["date", "rank", "location", "mortality"]
    )


def case_rate_endpoint_boards(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """The full case-rate board on its first and last board dates."""
    return endpoint_boards(
        cut_lineage(case_rate_leaderboard(spark, data_dir, countries_only)),
        ["date", "rank", "location", "total_cases_per_million"],
    )


def rank_movement(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Each mortality leader's rank change since the previous board date."""
    return _rank_movement(mortality_leaderboard(spark, data_dir, countries_only))


def change_labels(changes: DataFrame) -> DataFrame:
    """Each day's entrants and leavers as ', '-joined names."""
    return changes.groupBy("date").agg(
        join_names(F.collect_list(F.when(F.col("change") == ENTERED, F.col("location")))).alias("entered"),
        join_names(F.collect_list(F.when(F.col("change") == LEFT, F.col("location")))).alias("left"),
    )


def board_change_labels(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Each day's mortality-board entrants and leavers as ', '-joined names."""
    return change_labels(mortality_board_changes(spark, data_dir, countries_only))


def continent_mortality_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three highest deaths per inhabitant per continent and day, no roll-ups."""
    rated = per_capita(countries(clean_base(spark, data_dir)), "total_deaths", "population", "mortality")
    return daily_top_k(rated, "mortality", CONTINENT_TOP_K, by=["date", "continent"])


def export_leaderboard_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the three daily boards, one output folder per metric, by date.

    The boards are written in one job partitioned by metric and date, so each
    metric has its own folder (``metric=<name>/date=<day>/``) in the newest
    release.  Returns the written rows.
    """
    clean = clean_base(spark, data_dir)
    boards = [
        ("mortality", mortality_board(clean), "mortality"),
        ("total_cases_per_million", metric_board(clean, "total_cases_per_million"), "total_cases_per_million"),
        ("total_deaths_per_million", metric_board(clean, "total_deaths_per_million"), "total_deaths_per_million"),
    ]
    rows = None
    for metric, board, value in boards:
        one = board.select(
            F.lit(metric).alias("metric"), "date", "rank", "location", F.col(value).alias("value")
        )
        rows = one if rows is None else rows.unionByName(one)
    path = job_output(spark, "export_leaderboard_frames", data_dir)
    return publish_partitioned(rows, path, by=["metric", "date"])


def metric_frames_path(spark: SparkSession, data_dir: str, metric: str) -> str:
    """The folder holding one metric's latest exported board frames."""
    return f"{published_folder(spark, job_output(spark, 'export_leaderboard_frames', data_dir))}/metric={metric}"


def _board_sql(metric_expr: str, where: str, name: str, k: int = TOP_K, by: str = "date") -> str:
    return f"""
SELECT * FROM (
  SELECT {by}, CAST(row_number() OVER (PARTITION BY {by} ORDER BY {metric_expr} DESC, location) AS INTEGER) AS rank,
         location, iso_code, {metric_expr} AS {name}
  FROM clean WHERE {where}
) WHERE rank <= {k}"""


def mortality_board_sql() -> str:
    return _board_sql("total_deaths / population", "population <> 0", "mortality")


MORTALITY_BOARD_CTE = f"""{CLEAN_PANEL_CTE},
board AS ({mortality_board_sql()})"""

MORTALITY_LEADERBOARD_SQL = f"WITH {MORTALITY_BOARD_CTE}\nSELECT * FROM board"

CASE_RATE_LEADERBOARD_SQL = (
    f"WITH {CLEAN_PANEL_CTE}\n"
    + _board_sql("total_cases_per_million", "TRUE", "total_cases_per_million")
)

DEATH_RATE_LEADERBOARD_SQL = (
    f"WITH {CLEAN_PANEL_CTE}\n"
    + _board_sql("total_deaths_per_million", "TRUE", "total_deaths_per_million")
)


def _changes_sql(board_cte: str) -> str:
    return f"""WITH {board_cte},
dates AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev FROM (SELECT DISTINCT date FROM board))
SELECT d.date, 'entered' AS change, b.location FROM dates d JOIN board b ON b.date = d.date
WHERE d.prev IS NOT NULL AND b.location NOT IN (SELECT location FROM board p WHERE p.date = d.prev)
UNION ALL
SELECT d.date, 'left', p.location FROM dates d JOIN board p ON p.date = d.prev
WHERE p.location NOT IN (SELECT location FROM board b WHERE b.date = d.date)"""


MORTALITY_BOARD_CHANGES_SQL = _changes_sql(MORTALITY_BOARD_CTE)

CASE_RATE_BOARD_CTE = f"""{CLEAN_PANEL_CTE},
board AS ({_board_sql("total_cases_per_million", "TRUE", "total_cases_per_million")})"""

CASE_RATE_BOARD_CHANGES_SQL = _changes_sql(CASE_RATE_BOARD_CTE)


def _endpoints_sql(board_cte: str, value: str) -> str:
    return f"""WITH {board_cte}
SELECT 'first' AS endpoint, date, rank, location, {value} FROM board WHERE date = (SELECT min(date) FROM board)
UNION ALL
SELECT 'last', date, rank, location, {value} FROM board WHERE date = (SELECT max(date) FROM board)"""


MORTALITY_ENDPOINT_BOARDS_SQL = _endpoints_sql(MORTALITY_BOARD_CTE, "mortality")
CASE_RATE_ENDPOINT_BOARDS_SQL = _endpoints_sql(CASE_RATE_BOARD_CTE, "total_cases_per_million")

RANK_MOVEMENT_SQL = f"""WITH {MORTALITY_BOARD_CTE},
dates AS (SELECT date, lag(date) OVER (ORDER BY date) AS prev FROM (SELECT DISTINCT date FROM board))
SELECT b.date, b.location, b.rank, p.rank AS previous_rank, p.rank - b.rank AS movement
FROM board b JOIN dates d ON b.date = d.date
LEFT JOIN board p ON p.date = d.prev AND p.location = b.location"""

BOARD_CHANGE_LABELS_SQL = f"""WITH changes AS ({MORTALITY_BOARD_CHANGES_SQL})
SELECT date,
  coalesce(array_to_string(list_sort(list(location) FILTER (WHERE change = 'entered')), ', '), '') AS entered,
  coalesce(array_to_string(list_sort(list(location) FILTER (WHERE change = 'left')), ', '), '') AS "left"
FROM changes GROUP BY date"""

CONTINENT_MORTALITY_LEADERS_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT date, continent, rank, location, mortality FROM (
  SELECT date, continent, CAST(row_number() OVER (PARTITION BY date, continent ORDER BY total_deaths / population DESC, location) AS INTEGER) AS rank,
         location, total_deaths / population AS mortality
  FROM clean WHERE population <> 0 AND continent <> 'OWID'
) WHERE rank <= {CONTINENT_TOP_K}"""

EXPORT_LEADERBOARD_FRAMES_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT 'mortality' AS metric, date, rank, location, mortality AS value FROM ({_board_sql("total_deaths / population", "population <> 0", "mortality")})
UNION ALL
SELECT 'total_cases_per_million', date, rank, location, total_cases_per_million FROM ({_board_sql("total_cases_per_million", "TRUE", "total_cases_per_million")})
UNION ALL
SELECT 'total_deaths_per_million', date, rank, location, total_deaths_per_million FROM ({_board_sql("total_deaths_per_million", "TRUE", "total_deaths_per_million")})"""
