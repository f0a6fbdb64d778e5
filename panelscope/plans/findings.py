"""The analysis's findings as readable lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscope.functions.text import format_metric
from panelscope.operators.correlation import correlation_extremes
from panelscope.operators.ranking import board_changes, endpoint_boards
from panelscope.plans import correlations, leaderboards
from panelscope.session import cut_lineage


def _text(*parts: Column | str) -> Column:
    """Columns and literal texts joined to one line."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts]).alias("text")


def _board_lines(board: DataFrame, name: str, *value: Column | str) -> DataFrame:
    """Both end boards and every change between them, of one leaderboard."""
    ends = endpoint_boards(board, ["rank", "location", *board.columns[-1:]])
    members = ends.select(
        F.concat(F.lit(f"{name}_"), "endpoint").alias("section"),
        F.col("rank").alias("line"),
        _text("▶ ", F.col("location"), *value),
    )
    # One row per board date, a count bounded by the study window.
    changes = leaderboards.change_labels(board_changes(board)).select(
        F.lit(f"{name}_changes").alias("section"),
        F.row_number().over(Window.orderBy("date")).alias("line"),
        _text(
            "This was the top ten until ", F.date_format("date", "yyyy-MM-dd"), ", when ", F.col("entered"),
            " joined the list, replacing ", F.col("left"), ".",
        ),
    )
    return members.union(changes)


def _correlation_lines(corrs: DataFrame, name: str) -> DataFrame:
    return correlation_extremes(corrs, correlations.EXTREMES).select(
        F.concat(F.lit(f"{name}_"), "list").alias("section"),
        F.col("rank").alias("line"),
        _text(F.col("location"), ", with correlation equal to ", format_metric("r", 3), "."),
    )


def findings_report(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """Report lines by section: top tens, their changes, strongest correlations.

    Boards and correlations are a few rows per day or location; each is kept
    once in the shared folder, since several sections read it.
    """
    mortality = cut_lineage(leaderboards.mortality_leaderboard(spark, data_dir, countries_only))
    cases = cut_lineage(leaderboards.case_rate_leaderboard(spark, data_dir, countries_only))
    testing = cut_lineage(correlations.testing_correlation(spark, data_dir, countries_only))
    vaccination = cut_lineage(correlations.vaccination_correlation(spark, data_dir, countries_only))
    # A location has a handful of neighbours, so this list stays short.
    neighbours = correlations.bordering_comovement(spark, data_dir).select(
        F.lit("neighbours").alias("section"),
        F.row_number().over(Window.orderBy("entity_a", "entity_b")).alias("line"),
        _text(
            F.col("entity_a"), " and ", F.col("entity_b"), " show a correlation of ",
            format_metric(F.col("r") * 100, 2), ".",
        ),
    )
    return (
        _board_lines(mortality, "mortality", ", with mortality rate ", format_metric("mortality", 2, percent=True), ".")
        .union(
            _board_lines(
                cases, "cases", ", with ", format_metric("total_cases_per_million", 3), " total cases per million."
            )
        )
        .union(_correlation_lines(testing, "testing"))
        .union(_correlation_lines(vaccination, "vaccination"))
        .union(neighbours)
    )


def _number_sql(value: str, digits: int) -> str:
    """Fixed decimals, rounded half away from zero on the shortest decimal text."""
    return f"CAST(CAST(CAST({value} AS VARCHAR) AS DECIMAL(38, {digits})) AS VARCHAR)"


def _board_lines_sql(name: str, ends: str, changes: str, text: str) -> str:
    return f"""
SELECT '{name}_' || endpoint AS section, rank AS line, '▶ ' || location || {text} AS text FROM ({ends})
UNION ALL
SELECT '{name}_changes', CAST(row_number() OVER (ORDER BY date) AS INTEGER),
  'This was the top ten until ' || strftime(date, '%Y-%m-%d') || ', when '
  || coalesce(string_agg(location, ', ' ORDER BY location) FILTER (WHERE change = 'entered'), '')
  || ' joined the list, replacing '
  || coalesce(string_agg(location, ', ' ORDER BY location) FILTER (WHERE change = 'left'), '') || '.'
FROM ({changes}) GROUP BY date"""


def _correlation_lines_sql(name: str, extremes: str) -> str:
    return f"""
SELECT '{name}_' || list, rank, location || ', with correlation equal to ' || {_number_sql("r", 3)} || '.' FROM ({extremes})"""


FINDINGS_REPORT_SQL = "\nUNION ALL".join(
    [
        _board_lines_sql(
            "mortality",
            leaderboards.MORTALITY_ENDPOINT_BOARDS_SQL,
            leaderboards.MORTALITY_BOARD_CHANGES_SQL,
            f"', with mortality rate ' || {_number_sql('mortality * 100', 2)} || '%.'",
        ),
        _board_lines_sql(
            "cases",
            leaderboards.CASE_RATE_ENDPOINT_BOARDS_SQL,
            leaderboards.CASE_RATE_BOARD_CHANGES_SQL,
            f"', with ' || {_number_sql('total_cases_per_million', 3)} || ' total cases per million.'",
        ),
        _correlation_lines_sql("testing", correlations.TESTING_CORRELATION_EXTREMES_SQL),
        _correlation_lines_sql("vaccination", correlations.VACCINATION_CORRELATION_EXTREMES_SQL),
        f"""
SELECT 'neighbours', CAST(row_number() OVER (ORDER BY entity_a, entity_b) AS INTEGER),
  entity_a || ' and ' || entity_b || ' show a correlation of ' || {_number_sql("r * 100", 2)} || '.'
FROM ({correlations.BORDERING_COMOVEMENT_SQL})""",
    ]
)
