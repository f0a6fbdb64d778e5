"""Keeping the keyed panel current from the revision feed.

``apply_indicator_updates`` is incremental: it keeps the cell winners and the
applied ``update_id`` values under the job's output folder.  A rerun skips
applied deliveries, merges the winners of all others into the kept ones and
rewrites the refreshed panel.  Since winners merge by ``max``, the table after
any sequence of runs equals the table from one run over the whole feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException
from pyspark.storagelevel import StorageLevel

from panelscope.operators.revisions import (
    CELL,
    UNKNOWN_LOCATION,
    WINNER_COLUMNS,
    apply_winners,
    cell_winners,
    dedupe_feed,
    in_small_tasks,
    known_codes,
    merge_winners,
    utc_day_number,
    valid_updates,
    validate_feed,
)
from panelscope.plans.base import CLEAN_COLUMNS_SQL, KEYED_PANEL_CTE, clean_from_keyed, raw_window
from panelscope.plans.leaderboards import mortality_board, mortality_board_sql
from panelscope.plans.panel_store import stored_panel
from panelscope.sources.sinks import job_output, read_partitioned, write_partitioned
from panelscope.sources.tables import read_indicator_updates
from panelscope.spec import KEYED_PANEL_SCHEMA, MEASURE_COLUMNS, STUDY_END, STUDY_START, UPDATES_SCHEMA

DEFAULT_AS_OF = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
LATE_DAYS = 8

WINNERS_SCHEMA = T.StructType(
    [
        T.StructField("iso_code", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("indicator", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("published_at", T.TimestampType(), True),
        T.StructField("update_id", T.LongType(), True),
    ]
)


def checked_feed(
    spark: SparkSession, data_dir: str, panel: DataFrame | None = None, window_only: bool = False
) -> DataFrame:
    """The deduplicated feed with its validation columns.

    ``panel`` is the keyed panel, if the caller has it already.  ``window_only``
    reads only updates of report days in the study window.
    """
    panel = panel or stored_panel(spark, data_dir).panel
    feed = read_indicator_updates(spark, data_dir)
    feed = raw_window(feed) if window_only else feed
    return validate_feed(dedupe_feed(feed, feed.count()), known_codes(panel))


def valid_feed(spark: SparkSession, data_dir: str, panel: DataFrame | None = None) -> DataFrame:
    return valid_updates(checked_feed(spark, data_dir, panel))


def update_feed_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revision feed with redelivered copies removed."""
    return dedupe_feed(read_indicator_updates(spark, data_dir))


UPDATE_FEED_DEDUPE_SQL = "SELECT DISTINCT * FROM indicator_updates"


def update_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rejected delivery with its first failing reason."""
    return checked_feed(spark, data_dir).where(F.col("reason").isNotNull()).select("update_id", "reason")


_MEASURE_LIST = ", ".join(f"'{m}'" for m in MEASURE_COLUMNS)

CHECKED_FEED_CTE = f"""{KEYED_PANEL_CTE},
feed AS (SELECT DISTINCT * FROM indicator_updates),
checked AS (
  SELECT feed.*,
    CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS report_date,
    lower(trim(indicator)) AS cell_indicator
  FROM feed
),
reasons AS (
  SELECT checked.*, CASE
    WHEN report_date IS NULL THEN 'bad_date'
    WHEN cell_indicator NOT IN ({_MEASURE_LIST}) THEN 'unknown_indicator'
    WHEN iso_code NOT IN (SELECT DISTINCT iso_code FROM keyed) THEN 'unknown_location'
  END AS reason FROM checked
),
valid AS (
  SELECT iso_code, report_date AS date, cell_indicator AS indicator, value, published_at, update_id
  FROM reasons WHERE reason IS NULL
)"""

UPDATE_QUARANTINE_SQL = f"WITH {CHECKED_FEED_CTE}\nSELECT update_id, reason FROM reasons WHERE reason IS NOT NULL"


def _latest_progress(spark: SparkSession, root: str) -> tuple[int, int | None, str | None]:
    """Last committed version, highest applied update_id and mark of the panel
    it was applied to; ``(0, None, None)`` before the first run."""
    try:
        progress = spark.read.parquet(f"{root}/progress")
    except AnalysisException:
        return 0, None, None
    row = progress.orderBy(F.col("version").desc()).select("version", "max_update_id", "panel_mark").first()
    return (int(row["version"]), row["max_update_id"], row["panel_mark"]) if row else (0, None, None)


def _completed_panels(spark: SparkSession, root: str) -> set[int]:
    """Versions whose refreshed panel was written completely."""
    try:
        return {int(r["version"]) for r in spark.read.parquet(f"{root}/panel_done").select("version").collect()}
    except AnalysisException:
        return set()


def apply_indicator_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the latest valid revision of every cell into the keyed panel.

    Steps: read deliveries whose id was not applied yet, in whatever order they
    arrive; quarantine invalid ones; merge their cell winners into the kept
    winners (a new version folder); record the ids; rewrite the refreshed
    panel partitioned by date, then mark that version's panel complete.  A
    stop between steps leaves the last committed version in force and the
    rerun redoes the same work.  If the delivered panel changed, it is
    refreshed again and updates of locations unknown so far are tried again;
    a rerun with nothing new returns the panel as is.
    """
    root = job_output(spark, "apply_indicator_updates", data_dir)
    version, applied, known_mark = _latest_progress(spark, root)
    panel, _, mark = stored_panel(spark, data_dir)
    feed = read_indicator_updates(spark, data_dir)
    if version:
        seen = spark.read.parquet(f"{root}/applied").where(F.col("version") <= version)
        if mark != known_mark:
            seen = seen.where(~F.col("retry"))
        feed = feed.join(seen.select("update_id"), "update_id", "left_anti").select(feed.columns)
        if mark == known_mark and version in _completed_panels(spark, root) and feed.isEmpty():
            return read_partitioned(spark, f"{root}/panel/version={version}", KEYED_PANEL_SCHEMA)
    # The validated feed is read by the quarantine and the winners.
    checked = validate_feed(dedupe_feed(feed, feed.count()), known_codes(panel)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    new_version = version + 1

    checked.where(F.col("reason").isNotNull()).select(
        *UPDATES_SCHEMA.fieldNames(), "reason"
    ).write.mode("overwrite").parquet(f"{root}/quarantine/version={new_version}")

    checked.select(
        "update_id", F.coalesce(F.col("reason") == UNKNOWN_LOCATION, F.lit(False)).alias("retry")
    ).write.mode("overwrite").parquet(f"{root}/applied/version={new_version}")

    batch = cell_winners(valid_updates(checked))
    if version > 0:
        previous = spark.read.schema(WINNERS_SCHEMA).parquet(f"{root}/winners/version={version}")
        batch = merge_winners(previous, batch)
    batch.write.mode("overwrite").parquet(f"{root}/winners/version={new_version}")

    max_id = checked.agg(F.max("update_id")).first()[0]
    highest = max((i for i in (max_id, applied) if i is not None), default=None)
    spark.createDataFrame(
        [(new_version, highest, mark)], "version int, max_update_id long, panel_mark string"
    ).coalesce(1).write.mode("overwrite").parquet(f"{root}/progress/v={new_version}")

    checked.unpersist()
    winners = spark.read.schema(WINNERS_SCHEMA).parquet(f"{root}/winners/version={new_version}")
    refreshed = apply_winners(panel, winners)
    write_partitioned(refreshed, f"{root}/panel/version={new_version}", dynamic=False)
    spark.createDataFrame([(new_version,)], "version int").write.mode("overwrite").parquet(
        f"{root}/panel_done/v={new_version}"
    )
    return read_partitioned(spark, f"{root}/panel/version={new_version}", KEYED_PANEL_SCHEMA)


def refreshed_panel(
    spark: SparkSession, data_dir: str, panel: DataFrame | None = None, window_only: bool = False
) -> DataFrame:
    """The keyed panel with every cell winner of the feed applied (lazy).

    With ``window_only``, days outside the study window stay as delivered.
    """
    panel = panel or stored_panel(spark, data_dir).panel
    return apply_winners(panel, cell_winners(valid_updates(checked_feed(spark, data_dir, panel, window_only))))


def _refreshed_cte() -> str:
    sets = ",\n    ".join(
        f"CASE WHEN w.has_{m} THEN w.{m} ELSE k.{m} END AS {m}" for m in MEASURE_COLUMNS
    )
    pivots = ",\n    ".join(
        f"bool_or(indicator = '{m}') AS has_{m}, max(value) FILTER (WHERE indicator = '{m}') AS {m}"
        for m in MEASURE_COLUMNS
    )
    fresh = ",\n    ".join(f"w.{m}" for m in MEASURE_COLUMNS)
    return f"""{CHECKED_FEED_CTE},
winners AS (
  SELECT iso_code, date, indicator, value FROM valid
  QUALIFY row_number() OVER (PARTITION BY iso_code, date, indicator ORDER BY published_at DESC, update_id DESC) = 1
),
w AS (SELECT iso_code, date,
    {pivots}
  FROM winners GROUP BY iso_code, date),
labels AS (SELECT iso_code, location, continent, tests_units FROM keyed
           QUALIFY row_number() OVER (PARTITION BY iso_code, location ORDER BY date DESC) = 1),
refreshed AS (
SELECT k.iso_code, k.location, k.continent, k.date, k.tests_units,
    {sets}
FROM keyed k LEFT JOIN w ON k.iso_code = w.iso_code AND k.date = w.date
UNION ALL
SELECT w.iso_code, l.location, l.continent, w.date, l.tests_units,
    {fresh}
FROM w JOIN labels l ON l.iso_code = w.iso_code
WHERE NOT EXISTS (SELECT 1 FROM keyed k WHERE k.iso_code = w.iso_code AND k.date = w.date)
  AND NOT EXISTS (SELECT 1 FROM keyed k WHERE k.location = l.location AND k.date = w.date)
QUALIFY row_number() OVER (PARTITION BY l.location, w.date ORDER BY w.iso_code) = 1
)"""


# The keyed panel with every cell winner of the whole feed applied.
REFRESHED_PANEL_CTE = _refreshed_cte()

APPLY_INDICATOR_UPDATES_SQL = f"WITH {REFRESHED_PANEL_CTE}\nSELECT * FROM refreshed"


def panel_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every cell's winning value among valid updates published by ``as_of``."""
    valid = valid_feed(spark, data_dir).where(F.col("published_at") <= F.lit(as_of))
    return cell_winners(valid).select(*WINNER_COLUMNS)


PANEL_AS_OF_SQL = f"""WITH {CHECKED_FEED_CTE}
SELECT iso_code, date, indicator, value, published_at, update_id
FROM valid WHERE published_at <= TIMESTAMPTZ '2021-03-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY iso_code, date, indicator ORDER BY published_at DESC, update_id DESC) = 1"""


def publication_periods(valid: DataFrame) -> DataFrame:
    """Per cell the periods in which its published value stayed the same.

    Of updates published at the same instant, the one with the largest id counts.
    """
    at_once = valid.groupBy(*CELL, "published_at").agg(F.max_by("value", "update_id").alias("value"))
    history = Window.partitionBy(*CELL).orderBy("published_at")
    first = F.row_number().over(history) == 1
    changed = at_once.withColumn("new", first | ~F.col("value").eqNullSafe(F.lag("value").over(history))).where("new")
    return changed.select(
        *CELL,
        F.row_number().over(history).alias("period"),
        "value",
        F.col("published_at").alias("valid_from"),
        F.lead("published_at").over(history).alias("valid_to"),
    )


def value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full publication history of every cell, as validity periods.

    The rows valid at an instant hold what :func:`panel_as_of` gives for it.
    """
    rows = read_indicator_updates(spark, data_dir).count()
    # Grouping and windows by cell both keep this partitioning.
    return publication_periods(in_small_tasks(valid_feed(spark, data_dir), rows, *CELL))


VALUE_HISTORY_SQL = f"""WITH {CHECKED_FEED_CTE},
at_once AS (
  SELECT iso_code, date, indicator, published_at, value FROM valid
  QUALIFY row_number() OVER (PARTITION BY iso_code, date, indicator, published_at ORDER BY update_id DESC) = 1
),
changes AS (
  SELECT * FROM at_once
  WINDOW w AS (PARTITION BY iso_code, date, indicator ORDER BY published_at)
  QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
)
SELECT iso_code, date, indicator, CAST(row_number() OVER w AS INTEGER) AS period, value,
  published_at AS valid_from, lead(published_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY iso_code, date, indicator ORDER BY published_at)"""


def revision_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location code: updates, cells, revised cells, withdrawals and the
    first and last publication, over valid updates."""
    per_cell = valid_feed(spark, data_dir).groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull()).alias("w"),
        F.min("published_at").alias("first"),
        F.max("published_at").alias("last"),
    )
    return per_cell.groupBy("iso_code").agg(
        F.sum("n").cast("long").alias("updates"),
        F.count(F.lit(1)).cast("long").alias("cells"),
        F.count_if(F.col("n") >= 2).cast("long").alias("revised_cells"),
        F.sum("w").cast("long").alias("withdrawals"),
        F.min("first").alias("first_published"),
        F.max("last").alias("last_published"),
    )


REVISION_ACTIVITY_SQL = f"""WITH {CHECKED_FEED_CTE},
cells AS (SELECT iso_code, date, indicator, count(*) AS n, count(*) FILTER (WHERE value IS NULL) AS w,
                 min(published_at) AS f, max(published_at) AS l FROM valid GROUP BY ALL)
SELECT iso_code, sum(n) AS updates, count(*) AS cells, count(*) FILTER (WHERE n >= 2) AS revised_cells,
       sum(w) AS withdrawals, min(f) AS first_published, max(l) AS last_published
FROM cells GROUP BY iso_code"""


def late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report date: valid updates, those a week or more late, longest lag."""
    lag = utc_day_number("published_at") - F.unix_date("date")
    return valid_feed(spark, data_dir).withColumn("lag_days", lag).groupBy("date").agg(
        F.count(F.lit(1)).cast("long").alias("updates"),
        F.count_if(F.col("lag_days") >= LATE_DAYS).cast("long").alias("late"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


LATE_UPDATE_REPORT_SQL = f"""WITH {CHECKED_FEED_CTE},
lags AS (SELECT date, CAST(CAST(published_at AS DATE) - date AS INTEGER) AS lag_days FROM valid)
SELECT date, count(*) AS updates, count(*) FILTER (WHERE lag_days >= {LATE_DAYS}) AS late,
       max(lag_days) AS max_lag_days FROM lags GROUP BY date"""


def board_corrections(published: DataFrame, revised: DataFrame) -> DataFrame:
    """Entries that differ between two sets of daily mortality boards.

    The columns of the board that lacks an entry are null.
    """
    sides = [
        board.select("date", "location", F.col("rank").alias(f"{name}_rank"), F.col("mortality").alias(f"{name}_mortality"))
        for name, board in (("published", published), ("revised", revised))
    ]
    same = F.col("published_rank").eqNullSafe(F.col("revised_rank")) & F.col("published_mortality").eqNullSafe(
        F.col("revised_mortality")
    )
    return (
        sides[0]
        .join(sides[1], ["date", "location"], "full")
        .where(~same)
        .select("date", "location", "published_rank", "revised_rank", "published_mortality", "revised_mortality")
    )


def restated_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of the daily mortality top ten that later revisions change."""
    panel = stored_panel(spark, data_dir).panel
    revised = mortality_board(clean_from_keyed(refreshed_panel(spark, data_dir, panel, window_only=True)))
    return board_corrections(mortality_board(clean_from_keyed(panel)), revised)


def _window_sql(panel: str) -> str:
    return f"SELECT {CLEAN_COLUMNS_SQL} FROM {panel} WHERE date BETWEEN DATE '{STUDY_START}' AND DATE '{STUDY_END}'"


RESTATED_LEADERBOARD_SQL = f"""WITH {REFRESHED_PANEL_CTE},
published AS (WITH clean AS ({_window_sql("keyed")}) {mortality_board_sql()}),
revised AS (WITH clean AS ({_window_sql("refreshed")}) {mortality_board_sql()})
SELECT date, location, p.rank AS published_rank, r.rank AS revised_rank,
  p.mortality AS published_mortality, r.mortality AS revised_mortality
FROM published p FULL JOIN revised r USING (date, location)
WHERE p.rank IS DISTINCT FROM r.rank OR p.mortality IS DISTINCT FROM r.mortality"""
