"""SQL statements of the streaming jobs' final tables.

A stream's table, once every delivery has been read, equals a batch query
over the whole input; these statements give that query for DuckDB.
"""

from __future__ import annotations

from panelscope.plans.base import CLEAN_COLUMNS_SQL
from panelscope.plans.panel import INGEST_PANEL_SQL
from panelscope.plans.revisions import (
    APPLY_INDICATOR_UPDATES_SQL,
    CHECKED_FEED_CTE,
    REFRESHED_PANEL_CTE,
    UPDATE_QUARANTINE_SQL,
)
from panelscope.spec import STUDY_END, STUDY_START

STREAM_INDICATOR_UPDATES_SQL = APPLY_INDICATOR_UPDATES_SQL

STREAM_PANEL_INGEST_SQL = INGEST_PANEL_SQL

STREAM_DAILY_HOSPITAL_TOTALS_SQL = f"""WITH {CHECKED_FEED_CTE},
winners AS (
  SELECT date, value FROM valid WHERE indicator = 'hosp_patients'
  QUALIFY row_number() OVER (PARTITION BY iso_code, date, indicator ORDER BY published_at DESC, update_id DESC) = 1
)
SELECT date, sum(value) AS hosp_patients, count(value) AS locations FROM winners GROUP BY date"""

STREAM_MORTALITY_LEADERBOARD_SQL = f"""WITH {REFRESHED_PANEL_CTE},
clean AS (
  SELECT {CLEAN_COLUMNS_SQL} FROM refreshed
  WHERE date BETWEEN DATE '{STUDY_START}' AND DATE '{STUDY_END}'
)
SELECT * FROM (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY total_deaths / population DESC, location) AS INTEGER) AS rank,
         location, iso_code, total_deaths / population AS mortality
  FROM clean WHERE population <> 0
) WHERE rank <= 10"""

STREAM_UPDATE_QUARANTINE_SQL = UPDATE_QUARANTINE_SQL
