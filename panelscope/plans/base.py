"""The shared first steps of every analysis: keyed panel and clean panel.

``keyed`` validates and keys the delivered panel; ``clean_base`` restricts it
to the study window and fills missing labels and measures.  Each analysis
builds on one of them, so Catalyst prunes the columns and pushes the window
filter into the same scan the analysis needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.operators.cleaning import date_range, fill_labels, fill_measures
from panelscope.operators.keyed import KeyedPanel, keyed_panel
from panelscope.operators.series import entity_groups
from panelscope.plans.panel_store import as_keyed, read_store
from panelscope.sources.tables import read_country_days
from panelscope.spec import (
    LABEL_FILLS,
    MEASURE_COLUMNS,
    PANEL_COLUMNS,
    ROLLUP_CONTINENT,
    STUDY_END,
    STUDY_START,
)


# Session setting naming a materialised keyed panel (the output folder of
# ``ingest_panel``).  When set,
# analyses read it instead of keying the delivered file again, and a date
# filter becomes partition pruning.  The second setting names the table folder
# it was made from; analyses of other folders do not use it.
KEYED_PANEL_CONF = "panelscope.keyed_panel.path"
KEYED_PANEL_SOURCE_CONF = "panelscope.keyed_panel.source"


def _materialised(spark: SparkSession, data_dir: str) -> KeyedPanel | None:
    path = spark.conf.get(KEYED_PANEL_CONF, None)
    source = spark.conf.get(KEYED_PANEL_SOURCE_CONF, None)
    if not path or not source or source.rstrip("/") != data_dir.rstrip("/"):
        return None
    return as_keyed(read_store(spark, path))


def keyed(spark: SparkSession, data_dir: str) -> KeyedPanel:
    """Keyed panel (one row per location and date) and its quarantine."""
    stored = _materialised(spark, data_dir)
    if stored is not None:
        return stored
    return keyed_panel(read_country_days(spark, data_dir))


def raw_window(raw: DataFrame, start=STUDY_START, end=STUDY_END) -> DataFrame:
    """Delivered rows whose report-day text lies in the window.

    A valid report day is exact ``yyyy-MM-dd`` text, whose string order is
    date order, and all rows of a (location, date) key share that text, so
    this filter keeps or drops whole keys and changes no keyed row inside the
    window.  Being a plain comparison on a stored column, it is pushed into
    the Parquet scan and the keying shuffle carries only the window's rows.
    """
    return raw.where(F.col("date").between(start.isoformat(), end.isoformat()))


def window_keyed(spark: SparkSession, data_dir: str) -> KeyedPanel:
    """The keyed panel and quarantine of the study window only."""
    stored = _materialised(spark, data_dir)
    if stored is not None:
        return KeyedPanel(date_range(stored.panel, STUDY_START, STUDY_END), stored.quarantine)
    return keyed_panel(raw_window(read_country_days(spark, data_dir)))


def window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed-panel rows inside the study window, not filled."""
    return date_range(window_keyed(spark, data_dir).panel, STUDY_START, STUDY_END)


def clean_from_keyed(panel: DataFrame) -> DataFrame:
    """Study window, filled labels and measures; no outlier flag."""
    return fill_measures(fill_labels(date_range(panel, STUDY_START, STUDY_END), LABEL_FILLS))


def clean_base(spark: SparkSession, data_dir: str, countries_only: bool = False) -> DataFrame:
    """The clean panel without the outlier flag (what later analyses read).

    ``countries_only`` leaves out roll-ups such as the world, a continent or
    an income band.  Analyses that would rank or count them offer the same choice.
    """
    clean = clean_from_keyed(window_keyed(spark, data_dir).panel)
    return only_countries(clean) if countries_only else clean


def only_countries(clean: DataFrame) -> DataFrame:
    """All rows of the locations that any row gives a continent."""
    return clean.join(countries(entity_groups(clean)), "location", "left_semi")


def countries(df: DataFrame) -> DataFrame:
    """Rows of real locations: roll-ups carry the filled continent 'OWID'."""
    return df.where(F.col("continent") != ROLLUP_CONTINENT)


# --- SQL statements of the same steps, for DuckDB over the raw tables -------

_ISO_DAY_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"
)

_RAW_COLS = ", ".join(PANEL_COLUMNS)
_KEYED_COLS = ", ".join(
    "CAST(date AS DATE) AS date" if c == "date" else c for c in PANEL_COLUMNS
)


def _filled(c: str) -> str:
    if c in MEASURE_COLUMNS:
        return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}"
    if c in LABEL_FILLS:
        return f"coalesce({c}, '{LABEL_FILLS[c]}') AS {c}"
    return c


# The clean panel's select list: labels and measures filled.
CLEAN_COLUMNS_SQL = ", ".join(_filled(c) for c in PANEL_COLUMNS)

# Keyed panel: valid report days, exact repeats once, conflicting keys out.
KEYED_PANEL_CTE = f"""
keyed_distinct AS (
  SELECT DISTINCT {_RAW_COLS} FROM country_days WHERE {_ISO_DAY_SQL} IS NOT NULL
),
keyed AS (
  SELECT {_KEYED_COLS} FROM (
    SELECT *, count(*) OVER (PARTITION BY location, date) AS n_versions
    FROM keyed_distinct
  ) WHERE n_versions = 1
)"""

# Clean panel: the keyed panel inside the study window, filled.
CLEAN_PANEL_CTE = f"""{KEYED_PANEL_CTE},
clean AS (
  SELECT {CLEAN_COLUMNS_SQL} FROM keyed
  WHERE date BETWEEN DATE '{STUDY_START.isoformat()}' AND DATE '{STUDY_END.isoformat()}'
)"""

# Each location's continent: the first one that its clean-panel rows name.
LOCATION_CONTINENT_CTE = """location_continent AS (
  SELECT location, coalesce(min(continent) FILTER (WHERE continent <> 'OWID'), 'OWID') AS continent
  FROM clean GROUP BY location
)"""
