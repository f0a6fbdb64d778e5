"""Ingest, profile and clean the delivered panel; quartiles and outliers."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from panelscope.operators.cleaning import is_reported
from panelscope.operators.outliers import approx_quantiles, iqr_bounds, outlier_rows
from panelscope.operators.profile import distinct_values, duplicate_keys as _duplicate_keys
from panelscope.operators.cleaning import preview
from panelscope.operators.profile import null_profile, sorted_head as _sorted_head
from panelscope.plans.panel_store import stored_panel
from panelscope.plans.base import (
    CLEAN_PANEL_CTE,
    KEYED_PANEL_CTE,
    clean_base,
    countries,
    keyed,
    window_rows,
)
from panelscope.sources.sinks import job_output, publish_partitioned
from panelscope.sources.tables import read_country_days
from panelscope.spec import (
    LABEL_COLUMNS,
    MEASURE_COLUMNS,
    PANEL_COLUMNS,
    RAW_PANEL_SCHEMA,
    STUDY_END,
    STUDY_START,
)


# One row per feature of the fence table (bounded by the number of columns).
FENCES_SCHEMA = T.StructType(
    [T.StructField("feature", T.StringType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in ("q1", "q3", "lower", "upper")]
)


def ingest_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates and keys the delivered panel and writes it partitioned by date.

    Rows with an invalid report day and all rows of keys delivered with
    conflicting values go to a quarantine folder beside it.  A rerun keys and
    writes only the days whose delivered rows have changed and never doubles
    anything.  Returns the stored keyed panel.
    """
    return stored_panel(spark, data_dir).panel


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined rows of the delivered panel with their reason."""
    return keyed(spark, data_dir).quarantine


def panel_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows kept out of the keyed panel: one row per distinct
    quarantined row with ``reason`` ('bad_date' or 'conflicting_key') and
    ``copies``, the number of delivered rows it stands for.  Together with
    the keyed panel it accounts for every delivered row."""
    q = keyed(spark, data_dir).quarantine
    return q.groupBy(*q.columns[:-1]).agg(F.sum("copies").cast("long").alias("copies"))


PANEL_QUARANTINE_SQL = f"""WITH parsed AS (
  SELECT {", ".join(PANEL_COLUMNS)},
    CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(date, '%Y-%m-%d') END AS d
  FROM country_days
),
bad AS (SELECT {", ".join(PANEL_COLUMNS)}, 'bad_date' AS reason, count(*) AS copies FROM parsed WHERE d IS NULL GROUP BY ALL),
distinct_rows AS (SELECT {", ".join(PANEL_COLUMNS)}, count(*) AS copies FROM parsed WHERE d IS NOT NULL GROUP BY ALL),
conflicts AS (
  SELECT {", ".join(PANEL_COLUMNS)}, 'conflicting_key' AS reason, copies FROM (
    SELECT *, count(*) OVER (PARTITION BY location, date) AS n_versions FROM distinct_rows
  ) WHERE n_versions > 1
)
SELECT * FROM bad UNION ALL SELECT * FROM conflicts"""


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study window, filled labels and measures, and the new_cases outlier flag.

    Checks that no null or NaN remains and that (location, date) is unique in
    one aggregate before writing; outliers are flagged, never removed.
    """
    base = clean_base(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    # The fences are one row of two numbers; fixing them first makes the flag
    # a plain projection for both the check and the write.
    fence = iqr_bounds(base, ["new_cases"]).first()
    v = F.col("new_cases")
    flagged = base.withColumn(
        "new_cases_outlier",
        F.coalesce((v < F.lit(fence["lower"])) | (v > F.lit(fence["upper"])), F.lit(False))
        if fence is not None
        else F.lit(False),
    )
    check_clean(flagged)
    path = job_output(spark, "clean_panel", data_dir)
    written = publish_partitioned(flagged, path)
    base.unpersist()
    return written


def check_clean(df: DataFrame) -> None:
    """Raises if a null or NaN remains or if (location, date) repeats."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    bad = F.lit(False)
    for c in df.columns:
        bad = bad | F.col(c).isNull()
    for c in doubles:
        bad = bad | F.isnan(c)
    row = df.agg(
        F.count_if(bad).alias("incomplete"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("location", "date").alias("keys"),
    ).first()
    if row["incomplete"]:
        raise ValueError(f"clean panel has {row['incomplete']} rows with null or NaN")
    if row["rows"] != row["keys"]:
        raise ValueError("clean panel has repeated (location, date) keys")


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the delivered panel: position, type, nulls and row count.

    Also prints the schema and five rows of the label columns.
    """
    raw = read_country_days(spark, data_dir)
    raw.printSchema()
    preview(raw, LABEL_COLUMNS, 5).show(truncate=False)
    return null_profile(raw)


DATASET_OVERVIEW_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, "
    f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, count(*) AS row_count "
    f"FROM country_days"
    for i, f in enumerate(RAW_PANEL_SCHEMA.fields)
)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(location, date text) pairs delivered more than once, with versions."""
    return _duplicate_keys(read_country_days(spark, data_dir))


DUPLICATE_KEYS_SQL = f"""
SELECT location, date, sum(copies) AS copies, count(*) AS versions FROM (
  SELECT {", ".join(PANEL_COLUMNS)}, count(*) AS copies FROM country_days
  GROUP BY ALL
) GROUP BY location, date HAVING sum(copies) > 1
"""


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values of continent and tests_units with their row counts."""
    return distinct_values(read_country_days(spark, data_dir), ["continent", "tests_units"])


DISTINCT_LABELS_SQL = """
SELECT 'continent' AS column_name, continent AS value, count(*) AS rows
FROM country_days GROUP BY continent
UNION ALL
SELECT 'tests_units', tests_units, count(*) FROM country_days GROUP BY tests_units
"""


def sorted_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five window rows by continent (nulls first), location and date."""
    rows = window_rows(spark, data_dir)
    return _sorted_head(
        rows, "continent", 5, ["location", "date"], ["iso_code", "continent", "location", "date"]
    )


SORTED_HEAD_SQL = f"""
WITH {KEYED_PANEL_CTE}
SELECT iso_code, continent, location, date FROM keyed
WHERE date BETWEEN DATE '{STUDY_START}' AND DATE '{STUDY_END}'
ORDER BY continent ASC NULLS FIRST, location, date LIMIT 5
"""


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles, fences and outlier counts of every double column."""
    base = clean_base(spark, data_dir)
    # Twenty rows, one per measure: fixed before counting the rows outside.
    fences = _fixed_fences(spark, base)
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    counts = (
        base.select(*MEASURE_COLUMNS)
        .unpivot([], MEASURE_COLUMNS, "feature", "value")
        .join(F.broadcast(fences.select("feature", "lower", "upper")), "feature")
        .groupBy("feature")
        .agg(F.count_if(outside).alias("outliers"))
    )
    return fences.join(counts, "feature", "left").select(
        "feature", "q1", "q3", "lower", "upper",
        F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"),
    )


def _quartile_sql(feature: str) -> str:
    return f"""
SELECT '{feature}' AS feature, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
  (SELECT count(*) FROM clean WHERE {feature} < q1 - 1.5 * (q3 - q1) OR {feature} > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_disc({feature}, 0.25) AS q1, quantile_disc({feature}, 0.75) AS q3 FROM clean)"""


IQR_FENCES_SQL = f"WITH {CLEAN_PANEL_CTE}\n" + "\nUNION ALL".join(
    _quartile_sql(c) for c in MEASURE_COLUMNS
)


def iqr_outliers_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (location, date, feature) outside that feature's fences."""
    base = clean_base(spark, data_dir)
    return outlier_rows(base, MEASURE_COLUMNS, _fixed_fences(spark, base), ["location", "date"])


def _fixed_fences(spark: SparkSession, base: DataFrame) -> DataFrame:
    """Exact fences of every measure as a small local table.

    The clean panel is cached while the quantile passes read it, then
    released; the returned table has one row per measure.
    """
    cached = base.select(*MEASURE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    rows = iqr_bounds(cached, MEASURE_COLUMNS).collect()
    cached.unpersist()
    return spark.createDataFrame(rows, FENCES_SCHEMA)


IQR_OUTLIERS_ALL_SQL = f"""
WITH {CLEAN_PANEL_CTE},
long AS (UNPIVOT (SELECT location, date, {", ".join(MEASURE_COLUMNS)} FROM clean)
         ON {", ".join(MEASURE_COLUMNS)} INTO NAME feature VALUE value),
q AS (SELECT feature, quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3
      FROM long GROUP BY feature)
SELECT l.location, l.date, l.feature, l.value FROM long l JOIN q USING (feature)
WHERE l.value < q1 - 1.5 * (q3 - q1) OR l.value > q3 + 1.5 * (q3 - q1)
"""


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """new_cases outlier flags from estimated quartiles (rank error <= n/10000)."""
    base = clean_base(spark, data_dir)
    fences = iqr_bounds(base, ["new_cases"], relative_error=1e-4)
    lo = fences.select("lower").scalar()
    hi = fences.select("upper").scalar()
    v = F.col("new_cases")
    return base.select(
        "location", "date", "new_cases",
        lo.alias("lower"), hi.alias("upper"),
        ((v < lo) | (v > hi)).alias("outlier"),
    )


def approx_continent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated p50, p90 and p99 of reported new_cases and R per continent."""
    measures = ["new_cases", "reproduction_rate"]
    long = (
        countries(clean_base(spark, data_dir))
        .select("continent", *measures)
        .unpivot(["continent"], measures, "measure", "value")
        .where(F.col("value") != 0)
    )
    q = approx_quantiles(long, ["continent", "measure"], "value", [0.5, 0.9, 0.99])
    return q.select(
        "continent", "measure", F.col("n").cast("long").alias("n"),
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_reporting_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date, estimated distinct locations reporting new_cases, exact rows."""
    panel = keyed(spark, data_dir).panel
    return panel.groupBy("date").agg(
        F.approx_count_distinct(
            F.when(is_reported("new_cases"), F.col("location")), rsd=0.01
        ).cast("long").alias("locations_estimate"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


CLEAN_PANEL_SQL = f"""
WITH {CLEAN_PANEL_CTE},
q AS (SELECT quantile_disc(new_cases, 0.25) AS q1, quantile_disc(new_cases, 0.75) AS q3 FROM clean)
SELECT clean.*, (new_cases < q1 - 1.5 * (q3 - q1) OR new_cases > q3 + 1.5 * (q3 - q1)) AS new_cases_outlier
FROM clean, q
"""

INGEST_PANEL_SQL = f"WITH {KEYED_PANEL_CTE}\nSELECT * FROM keyed"
