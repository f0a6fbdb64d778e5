"""Streaming ingest of panel file drops into the keyed panel.

Rows with a valid report day are appended to a date-partitioned log; rows
with an invalid day go to the batch's quarantine folder.  For every date a
batch touches, the keyed panel and the conflict quarantine of that date are
recomputed from the whole log of the date: exact repeats collapse, and a
(location, date) delivered with different values is left out even when the
second version arrives in a later file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelscope.functions.dates import strict_date
from panelscope.operators.keyed import BAD_DATE, QUARANTINE_SCHEMA, keyed_panel
from panelscope.sources.sinks import job_output, read_partitioned
from panelscope.spec import KEYED_PANEL_SCHEMA, PANEL_COLUMNS, RAW_PANEL_SCHEMA
from panelscope.streaming.changelog import (
    StreamLayout,
    append_log,
    file_stream,
    only_dates,
    read_log,
    read_refreshed,
    refresh_dates,
    run_to_end,
    table_glob,
    touched_dates,
)

CONFLICTS_SCHEMA = T.StructType(
    [f for f in QUARANTINE_SCHEMA.fields if f.name != "date"] + [T.StructField("date", T.DateType(), True)]
)


def _as_raw(log_rows: DataFrame) -> DataFrame:
    """Log rows back in delivered form (the valid day as its exact text)."""
    return log_rows.select(
        *[F.date_format("date", "yyyy-MM-dd").alias(c) if c == "date" else F.col(c) for c in PANEL_COLUMNS]
    )


def stream_panel_ingest(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    max_files: int | None = None,
    root: str | None = None,
) -> DataFrame:
    """Ingests panel file drops as a stream; returns the keyed panel table."""
    layout = StreamLayout(root or job_output(spark, "stream_panel_ingest", data_dir))
    log_path = layout.log("rows")
    log_schema = KEYED_PANEL_SCHEMA

    def panel_of(dates: list | None) -> DataFrame:
        return keyed_panel(_as_raw(only_dates(read_log(spark, log_path, log_schema), dates))).panel

    def conflicts_of(dates: list | None) -> DataFrame:
        q = keyed_panel(_as_raw(only_dates(read_log(spark, log_path, log_schema), dates))).quarantine
        return q.withColumn("date", strict_date("date"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.withColumn("_day", strict_date("date")).persist()
        parsed.where(F.col("_day").isNull()).drop("_day").withColumn("reason", F.lit(BAD_DATE)).withColumn(
            "copies", F.lit(1).cast("long")
        ).write.mode("overwrite").parquet(layout.path("quarantine_dates", f"batch={batch_id}"))
        valid = parsed.where(F.col("_day").isNotNull()).select(
            *[F.col("_day").alias("date") if c == "date" else F.col(c) for c in PANEL_COLUMNS]
        )
        append_log(valid, log_path, batch_id)
        dates = touched_dates(valid)
        parsed.unpersist()
        refresh_dates(spark, layout.path("panel"), layout.bootstrap_marker("panel"), dates, panel_of)
        refresh_dates(
            spark, layout.path("conflicts"), layout.bootstrap_marker("conflicts"), dates, conflicts_of
        )

    stream = file_stream(spark, source or table_glob(data_dir, "country_days"), RAW_PANEL_SCHEMA, max_files)
    run_to_end(stream, layout.checkpoint, handle)
    return read_refreshed(spark, layout.path("panel"), KEYED_PANEL_SCHEMA)


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows of a panel ingest stream: invalid days and conflicts."""
    layout = StreamLayout(root)
    bad = read_partitioned(spark, layout.path("quarantine_dates"), QUARANTINE_SCHEMA)
    conflicts = read_refreshed(spark, layout.path("conflicts"), CONFLICTS_SCHEMA)
    return bad.unionByName(conflicts.withColumn("date", F.date_format("date", "yyyy-MM-dd")))
