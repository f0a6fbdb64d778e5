"""The keyed panel on disk, kept current day by day.

The delivered panel arrives as a whole, though usually only a few of its days
have changed.  A checksum for each report day finds those; only they are keyed
again and written.  A release lists, for every day, the folder that holds its
rows, so unchanged days stay where an earlier release put them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelscope.functions.dates import strict_date
from panelscope.operators.keyed import QUARANTINE_SCHEMA, KeyedPanel, keyed_panel, row_hash
from panelscope.sources.releases import Releases, folder_names
from panelscope.sources.sinks import job_output, write_partitioned
from panelscope.sources.tables import read_country_days
from panelscope.spec import KEYED_PANEL_SCHEMA

# All rows whose report day is no valid date count as one day.
NO_DAY = "none"
DAYS_SCHEMA = "day string, mark string, release string, in_panel boolean, in_quarantine boolean"


class StoredPanel(NamedTuple):
    """A keyed panel and the name of its release, which changes with its rows."""

    panel: DataFrame
    quarantine: DataFrame
    release: str


def _day() -> Column:
    return F.when(strict_date("date").isNotNull(), F.col("date")).otherwise(NO_DAY)


def _day_marks(raw: DataFrame) -> dict[str, str]:
    """Per report day a text that changes when any of its rows is added, lost or changed."""
    total = F.sum(row_hash(raw.columns).cast("decimal(38,0)"))
    marks = raw.groupBy(_day().alias("day")).agg(F.count("*").alias("n"), total.alias("total"))
    # One row for each day of the calendar that the panel covers.
    return {r["day"]: f"{r['n']}:{r['total']}" for r in marks.collect()}


def read_store(spark: SparkSession, root: str, release: str | None = None) -> StoredPanel:
    """The keyed panel stored under ``root``, by default its newest release."""
    root = root.rstrip("/")
    releases = Releases(spark, root)
    release = release or releases.newest()
    if release is None:
        raise FileNotFoundError(f"no complete keyed panel under {root}")
    days = spark.read.schema(DAYS_SCHEMA).parquet(releases.folder(release)).collect()

    def table(name: str, key: str, schema: T.StructType) -> DataFrame:
        folders = [f"{root}/{name}/release={d.release}/{key}={d.day}" for d in days if d[f"in_{name}"]]
        if not folders:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).option("basePath", f"{root}/{name}").parquet(*folders)
        return rows.select(*schema.fieldNames())

    return StoredPanel(table("panel", "date", KEYED_PANEL_SCHEMA), table("quarantine", "day", QUARANTINE_SCHEMA), release)


def refresh_store(spark: SparkSession, raw: DataFrame, root: str) -> StoredPanel:
    """Brings the keyed panel under ``root`` up to date with the delivered ``raw``.

    Equals keying ``raw`` as a whole.  Writes nothing if no day has changed.
    """
    releases, marks = Releases(spark, root), _day_marks(raw)
    newest = releases.newest()
    known = {d.day: d for d in spark.read.schema(DAYS_SCHEMA).parquet(releases.folder(newest)).collect()} if newest else {}
    changed = sorted(day for day, mark in marks.items() if day not in known or known[day].mark != mark)
    if newest and not changed and len(known) == len(marks):
        return read_store(spark, root, newest)

    def write(name: str) -> None:
        rows = raw
        if known:
            # The text of a valid day is its key, so this reaches the file scan.
            rows = raw.where(F.col("date").isin(changed) | (strict_date("date").isNull() & F.lit(NO_DAY in changed)))
        found = keyed_panel(rows)
        write_partitioned(found.panel, f"{root}/panel/release={name}", dynamic=False)
        write_partitioned(found.quarantine.withColumn("day", _day()), f"{root}/quarantine/release={name}", "day", dynamic=False)
        panel, quarantine = (set(folder_names(spark, f"{root}/{t}/release={name}")) for t in ("panel", "quarantine"))
        days = [
            (day, mark, name, f"date={day}" in panel, f"day={day}" in quarantine) if day in changed else tuple(known[day])
            for day, mark in marks.items()
        ]
        spark.createDataFrame(days, DAYS_SCHEMA).coalesce(1).write.parquet(releases.folder(name))

    return read_store(spark, root, releases.publish(write))


def stored_panel(spark: SparkSession, data_dir: str) -> StoredPanel:
    """The keyed panel of the tables in ``data_dir``, stored and up to date."""
    return refresh_store(spark, read_country_days(spark, data_dir), job_output(spark, "ingest_panel", data_dir))


def as_keyed(found: StoredPanel) -> KeyedPanel:
    return KeyedPanel(found.panel, found.quarantine)
