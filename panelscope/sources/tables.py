"""Table readers.

Each reader takes the folder that holds the tables and reads one of them with
its declared schema, so no inference pass runs and types never drift with the
data.  Parquet keeps column pruning and filter pushdown available to every
plan built on top.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelscope.spec import (
    BORDERS_SCHEMA,
    BOUNDARIES_SCHEMA,
    RAW_PANEL_SCHEMA,
    UPDATES_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def _read(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_country_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered daily panel, report day still as text."""
    return _read(spark, data_dir, "country_days", RAW_PANEL_SCHEMA)


def read_indicator_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed of single-cell revisions, in arrival order."""
    return _read(spark, data_dir, "indicator_updates", UPDATES_SCHEMA)


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map-shape export: one shape per area."""
    return _read(spark, data_dir, "boundaries", BOUNDARIES_SCHEMA)


def read_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of areas that share a land border."""
    return _read(spark, data_dir, "borders", BORDERS_SCHEMA)
