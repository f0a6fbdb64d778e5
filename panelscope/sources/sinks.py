"""Writers for job outputs.

Outputs are Parquet folders partitioned by date.  A job that computes its whole
result publishes a new release of it, so a date that lost its rows goes too and
readers of the previous release are not disturbed.  A stream that refreshes some
dates overwrites only those partitions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelscope.session import output_path
from panelscope.sources.releases import Releases


def dataset_slug(data_dir: str) -> str:
    """A short stable folder name for the outputs derived from one input folder."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_output(spark: SparkSession, job: str, data_dir: str, *parts: str) -> str:
    """Output folder of a named job run over the tables in ``data_dir``."""
    return output_path(spark, job, dataset_slug(data_dir), *parts)


def write_partitioned(
    df: DataFrame, path: str, by: str | list[str] = "date", dynamic: bool = True, dealt: bool = False
) -> None:
    """Writes ``df`` as Parquet partitioned by ``by`` (one folder per value;
    nested folders when several columns are given).

    The ``rebalance`` hint lets adaptive execution size the write tasks: small
    partition values are coalesced into one file each and a large one is split
    into advisory-size files, instead of every task writing a sliver of every
    value.  Rows that are ``dealt`` already stay in their tasks.
    """
    cols = [by] if isinstance(by, str) else list(by)
    writer = (df if dealt else df.hint("rebalance", *cols)).write.mode("overwrite").partitionBy(*cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType
) -> DataFrame:
    """Reads a folder written by :func:`write_partitioned` in ``schema`` order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def publish_partitioned(df: DataFrame, path: str, by: str | list[str] = "date", dealt: bool = False) -> DataFrame:
    """Writes ``df`` as the newest release under ``path`` and reads it back."""
    releases = Releases(df.sparkSession, path)
    name = releases.publish(lambda name: write_partitioned(df, releases.folder(name), by, dynamic=False, dealt=dealt))
    return read_partitioned(df.sparkSession, releases.folder(name), df.schema)


def published_folder(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest release under ``path``; null before the first."""
    releases = Releases(spark, path)
    newest = releases.newest()
    return releases.folder(newest) if newest else None
