"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

import gc
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.session import output_path, run_id

# White space that separates words, as the inside of a character class.
SPACES = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of ``text`` in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACES}]+"), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = output_path(df.sparkSession, "llm", name, run_id())
    df.write.parquet(path)
    found = df.sparkSession.read.schema(df.schema).parquet(path)
    found.stored_at = path
    return found


def discard(*frames: DataFrame) -> None:
    """Deletes what ``stored`` wrote for these frames, and old shuffle files.

    For steps whose own results are stored by now.  Spark's cleaner drops the
    shuffle files of a finished step once the JVM has collected its plan, which
    on a driver with free memory may take very long, so collection is asked for.
    """
    spark = frames[0].sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for frame in frames:
        path = jvm.org.apache.hadoop.fs.Path(frame.stored_at)
        path.getFileSystem(conf).delete(path, True)
    release_shuffles(spark)


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, to be broadcast in a join if it has at most ``rows`` (short) rows.

    Beyond that, the join is left to Spark, which splits large partitions.
    """
    return F.broadcast(df) if df.count() <= rows else df


def slices(texts: list[bytes], size: int) -> Iterator[range]:
    """Index ranges of consecutive texts with about ``size`` bytes together."""
    start = held = 0
    for i, text in enumerate(texts):
        if i > start and held + len(text) > size:
            yield range(start, i)
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield range(start, len(texts))


def release_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished steps (see ``discard``)."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
