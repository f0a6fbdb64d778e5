"""Mixing sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size is taken whole as often as it fits;
the rest of the target is a weighted sample (Efraimidis and Spirakis): every
document draws an exponential key with its quality weight as the rate, and
the smallest keys are taken until their words reach the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscope.llm.quality_model import AttentionModel, train, with_quality
from panelscope.llm.tables import read_table, stored, words

SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
MAX_REPEATS = 3
# Bins for each doubling of the key.
KEY_BINS = 256
MIN_WEIGHT = 1e-3


def quality_weight(score: Column) -> Column:
    """Weight for a quality score from 0 to 1: it grows as doubt in the document falls."""
    return -F.log(F.lit(1.0) - F.least(score, F.lit(1 - 1e-6)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code point order, null last, have the weights in turn.  They
    share the sum of all sizes by weight; none gets more than ``MAX_REPEATS``
    times its size, and what that leaves over is shared again.  With the
    sources ordered by the level at which their limit binds, one pass finds
    the common level of all others.
    """
    # One row per source from here on, so a window over all of them is small.
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    limit = MAX_REPEATS * F.col("source_size")
    by_level = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    level = left / F.sum("weight").over(onward)
    free = F.when(limit / F.col("weight") > F.col("level"), F.col("level"))
    return (
        totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
        .withColumn("level", level)
        .withColumn("common", F.max(free).over(everything))
        .select(
            "source",
            "source_size",
            F.coalesce(F.least(limit, F.col("common") * F.col("weight")), limit).cast("double").alias("target"),
        )
    )


def mixed(documents: DataFrame, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    ``documents`` has ``doc_id, source, size, weight`` and ``draw``, a hash
    that stays the same between runs.  A null or tiny weight counts as
    ``MIN_WEIGHT``.  The sample ends at the document that brings its words
    nearest to the rest of the target.  The running sums of a large source
    are formed within bins of the key, so no task sorts a whole source.
    """
    uniform = (F.pmod(F.xxhash64("draw", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rate = F.greatest(F.coalesce("weight", F.lit(MIN_WEIGHT)), F.lit(MIN_WEIGHT))
    # On a log scale, keys spread over the bins whatever the weights are.
    keyed = documents.withColumn("key", -F.log(uniform) / rate).withColumn("bin", F.floor(F.log2("key") * KEY_BINS).cast("int"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("source", "bin").orderBy("key", "draw").rowsBetween(Window.unboundedPreceding, -1)
    bins = (
        keyed.groupBy("source", "bin")
        .agg(F.sum("size").alias("bin_size"))
        .withColumn("bin_start", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)))
        .select(F.col("source").alias("in_source"), F.col("bin").alias("in_bin"), "bin_start")
    )
    targets = source_targets(documents).withColumnRenamed("source", "of_source")
    bins = bins.join(targets, F.col("in_source").eqNullSafe(F.col("of_source"))).drop("of_source")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    before = F.col("bin_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    return (
        keyed.join(bins, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("bin") == F.col("in_bin")))
        .withColumn("epochs", epochs)
        .withColumn("sampled", before + F.col("size") / 2 < rest)
        .withColumn("copies", F.col("epochs") + F.col("sampled").cast("int"))
        .select(
            *documents.columns,
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).cast("long").alias("taken"),
            F.col("copies").cast("int").alias("copies"),
        )
    )


def measured(documents: DataFrame, model: AttentionModel | None = None) -> DataFrame:
    """The small columns that ``mixed`` reads, computed once from the texts.

    The quality score that ``model`` gives a text sets its weight; without a
    model all texts weigh the same.
    """
    rows = documents.select("doc_id", "source", "text")
    scored = with_quality(rows, model) if model else rows.withColumn("quality_score", F.lit(0.5))
    return stored(
        scored.select(
            "doc_id",
            "source",
            F.size(words(F.col("text"))).cast("long").alias("size"),
            quality_weight(F.col("quality_score")).alias("weight"),
            F.xxhash64("doc_id", "text").alias("draw"),
        ),
        "text-sizes",
    )


def mixed_documents(documents: DataFrame, model: AttentionModel | None = None) -> DataFrame:
    """``documents`` with every row as often as the mix takes it."""
    copies = mixed(measured(documents, model)).groupBy(F.col("draw").alias("__draw")).agg(F.max("copies").alias("__copies"))
    return (
        documents.join(copies.where("__copies > 0"), F.xxhash64("doc_id", "text") == F.col("__draw"))
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .select(documents.columns)
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all stored documents, one row per document.

    Their quality is learned from the stored labels.
    """
    documents = read_table(spark, data_dir, "documents")
    model = train(documents, read_table(spark, data_dir, "labels"))
    return mixed(measured(documents, model)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
