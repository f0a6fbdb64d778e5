"""From raw documents to encoded training text, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is
written and read again before the next one.  All stages but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.llm import line_dedup, mixing, pieces, quality_model, simhash
from panelscope.llm.tables import read_table, stored


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the stored labels, accepts."""
    model = quality_model.train(docs, read_table(spark, data_dir, "labels"))
    return quality_model.with_quality(docs, model).where("quality_score >= 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; n_chars follows the text."""
    cleaned = line_dedup.without_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_per_group(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, good ones first."""
    model = quality_model.train(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return mixing.mixed_documents(docs, model)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the ids of their pieces."""
    return pieces.with_pieces(docs, pieces.unigram_model(pieces.default_vocabulary()))


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
