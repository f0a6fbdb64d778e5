"""Document quality rules: one table of thresholds, one Spark projection.

Every statistic is a built-in column expression over the whole text, so the
rules run inside the scan's stage, without a shuffle and without Python.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.llm.tables import SPACES, read_table, words

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with in for "
    "der die das und ist nicht mit von den zu "
    "le la les et de des un une est que "
    "el los las en y del por con para una"
).split()


class Rule(NamedTuple):
    """A document passes while ``low <= statistic <= high``."""

    statistic: str
    low: float
    high: float


# Too little text, or mostly repeated phrases.
BASE_RULES = (
    Rule("n_words", 50, float("inf")),
    Rule("repeat_word_ratio", 0, 0.5),
)
RULES = (
    Rule("mean_word_chars", 2, 15),
    Rule("symbol_ratio", 0, 0.05),
    Rule("n_stop_words", 2, float("inf")),
    Rule("dup_line_ratio", 0, 0.5),
)


def _sorted_windows(tokens: Column) -> Column:
    """All three-word windows with their positions, equal ones side by side.

    A text costs one sort, however much it repeats.
    """
    n = F.greatest(F.size(tokens) - 2, F.lit(0))
    return F.sort_array(
        F.arrays_zip(
            F.slice(tokens, 1, n).alias("a"),
            F.slice(tokens, 2, n).alias("b"),
            F.slice(tokens, 3, n).alias("c"),
            F.slice(F.sequence(F.lit(0), F.size(tokens)), 1, n).alias("at"),
        )
    )


def _repeated_words(windows: Column) -> Column:
    """Number of words that lie in a window equal to another one."""
    neighbours = F.arrays_zip(
        F.slice(windows, 1, F.greatest(F.size(windows) - 1, F.lit(0))).alias("x"),
        F.slice(windows, 2, F.size(windows)).alias("y"),
    )
    equal = F.filter(neighbours, lambda p: reduce(and_, (p["x"][w] == p["y"][w] for w in "abc")))
    places = F.transform(equal, lambda p: F.array(*(p[s]["at"] + k for s in "xy" for k in range(3))))
    return F.size(F.array_distinct(F.flatten(places)))


def text_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each text that the rules read.

    A null text counts as an empty one: every statistic is 0.
    """
    text, tokens, lines = F.col("text"), F.col("tokens"), F.col("lines")

    def share(part: str, of: Column) -> Column:
        return F.when(of > 0, F.col(part) / of).otherwise(0.0)

    return (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("tokens", words(text))
        .withColumns(
            {
                "windows": _sorted_windows(tokens),
                "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]")),
            }
        )
        .select(
            "doc_id",
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(F.array_intersect(tokens, F.array(*map(F.lit, STOP_WORDS)))).alias("n_stop_words"),
        )
        .withColumns(
            {
                "mean_word_chars": share("word_chars", F.col("n_words")),
                "symbol_ratio": share("n_symbols", F.col("word_chars")),
                "repeat_word_ratio": share("n_repeat_words", F.col("n_words")),
                "dup_line_ratio": share("n_dup_lines", F.col("n_lines")),
            }
        )
    )


def passes(rules: tuple[Rule, ...]) -> Column:
    """The rule table as one condition; infinite bounds need no comparison."""
    tests = [F.col(r.statistic) >= r.low for r in rules if r.low > 0]
    tests += [F.col(r.statistic) <= r.high for r in rules if r.high < float("inf")]
    return reduce(and_, tests)


def judged_documents(documents: DataFrame) -> DataFrame:
    """Statistics and verdict per document; ``kept`` needs every rule."""
    judged = text_statistics(documents).withColumn("base_failed", ~passes(BASE_RULES))
    return judged.withColumn("kept", ~F.col("base_failed") & passes(RULES))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics, base test and verdict of every stored document."""
    return judged_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        *(r.statistic for r in RULES),
    )
