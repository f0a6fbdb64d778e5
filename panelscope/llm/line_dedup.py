"""Removing lines that repeat, or nearly repeat, an earlier line.

An exact set-similarity join over the lines of all documents, written with
DataFrame functions only.  The tokens of a line are its five-word shingles
(a shorter line is one token).  Ordered from rare to frequent, two lines with a Jaccard
similarity of 0.8 share one of their first tokens, so only those are indexed.
Length and position filters drop pairs that cannot reach the similarity, and
the full token sets decide on the rest.  Sets of few tokens are also compared
by 64-bit hashes, as two unrelated short lines may share all their 32-bit ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.llm.tables import SPACES, discard, read_table, release_shuffles, stored, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Up to this many tokens, lines are also compared by 64-bit hashes.  Among more
# tokens, one chance match of 32 bits only counts for lines that are 0.7 similar anyway.
FEW_TOKENS = 16
# Width of the frequency table that orders tokens; independent of the data.
FREQUENCY_BUCKETS = 1 << 16

PLACE = ["doc_id", "text_hash", "line_no"]


def _shingles(hashes: Column, hashed: Callable[..., Column] = F.hash) -> Column:
    """Distinct hashes, of 32 bits by default, of the shingles of a line.

    ``hashes`` has the 64-bit hash of each word.
    """
    n = F.size(hashes) - (SHINGLE_WORDS - 1)

    def shingle(word: Column, at: Column) -> Column:
        return hashed(word, *(F.get(hashes, at + k) for k in range(1, SHINGLE_WORDS)))

    return F.when(n > 0, F.array_distinct(F.transform(F.slice(hashes, 1, F.greatest(n, F.lit(0))), shingle))).otherwise(
        F.array(hashed(hashes))
    )


def lines_of(documents: DataFrame) -> DataFrame:
    """One row per line with a word: its place, its hash and its text."""
    text = F.coalesce("text", F.lit(""))
    lines = documents.select("doc_id", F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")).alias("line_no", "text"))
    return lines.where(F.col("text").rlike(f"[^{SPACES}]")).withColumn("line", F.xxhash64("text"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct line: its hash, first and last place, and tokens.

    ``wide`` has the tokens as 64-bit hashes if they are few, else null.
    """
    place = F.struct(*PLACE)
    once = lines.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.first("text").alias("text"))
    hashes = F.transform(words(F.col("text")), lambda word: F.xxhash64(word))
    tokens = once.withColumn("hashes", hashes).withColumn("tokens", _shingles(F.col("hashes")))
    wide = F.when(F.size("tokens") <= FEW_TOKENS, _shingles(F.col("hashes"), F.xxhash64))
    return tokens.select("line", "first", "last", "tokens", wide.alias("wide"))


def _rarity(lines: DataFrame) -> Column:
    """Array with the frequency rank of each token bucket, rare ones first.

    Ranks are shifted left, so that adding a token orders equal ranks by token.
    """
    bucket = F.col("token").bitwiseAND(FREQUENCY_BUCKETS - 1).alias("bucket")
    counts = lines.select(F.explode("tokens").alias("token")).groupBy(bucket).count().collect()
    ranks = [0] * FREQUENCY_BUCKETS
    for rank, row in enumerate(sorted(counts, key=lambda r: (r["count"], r["bucket"]))):
        ranks[row["bucket"]] = rank << 33
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<long>")


def _prefixes(lines: DataFrame) -> DataFrame:
    """The first tokens of each line, enough for any similar line to share one."""
    ranks, n = _rarity(lines), F.size("tokens")
    ranked = F.transform("tokens", lambda t: F.get(ranks, t.bitwiseAND(FREQUENCY_BUCKETS - 1)) + t)
    length = (n - F.ceil(n * SIMILARITY) + 1).cast("int")
    first = F.posexplode(F.slice(F.sort_array(ranked), 1, length)).alias("at", "ranked")
    # The token alone is the key: its rank only served to order them.
    return lines.select("line", n.alias("n"), first).select(F.shiftright(F.shiftleft("ranked", 32), 32).cast("int").alias("token"), "line", "n", "at")


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Lines ``b`` of ``pairs (a, b)`` whose token sets reach the similarity."""
    left, right = (sets.select(F.col("line").alias(s), F.col("tokens").alias(f"{s}_tokens"), F.col("wide").alias(f"{s}_wide")) for s in "ab")

    def reached(kind: str) -> Column:
        shared = F.size(F.array_intersect(f"a_{kind}", f"b_{kind}"))
        return shared >= SIMILARITY * (F.size(f"a_{kind}") + F.size(f"b_{kind}") - shared)

    similar = reached("tokens") & (F.col("a_wide").isNull() | F.col("b_wide").isNull() | reached("wide"))
    return pairs.join(left, "a").join(right, "b").where(similar).select(F.col("b").alias("line")).distinct()


def _can_match() -> Column:
    """Length and position filters for index rows ``a`` and ``b`` with one token."""
    shorter, longer = F.least("a.n", "b.n"), F.greatest("a.n", "b.n")
    least_shared = F.ceil((F.col("a.n") + F.col("b.n")) * SIMILARITY / (1 + SIMILARITY) - 1e-9)
    still_possible = F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at"))
    return (shorter >= SIMILARITY * longer) & (still_possible >= least_shared)


def near_repeats(lines: DataFrame) -> DataFrame:
    """Hashes of the ``distinct_lines`` similar to another line that comes earlier.

    Each line is first compared with the earliest line under its tokens, which
    settles the many variants of one line without pairing them; only lines left
    over meet all others.
    """
    spark, prefixes = lines.sparkSession, stored(_prefixes(lines), "line-index")
    # The shorter line of a similar pair has their first shared token among even fewer first ones.
    leads = F.col("n") - F.col("at") >= F.ceil(F.col("n") * 2 * SIMILARITY / (1 + SIMILARITY) - 1e-9)
    shared = prefixes.groupBy("token").agg(F.count("*").alias("lines"), F.max(leads).alias("leads")).where("lines > 1 and leads")
    shared = stored(shared.select("token"), "shared-tokens")
    release_shuffles(spark)
    index = prefixes.join(shared.hint("shuffle_hash"), "token")
    index = stored(index.join(lines.select("line", "first"), "line"), "shared-index")
    discard(prefixes, shared)
    sets = stored(lines.select("line", "tokens", "wide").join(index, "line", "left_semi"), "line-sets")
    release_shuffles(spark)

    def pairs(a: DataFrame, b: DataFrame) -> DataFrame:
        met = a.alias("a").join(b.alias("b"), F.expr("a.token = b.token and a.first < b.first") & _can_match())
        return met.select(F.col("a.line").alias("a"), F.col("b.line").alias("b")).distinct()

    columns = ["first", "line", "n", "at"]
    earliest = index.groupBy("token").agg(F.min(F.struct(*columns)).alias("e")).select("token", "e.*")
    found = stored(_similar(pairs(earliest, index), sets), "near-lines")
    release_shuffles(spark)
    left = index.join(found, "line", "left_anti")
    near = stored(found.union(_similar(pairs(index, left), sets)), "near-repeats")
    discard(index, sets, found)
    return near


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``.

    Adds ``n_lines`` (lines with a word) and ``n_removed``.  A line goes if an equal or
    similar one comes earlier, in order of doc_id (null first) and line.
    Lines without a word stay, and so do null texts.  Rows that repeat a
    document as a whole, id included, count as one and keep the same lines.
    """
    lines = lines_of(documents.select("doc_id", "text"))
    classes = stored(distinct_lines(lines), "distinct-lines")
    release_shuffles(documents.sparkSession)
    near = near_repeats(classes)
    marks = classes.select("line", "first", "last").join(near.withColumn("near", F.lit(True)), "line", "left").where("near or first <> last").select("line", "first", "near")
    gone = (
        lines.select(*PLACE, "line")
        .join(marks, "line")
        .where(F.col("near").isNotNull() | (F.struct(*PLACE) != F.col("first")))
        .groupBy(F.col("doc_id").alias("__doc"), F.col("text_hash").alias("__text"))
        .agg(F.collect_set("line_no").alias("__gone"))
    )
    gone = stored(gone, "repeated-lines")
    discard(classes, near)
    same = F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("__text"))
    removed, all_lines = F.col("__gone"), F.col("__lines")
    stay = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), removed)
    shorter = F.array_join(F.transform(stay, lambda i: F.get(all_lines, i)), "\n")
    filled = F.size(F.filter(all_lines, lambda line: line.rlike(f"[^{SPACES}]")))
    return (
        documents.drop("n_lines", "n_removed")
        .join(gone, same, "left")
        .withColumn("__lines", F.split("text", "\n"))
        .withColumns(
            {
                "n_lines": F.when(F.col("text").isNull(), 0).otherwise(filled),
                "n_removed": F.when(removed.isNull(), 0).otherwise(F.size(removed)),
                "text": F.when(removed.isNull(), F.col("text")).otherwise(shorter),
            }
        )
        .drop("__doc", "__text", "__gone", "__lines")
    )


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document without its repeated lines."""
    found = without_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_removed", "text")
