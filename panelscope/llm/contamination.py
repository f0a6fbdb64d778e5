"""Finding documents that hold passages of a benchmark, with DataFrame functions only.

An item is cut into windows of ten words.  A document holds a window if all
its shingles of five words occur there in place, so a join on the rarest of
them finds every candidate.  How rare a shingle is comes from all documents.
Length and position then leave one possible place for the window in the text, and
its words are compared with those of the document there.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.llm.tables import broadcast_if_small, discard, read_table, stored

WINDOW_WORDS, SHINGLE_WORDS = 10, 5
# Words are runs of a-z, 0-9 and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

DOCUMENT = ["doc_id", "text_hash"]


def plain_words(text: Column) -> Column:
    """The words of ``text`` with A-Z in lower case; none for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def _shingles(df: DataFrame, keep: list[str], size: int) -> DataFrame:
    """``keep``, ``at`` and ``shingle`` (a hash) for every ``size`` words of ``words``."""

    def shingle(first: Column, at: Column) -> Column:
        return F.xxhash64(first, *(F.get("hashes", at + k) for k in range(1, size)))

    hashed = df.select(*keep, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    starts = F.slice("hashes", 1, F.greatest(F.size("hashes") - (size - 1), F.lit(0)))
    # An inner explode would add a filter that builds the array once more for each element.
    return hashed.select(*keep, F.posexplode_outer(F.transform(starts, shingle)).alias("at", "shingle"))


def windows_of(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct windows ``window, n, words``, and ``window, item_id`` for their items."""
    worded = items.select("item_id", plain_words(F.col("text")).alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (WINDOW_WORDS - 1), F.lit(1)))
    cut = worded.select("item_id", "all", F.explode_outer(starts).alias("start"))
    cut = cut.select("item_id", F.slice("all", F.col("start"), WINDOW_WORDS).alias("words"))
    members = stored(cut.distinct(), "benchmark-windows")
    windows = members.select("words").distinct().withColumn("window", F.monotonically_increasing_id())
    windows = stored(windows.select("window", F.size("words").alias("n"), "words"), "distinct-windows")
    return windows, stored(members.join(windows, "words").select("window", "item_id"), "window-items")


def _candidates(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """``DOCUMENT, window, start``: places where a document may hold a window.

    Every such window is among them.
    """
    sizes = [r.size for r in windows.select(F.least("n", F.lit(SHINGLE_WORDS)).alias("size")).distinct().collect()]
    sizes = sizes or [SHINGLE_WORDS]
    by_size = [_shingles(windows.where(F.least("n", F.lit(SHINGLE_WORDS)) == s), ["window", "n"], s) for s in sizes]
    tokens = stored(reduce(DataFrame.union, by_size), "window-shingles")
    wanted = broadcast_if_small(tokens.select("shingle").distinct())
    # Items of fewer words than a shingle, if any, need one more pass for each such length.
    worded = texts.select(*DOCUMENT, plain_words(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    found = [_shingles(worded, [*DOCUMENT, "n_words"], s).join(wanted, "shingle") for s in sizes]
    shared = stored(reduce(DataFrame.union, found), "shared-shingles")
    counts = shared.groupBy("shingle").agg(F.count("*").alias("copies"))
    # A window with a shingle that no document has occurs nowhere.
    ranked = tokens.join(counts, "shingle", "left").groupBy("window", "n")
    rarest = ranked.agg(F.min(F.struct("copies", "shingle", F.col("at").alias("offset"))).alias("r"), F.count("copies").alias("known"), F.count("*").alias("all"))
    prefix = stored(rarest.where("known = all").select("window", "n", "r.shingle", "r.offset"), "rarest-shingles")
    start = F.col("at") - F.col("offset")
    met = shared.join(broadcast_if_small(prefix), "shingle").withColumn("start", start)
    met = met.where((F.col("start") >= 0) & (F.col("start") + F.col("n") <= F.col("n_words")))
    candidates = stored(met.select(*DOCUMENT, "window", "start").distinct(), "window-candidates")
    discard(tokens, shared, prefix)
    return candidates


def _same_document(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])


def occurrences(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """``DOCUMENT, window, start, n`` wherever a document holds a window word for word."""
    candidates = _candidates(texts, windows)
    places = candidates.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("window", "start")).alias("places"))
    met = broadcast_if_small(candidates.select(*DOCUMENT).distinct())
    # Leaves out the texts without a candidate before any text is sent.
    texts = texts.join(met, _same_document(texts, met), "left_semi").dropDuplicates(DOCUMENT)
    worded = texts.join(places, _same_document(texts, places)).select(
        texts["doc_id"], texts["text_hash"], plain_words(F.col("text")).alias("own"), "places"
    )
    placed = worded.select(*DOCUMENT, "own", F.explode_outer("places").alias("p")).select(*DOCUMENT, "own", "p.*")
    there = placed.select(*DOCUMENT, "window", "start", F.slice("own", F.col("start") + 1, WINDOW_WORDS).alias("own"))
    exact = there.join(broadcast_if_small(windows), "window").where(F.slice("own", 1, F.col("n")) == F.col("words"))
    found = stored(exact.select(*DOCUMENT, "window", "start", "n"), "window-occurrences")
    discard(candidates)
    return found


def _covered(spans: Column) -> Column:
    """Words that lie in any of the sorted ``spans (start, end)``."""

    def add(seen: Column, span: Column) -> Column:
        more = F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], seen["end"]))
        return F.struct((seen["words"] + more).alias("words"), F.greatest(seen["end"], span["end"]).alias("end"))

    nothing = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.reduce(spans, nothing, add, lambda seen: seen["words"])


def contaminated_documents(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``documents (doc_id, text)``: its words that ``items (item_id, text)`` hold too.

    Gives ``doc_id, n_words, n_hit`` (words inside any window) and ``item_ids``
    (items with a window in the document, sorted as text).  An item of fewer than ten words is
    one window.  Null and wordless texts hold nothing.  Rows of one item_id count as one item; an
    item without an id marks words but is not listed.  Repeated documents each
    give a row, also with a null doc_id; other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    windows, members = windows_of(items)
    found = occurrences(texts, windows)
    span = F.struct("start", (F.col("start") + F.col("n")).alias("end"))
    hit = found.groupBy(*DOCUMENT).agg(
        F.sort_array(F.collect_set(span)).alias("spans"), F.sort_array(F.collect_set("window")).alias("windows")
    )
    hit = stored(hit.select(*DOCUMENT, _covered(F.col("spans")).alias("n_hit"), "windows"), "contaminated")
    discard(found, windows)
    # Many documents hold the same passage: its items are listed once.
    passages = hit.select("windows").distinct().select("windows", F.explode_outer("windows").alias("window"))
    listed = passages.join(members, "window").groupBy("windows").agg(F.collect_set(F.col("item_id").cast("string")).alias("ids"))
    hit = hit.join(listed, "windows").select(*DOCUMENT, "n_hit", F.sort_array("ids").alias("item_ids"))
    counted = texts.select(*DOCUMENT, F.size(plain_words(F.col("text"))).cast("long").alias("n_words"))
    return counted.join(hit, _same_document(counted, hit), "left").select(
        counted["doc_id"],
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every stored document that the stored benchmark holds too."""
    found = contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
