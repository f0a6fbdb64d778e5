"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per majority vote over the hashes of a text's word
shingles.  Documents whose fingerprints differ in at most two bits are linked,
and linked documents form components.

With two differing bits and two halves of 32 bits, one half differs in at most
one bit.  So each fingerprint is indexed under every half with one bit left
out; equal keys propose a pair, and the bit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.llm.components import smallest_reachable
from panelscope.llm.tables import read_table, stored

SHINGLE_WORDS = 3
SEED = 42
MAX_DISTANCE = 2
SLICE = 1 << 18

# _BITS[v] holds the eight bits of the byte v, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LANES = np.arange(8) * 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of the whole text, ASCII letters in lower case.

    Words are split at ASCII white space.  A text with fewer words than a
    shingle has one shingle; one without words has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    ends = np.fromiter(map(len, words), np.int64, len(words)).cumsum() + np.arange(len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
    ends = ends[width - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros((8, 256), np.int64)
    for first in range(0, len(starts), SLICE):
        own = slice(first, first + SLICE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[own], ends[own])], np.uint64)
        lanes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _LANES
        votes += np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256)
    ones = (votes @ _BITS).ravel()
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """All columns but the text, and ``fingerprint`` (a long with the 64 bits)."""
    kept = documents.drop("fingerprint")
    rest = [name for name in kept.columns if name != "text"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            column = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*map(batch.column, rest), column], [*rest, "fingerprint"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.select(*rest).schema)
    return kept.mapInArrow(add, f"{schema}fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_pairs(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a < b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    Cut into ``max_distance // 2 + 1`` segments, one segment of a close pair
    differs in at most one bit, so the pair shares the variant of that segment
    which leaves the bit out.
    """
    segments = max_distance // 2 + 1
    edges = [64 * k // segments for k in range(segments + 1)]
    masks = []
    for low, high in zip(edges, edges[1:]):
        whole = (1 << high) - (1 << low)
        masks += [_signed(whole & ~(1 << bit)) for bit in range(low, high)]
    variants = F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks))
    index = fingerprints.select("fingerprint", F.posexplode(variants).alias("bit", "variant"))
    # Spark sizes the index by its input and would broadcast it, though it has 64 rows for each fingerprint.
    a, b = index.hint("merge").alias("a"), index.alias("b")
    # A pair with an equal segment meets there under every bit; keep one.
    once = F.expr("a.bit").isin(edges[:-1]) | F.expr("getbit(a.fingerprint ^ b.fingerprint, a.bit) = 1")
    near = F.expr(f"bit_count(a.fingerprint ^ b.fingerprint) <= {max_distance}")
    return (
        a.join(b, F.expr("a.bit = b.bit and a.variant = b.variant and a.fingerprint < b.fingerprint") & once & near)
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
        .distinct()
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The columns of ``documents`` but the text, with fingerprint and component.

    ``component_id`` is the smallest doc_id reachable over links, null if no
    document of the component has one; ``root`` is the component's smallest
    fingerprint.  Rows with equal fingerprints are one node, so a large group
    of copies adds one row to the search.
    """
    rows = stored(with_fingerprints(documents.drop("root", "component_id"), shingle_words), "fingerprints")
    nodes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = smallest_reachable(close_pairs(nodes, max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(rooted.join(named, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def one_per_group(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``documents`` with one row of each component: that with the smallest doc_id.

    A null id comes last; rows equal in id and text count as one.
    """
    keyed = documents.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed.select("doc_id", "text", "__row"), shingle_words, max_distance)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "__row")
    chosen = groups.groupBy("root").agg(F.min(order).getField("__row").alias("__row")).select("__row")
    return keyed.join(chosen, "__row").dropDuplicates(["__row"]).drop("__row")


def hexadecimal(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every stored document."""
    found = near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", hexadecimal(F.col("fingerprint")).alias("fingerprint"), "component_id")
