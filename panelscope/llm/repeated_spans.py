"""Removing long byte strings that the corpus holds more than once.

Every string of ``LENGTH`` bytes has a rank: equal strings share it.  As in a
suffix array built by prefix doubling, ranks of longer strings come from pairs
of ranks of shorter ones at growing offsets, Spark brings equal ranks
together, and what is unique drops out before the next, longer comparison.

Sorting every byte position would take many times the corpus in shuffle files.
So the first rounds rank one anchor for a run of positions: the position with the
smallest rank of 16 bytes in a window.  Equal strings have equal anchors, so a
run is settled at once when the bytes common to its strings are unique (no
string repeats) or when all its bytes occur again (every string repeats).
Only runs in between are cut into shorter ones and ranked again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.llm.tables import discard, read_table, release_shuffles, slices, stored

LENGTH = 200
# Positions in a window, and bytes from an anchor on that all its strings hold.
WINDOW, CORE = 137, 64
BLOCK = 16
SLICE_BYTES = 1 << 18

_BYTE_RANKS = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)

TEXT = ["text_hash", "text_bytes"]
RUN = "text_hash long, text_bytes int, anchor int, low int, high int"


def _paired(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Ranks (64-bit hashes) of the pairs of two ranks."""
    rank = first * _ODD
    rank += second
    rank ^= rank >> np.uint64(29)
    return rank


def _doubled(data: np.ndarray) -> dict[int, np.ndarray]:
    """Ranks of all strings of 1, 2, 4, ... 128 bytes by their start."""
    ranks = {1: _BYTE_RANKS[data]}
    size = 1
    while size < 128:
        ranks[2 * size] = _paired(ranks[size][:-size], ranks[size][size:])
        size *= 2
    return ranks


def _long_rank(ranks: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rank of strings of 128 to 384 bytes from overlapping ones of 128."""
    middle = start + (end - start - 128) // 2
    return _paired(_paired(ranks[start], ranks[middle]), ranks[end - 128])


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def anchored_runs(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Runs of positions with one anchor in texts of at least ``LENGTH`` bytes.

    ``low`` to ``high`` are the starts of the run's strings; ``core`` ranks the
    bytes that all of them hold, ``full`` the bytes that any of them holds.
    """
    sizes = np.array([len(t) for t in texts])
    starts, counts = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
    ranks = _doubled(np.frombuffer(b"".join(texts), np.uint8))
    placed = (ranks[16] & ~_LOW) | np.arange(len(ranks[16]), dtype=np.uint64)
    anchors = (_window_minimum(placed, WINDOW) & _LOW).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), counts)
    position = np.arange(len(text)) + np.repeat(starts - (np.cumsum(counts) - counts), counts)
    anchor = anchors[position]
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    low, high = position[first], position[np.concatenate([first[1:], [len(text)]]) - 1]
    anchor, text = anchor[first], text[first]
    shape = ((anchor - low) * 1000 + anchor - high).astype(np.uint64)
    return {
        "text": text,
        "anchor": anchor - starts[text],
        "low": low - starts[text],
        "high": high - starts[text],
        "core": ranks[CORE][anchor].view(np.int64),
        "full": _paired(_long_rank(ranks[128], low, high + LENGTH), shape).view(np.int64),
    }


def _pieces(texts: list[bytes], size: int) -> Iterator[tuple[int, int, bytes]]:
    """``(text, first byte, bytes)`` of pieces in which ``size`` strings start.

    Pieces of a long text overlap, so that every string lies whole in one.  An
    anchor only depends on its string, so it is the same in any piece.
    """
    for i, text in enumerate(texts):
        for first in range(0, len(text) - LENGTH + 1, size):
            yield i, first, text[first : first + size + LENGTH - 1]


def _runs(texts: DataFrame, slice_bytes: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_pieces([t.as_py().encode() for t in batch.column("text")], slice_bytes))
            rows, firsts, pieces = ([f[k] for f in found] for k in range(3))
            for part in slices(pieces, slice_bytes):
                runs = anchored_runs(pieces[part.start : part.stop])
                piece = runs.pop("text") + part.start
                text, first = pa.array(np.array(rows)[piece]), np.array(firsts)[piece]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(text) for c in TEXT)]
                    + [pa.array(runs[c] + first, pa.int32()) for c in ("anchor", "low", "high")]
                    + [pa.array(runs[c]) for c in ("core", "full")],
                    [*TEXT, "anchor", "low", "high", "core", "full"],
                )

    return texts.mapInArrow(find, f"{RUN}, core long, full long")


def _settled(runs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """``(repeated spans, open runs)`` after ranking ``runs``.

    A run whose ``core`` is unique is dropped.  If its ``full`` bytes occur
    again it is repeated as a whole.  Otherwise it stays open, together with
    one run of every other rank under its core for the next comparison.
    Counting is by aggregates, so a passage in a third of all texts is no
    large group anywhere.
    """
    spark, runs = runs.sparkSession, stored(runs, name)
    again = stored(runs.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), f"{name}-shared")
    release_shuffles(spark)
    alive = stored(runs.join(again, "core"), f"{name}-alive")
    discard(runs, again)
    one = F.min(F.struct(*TEXT, "anchor", "low", "high")).alias("one")
    ranks = stored(alive.groupBy("core", "full").agg(F.count("*").alias("copies"), one), f"{name}-ranks")
    spans = alive.join(ranks.where("copies > 1").select("core", "full"), ["core", "full"]).select(
        *TEXT, F.col("low").alias("start"), (F.col("high") + LENGTH).alias("end")
    )
    mixed = ranks.groupBy("core").agg(F.min("copies").alias("least"), F.count("*").alias("n")).where("least = 1 and n > 1")
    spans, left = stored(spans.distinct(), f"{name}-spans"), ranks.join(mixed.select("core"), "core").select("one.*")
    left = stored(left, f"{name}-open")
    discard(alive, ranks)
    return spans, left


def _excerpts(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The bytes around each run's anchor: all bytes of its strings.

    ``first`` is the excerpt's place in the text.
    """
    wanted = runs.groupBy(TEXT).agg(F.collect_set(F.struct("anchor", "low", "high")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, own = row["text"].encode(), row["runs"]
                first = [max(0, r["anchor"] - WINDOW - BLOCK) for r in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row[c]] * len(own), t) for c, t in zip(TEXT, (pa.int64(), pa.int32()))]
                    + [pa.array([r[c] for r in own], pa.int32()) for c in ("anchor", "low", "high")]
                    + [pa.array(first, pa.int32())]
                    + [pa.array([data[f : r["anchor"] + LENGTH] for f, r in zip(first, own)], pa.binary())],
                    [*TEXT, "anchor", "low", "high", "first", "bytes"],
                )

    return texts.join(wanted, TEXT).mapInArrow(cut, f"{RUN}, first int, bytes binary").distinct()


def _cut_runs(excerpts: DataFrame, width: int) -> DataFrame:
    """The runs of ``excerpts`` cut into runs of ``width`` positions, with ranks.

    Cuts lie at fixed distances from the anchor, so equal strings fall into
    equal runs.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                parts = [b.as_py() for b in part.column("bytes")]
                # All excerpts are ranked as one string; no run reaches over an end.
                sizes = np.array([len(b) for b in parts])
                ranks = _doubled(np.frombuffer(b"".join(parts), np.uint8))[128]
                anchor, lowest, highest, first = (
                    part.column(c).to_numpy().astype(np.int64) for c in ("anchor", "low", "high", "first")
                )
                near, far = (anchor - highest) // width, (anchor - lowest) // width
                row = np.repeat(np.arange(len(parts)), far - near + 1)
                block = np.arange(len(row)) - np.searchsorted(row, row) + near[row]
                shift, anchor = (first - np.cumsum(sizes) + sizes)[row], anchor[row]
                # Bytes common to all strings of a whole block, then those that
                # the block's own strings hold.
                top = anchor - width * block
                low, high = np.maximum(top - width + 1, lowest[row]), np.minimum(top, highest[row])
                core = _paired(_long_rank(ranks, top - shift, top - width + 1 + LENGTH - shift), block.astype(np.uint64))
                shape = ((anchor - low) * 1000 + anchor - high).astype(np.uint64)
                full = _paired(shape, _long_rank(ranks, low - shift, high + LENGTH - shift))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(row)) for c in TEXT)]
                    + [pa.array(x, pa.int32()) for x in (anchor, low, high)]
                    + [pa.array(core.view(np.int64)), pa.array(full.view(np.int64))],
                    [*TEXT, "anchor", "low", "high", "core", "full"],
                )

    return excerpts.mapInArrow(cut, f"{RUN}, core long, full long")


def repeated_spans(texts: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``text_hash, text_bytes, start, end``: byte ranges that occur elsewhere.

    ``texts`` has the same two keys and ``text``.  Each row is one text; ranges
    of one text may overlap.  About ``slice_bytes`` are ranked at a time, long
    texts in pieces, at some 100 bytes of memory for each.
    """
    long = texts.where(F.col("text_bytes") >= LENGTH)
    spans, runs = _settled(_runs(long, slice_bytes), "anchors")
    excerpts = stored(_excerpts(long, runs), "excerpts")
    release_shuffles(texts.sparkSession)
    found, runs = _settled(_cut_runs(excerpts, BLOCK), "blocks")
    spans = spans.union(found)
    pieces = excerpts.drop("low", "high").distinct().join(runs, [*TEXT, "anchor"])
    found, _ = _settled(_cut_runs(pieces.select(excerpts.columns), 1), "positions")
    discard(excerpts)
    return spans.union(found)


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one."""
    joined: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(end, joined[-1][1])
        else:
            joined.append([start, end])
    return [(a, b) for a, b in joined]


def without_repeats(documents: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Per document what remains once repeated strings are gone.

    Gives ``doc_id, n_bytes, n_removed, n_spans, kept`` with the remaining
    bytes in ``kept``.  Texts are UTF-8; a null text is empty.  All copies of a
    string go, the first one included.  ``slice_bytes`` bounds memory, not the result.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(
        "doc_id", F.xxhash64(text).alias(TEXT[0]), F.octet_length(text).alias(TEXT[1]), text.alias("text")
    )
    spans = repeated_spans(texts.drop("doc_id"), slice_bytes).groupBy(TEXT).agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data, gone = text.as_py().encode(), merged(found)
                edges = [0, *(e for span in gone for e in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(data), len(data) - len(kept), len(gone), kept))
            columns = list(zip(*rows)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns, types)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (
        texts.join(spans, TEXT, "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated bytes of every stored document and a digest of the rest."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
