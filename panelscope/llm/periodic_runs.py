"""Finding stretches of text that repeat a short phrase over and over.

A run is a longest possible stretch of words in which words one period apart
are equal.  Runs come from an enhanced suffix array (suffix array, its inverse
and the lengths of common prefixes) of the words.  In every interval of suffixes that share
exactly ``depth`` words, a suffix whose neighbour ``depth`` words away lies in
another child of the interval starts a square that ends where its run ends.
Only the suffixes of the smaller children are looked up.  The square is then
moved to the left as far as the words allow, which gives the whole run.

Suffixes of many texts are sorted at once: words of different texts count as
different, so no comparison crosses a text.  All steps are array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscope.llm.tables import slices

LEAST_PERIODS = 4
LEAST_WORDS = 6
# Texts are taken together up to this size; a longer one is taken alone.
SLICE_BYTES = 1 << 20

RUNS = "array<struct<start: long, length: long, period: long>>"


def _sorted_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffix array, and ranks of all strings of 1, 2, 4, ... symbols.

    Only suffixes that still share their rank are sorted again.  The last
    ranks are all different: they are the inverse of the suffix array.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    slots, keys = np.arange(n), symbols[order]
    rank, levels = np.full(n + 1, -1), []
    while True:
        first = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank = rank.copy()
        rank[order[slots]] = np.maximum.accumulate(np.where(first, slots, 0))
        levels.append(rank)
        tied = ~(first & np.concatenate([first[1:], [True]]))
        slots = slots[tied]
        if not len(slots):
            return order, levels
        own = order[slots]
        keys = rank[own] * (n + 1) + rank[np.minimum(own + (1 << len(levels) - 1), n)] + 1
        again = np.argsort(keys, kind="stable")
        order[slots], keys = own[again], keys[again]


def _common_prefixes(order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """For every slot the symbols shared with the slot before; 0 at both ends."""
    shared = np.zeros(len(order) + 1, np.int64)
    at = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    a, b, found = order[at - 1], order[at], np.zeros(len(at), np.int64)
    for k in reversed(range(len(levels) - 1)):
        found += (levels[k][a + found] == levels[k][b + found]).astype(np.int64) << k
    shared[at] = found
    return shared


def _intervals(shared: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First slot, and slot after the last, of the interval around each ``at``."""
    depth, widest = shared[at], int(np.diff(np.flatnonzero(shared == 0)).max())
    least = [shared]
    while 1 << len(least) <= widest:
        half, last = 1 << len(least) - 1, least[-1]
        least.append(np.minimum(last, np.concatenate([last[half:], np.zeros(half, np.int64)])))
    low, high = at - 1, at + 1
    for k in reversed(range(len(least))):
        low = low - ((least[k][np.maximum(low - (1 << k) + 1, 0)] >= depth).astype(np.int64) << k)
        high = high + ((least[k][high] >= depth).astype(np.int64) << k)
    return low, high


def _squares(order: np.ndarray, slot: np.ndarray, shared: np.ndarray, least_periods: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of the squares that the next symbol does not continue."""
    n, ends = len(order), np.flatnonzero(shared == 0)
    # A run of so many periods has as many suffixes in its interval.
    at = np.flatnonzero(np.repeat(np.diff(ends) >= least_periods, np.diff(ends)))
    at = at[shared[at] > 0]
    if not len(at):
        return at, at
    low, high = _intervals(shared, at)
    wide = high - low >= least_periods
    at, low, high = at[wide], low[wide], high[wide]
    by_interval = np.argsort(low * (n + 1) + high, kind="stable")
    at, low, high = at[by_interval], low[by_interval], high[by_interval]
    opens = np.concatenate([[True], (low[1:] != low[:-1]) | (high[1:] != high[:-1])])[: len(at)]
    closes = np.concatenate([opens[1:], [True]])[: len(at)]
    # A child begins at each slot of the interval's depth, and one at its start.
    begin = np.concatenate([low[opens], at])
    end = np.concatenate([at[opens], np.where(closes, high, np.roll(at, -1))])
    low, high = np.concatenate([low[opens], low]), np.concatenate([high[opens], high])
    depth = shared[np.concatenate([at[opens], at])]
    by_size = np.lexsort((end - begin, high, low))
    low, high, begin, end, depth = (x[by_size] for x in (low, high, begin, end, depth))
    smaller = np.concatenate([(low[1:] == low[:-1]) & (high[1:] == high[:-1]), [False]])[: len(low)]
    low, high, begin, end, depth = (x[smaller] for x in (low, high, begin, end, depth))
    child = np.repeat(np.arange(len(begin)), end - begin)
    sizes = end - begin
    here = order[np.arange(len(child)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[child]]
    starts, periods = [], []
    for other in (here + depth[child], here - depth[child]):
        inside = (other >= 0) & (other < n)
        place, own = slot[np.where(inside, other, n)], child
        inside &= (place >= low[own]) & (place < high[own]) & ((place < begin[own]) | (place >= end[own]))
        starts.append(np.minimum(here, other)[inside])
        periods.append(depth[own][inside])
    return np.concatenate(starts), np.concatenate(periods)


def runs_of(symbols: np.ndarray, least_periods: int = LEAST_PERIODS, least_length: int = LEAST_WORDS) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start and period.

    ``period`` is the smallest one of the stretch, which holds at least
    ``least_periods`` (2 or more) periods and ``least_length`` symbols.
    """
    if not len(symbols):
        return np.empty((0, 3), np.int64)
    order, levels = _sorted_suffixes(symbols)
    start, period = _squares(order, levels[-1], _common_prefixes(order, levels), least_periods)
    end = start + 2 * period
    for k in reversed(range(len(levels) - 1)):
        before = start - (1 << k)
        equal = (before >= 0) & (levels[k][before] == levels[k][before + period])
        start = np.where(equal, before, start)
    enough = end - start >= np.maximum(least_length, least_periods * period)
    found = np.unique(np.stack([start, end - start, period], axis=1)[enough], axis=0)
    # Multiples of the smallest period give the same stretch again.
    same = (found[1:, :2] == found[:-1, :2]).all(axis=1)
    found = found[np.concatenate([[True], ~same])[: len(found)]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, only the first period of each run kept."""
    if not len(runs):
        return b" ".join(words)
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(gone)[:-1] == 0)])


def periodic_runs(documents: DataFrame, least_periods: int = LEAST_PERIODS, least_length: int = LEAST_WORDS) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``documents``.

    ``runs`` holds start (a word number from 0), length and period in words,
    by start and period.  ``collapsed`` is the text with single spaces in which each run
    keeps its first period only.  Null, empty and blank texts have no runs and
    an empty ``collapsed``; repeated rows each give a row.  Other columns are
    not read.  A task needs up to 400 bytes for each word of its longest text.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            for part in slices(texts, SLICE_BYTES):
                # Exactly the ASCII white space separates words.
                words = [texts[i].split() for i in part]
                sizes = np.array([len(w) for w in words])
                ends = np.cumsum(sizes)
                coded = pa.array([w for own in words for w in own], pa.binary()).dictionary_encode()
                symbols = coded.indices.to_numpy() + np.repeat(np.arange(len(words)), sizes) * len(coded.dictionary)
                runs = runs_of(symbols, least_periods, least_length)
                owner = np.searchsorted(ends, runs[:, 0], side="right")
                runs[:, 0] -= (ends - sizes)[owner]
                offsets = np.searchsorted(owner, np.arange(len(words) + 1)).astype(np.int32)
                kept = [_without_repeats(w, runs[a:b]) for w, a, b in zip(words, offsets, offsets[1:])]
                columns = [pa.array(runs[:, i]) for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.start, len(part)),
                        pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "runs", "collapsed"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(find, f"doc_id {kind}, runs {RUNS}, collapsed string")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document its number of runs, its strongest run and two digests.

    The strongest run has the most periods, fractions included; of equal ones the first
    counts.  ``runs_sha256`` covers all runs as lines ``start,length,period``
    and ``collapsed_sha256`` the text without repeated periods.
    """

    def stronger(best, run):
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    best = F.reduce("runs", F.lit(None).cast(RUNS.removeprefix("array<").removesuffix(">>") + ">"), stronger)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        periodic_runs(documents)
        .withColumn("best", best)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.*",
            F.floor(F.expr("best.length * 1000 div best.period")).alias("exponent_milli"),
            F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )
