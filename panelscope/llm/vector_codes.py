"""Compressing vectors to one byte for each of their parts.

Components become whole numbers, so that every distance and mean is exact.
A vector is cut into parts, and each part is coded by the number of the nearest entry of
a codebook for its position.  The codebooks start as the parts of
the first vectors and are refined by rounds of assignment and averaging.

The nearest entry is found through a grid.  A part falls into a coarse cell;
an entry whose least distance to the cell's box exceeds the greatest distance
of another one can never be nearest in it.  The entries that remain are
worked out once for a cell and remembered, and only those are measured exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscope.llm.tables import broadcast_if_small, read_table, stored

PARTS, ENTRIES, ROUNDS = 16, 64, 2
STEPS_PER_UNIT = 256
# Components beyond this many steps count as this many: squares then fit 64 bits.
MOST_STEPS = 1 << 26
# A part's cells are forgotten once there are so many.
REMEMBERED_CELLS = 1 << 16
# Numbers held at once while boxes or parts are compared with entries.
HELD = 1 << 21


def usable_vectors(df: DataFrame) -> DataFrame:
    """``df`` without vectors that are null or hold a null or non-finite component."""
    return df.where(F.forall(F.col("embedding").cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def in_steps(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of ``width`` components as whole steps, rounded down."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return np.clip(np.floor(flat * STEPS_PER_UNIT), -MOST_STEPS, MOST_STEPS).astype(np.int64)


class NearestEntry:
    """Finds the nearest of ``entries`` for rows of whole numbers."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        # Cells about as wide as the entries spread: few enough to meet again.
        self.shift = max(0, int(np.log2(max(1.0, float(entries.std(axis=0).mean())))))
        self.near: dict[bytes, np.ndarray] = {}

    def _remember(self, cells: np.ndarray) -> None:
        """Works out which entries can be nearest somewhere in the cells' boxes."""
        if len(self.near) > REMEMBERED_CELLS:
            self.near.clear()
        at_once = max(1, HELD // self.entries.size)
        for first in range(0, len(cells), at_once):
            part = cells[first : first + at_once]
            below = (part << self.shift)[:, None] - self.entries
            above = -below - ((1 << self.shift) - 1)
            least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
            greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
            possible = least <= greatest.min(axis=1)[:, None]
            for cell, row in zip(part, possible):
                self.near[cell.tobytes()] = np.flatnonzero(row)

    def find(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each row's nearest entry, ties to the smaller number."""
        cells = np.ascontiguousarray(parts >> self.shift)
        keys = cells.view(np.dtype((np.void, cells.dtype.itemsize * cells.shape[1]))).ravel()
        _, first, cell = np.unique(keys, return_index=True, return_inverse=True)
        names = [cells[i].tobytes() for i in first]
        unknown = [i for i, name in zip(first, names) if name not in self.near]
        if len(unknown):
            self._remember(cells[unknown])
            if not all(name in self.near for name in names):
                self._remember(cells[first])
        near = [self.near[name] for name in names]
        sizes = np.array([len(n) for n in near])
        near, starts = np.concatenate(near), np.cumsum(sizes) - sizes
        found, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        at_once = max(1, HELD // self.entries.size)
        for low in range(0, len(parts), at_once):
            rows, own = parts[low : low + at_once], cell[low : low + at_once]
            counts = sizes[own]
            begin = np.cumsum(counts) - counts
            row = np.repeat(np.arange(len(rows)), counts)
            entry = near[np.arange(len(row)) - begin[row] + starts[own][row]]
            away = ((rows[row] - self.entries[entry]) ** 2).sum(axis=1)
            least = np.minimum.reduceat(away, begin)
            best = np.flatnonzero(away == least[row])
            best = best[np.unique(row[best], return_index=True)[1]]
            found[low : low + at_once], distance[low : low + at_once] = entry[best], least
        return found, distance


def _parts(width: int, parts: int) -> list[slice]:
    """Consecutive parts of equal width; the first ones are wider by one if need be."""
    sizes = [width // parts + (i < width % parts) for i in range(parts)]
    return [slice(sum(sizes[:i]), sum(sizes[: i + 1])) for i in range(parts) if sizes[i]]


def _averaged(vectors: DataFrame, codebooks: list[np.ndarray], cuts: list[slice], width: int) -> list[np.ndarray]:
    """Each entry as the mean, rounded down, of the parts nearest to it."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntry(book) for book in codebooks]
        totals, members = [np.zeros_like(book) for book in codebooks], np.zeros((len(cuts), len(codebooks[0])), np.int64)
        for batch in batches:
            steps = in_steps(batch.column("embedding"), width)
            for i, (cut, finder) in enumerate(zip(cuts, finders)):
                code, _ = finder.find(steps[:, cut])
                np.add.at(totals[i], code, steps[:, cut])
                members[i] += np.bincount(code, minlength=len(members[i]))
        for i, (total, n) in enumerate(zip(totals, members)):
            used = np.flatnonzero(n)
            entry, at = np.repeat(used, total.shape[1]), np.tile(np.arange(total.shape[1]), len(used))
            columns = [np.full(len(entry), i), entry, at, total[used].ravel(), n[entry]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "at", "total", "members"])

    sums = vectors.select("embedding").mapInArrow(add_up, "part long, entry long, at long, total long, members long")
    books = [book.copy() for book in codebooks]
    # One row for each component of the codebooks, whatever the number of vectors.
    for row in sums.groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("members").alias("members")).collect():
        books[row.part][row.entry, row.at] = row.total // row.members
    return books


def compressed(
    df: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, list[np.ndarray]]:
    """``vec_id, label, code, error`` of the usable vectors, and the codebooks.

    ``code`` has one byte a part, ``error`` is the squared distance between
    the vector and what its code stands for, in steps of 1/256.  At most 256 ``entries``.  The
    vector with the smallest id sets the width; vectors of another width, and
    empty ones, have a null code and error.  Repeated rows each get a code; a null id is last in order.
    ``df`` is read once for each round and twice more, so store the result of a long plan first.
    """
    vectors = usable_vectors(df).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    order = [F.col("vec_id").asc_nulls_last(), "embedding"]
    leader = vectors.where(F.size("embedding") > 0).orderBy(*order).select(F.size("embedding").alias("width")).first()
    width = leader.width if leader else 1
    fitting = vectors.where(F.size("embedding") == width)
    cuts = _parts(width, parts)
    start = [r.embedding for r in fitting.orderBy(*order).limit(entries).collect()]
    steps = in_steps(pa.array(start, pa.list_(pa.float64())), width)
    codebooks = [steps[:, cut] for cut in cuts]
    for _ in range(rounds if start else 0):
        codebooks = _averaged(fitting, codebooks, cuts, width)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finders = [NearestEntry(book) for book in codebooks] if start else []
        for batch in batches:
            own = pa.compute.equal(pa.compute.list_value_length(batch.column("embedding")), width)
            steps = in_steps(batch.column("embedding").filter(own), width)
            code, error = np.zeros((len(steps), len(cuts)), np.uint8), np.zeros(len(steps), np.int64)
            for i, (cut, finder) in enumerate(zip(cuts, finders)):
                if len(steps):
                    code[:, i], distance = finder.find(steps[:, cut])
                    error += distance
            place = pa.array(np.where(own, np.cumsum(own) - 1, 0), mask=~np.asarray(own))
            coded = pa.array([row.tobytes() for row in code], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), coded.take(place), pa.array(error).take(place)],
                ["vec_id", "label", "code", "error"],
            )

    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    codes = vectors.mapInArrow(encode, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code binary, error long")
    return codes, codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the stored vectors, their errors, and a digest of the codebooks."""
    codes, codebooks = compressed(read_table(spark, data_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("__label")).agg(F.sum("error").alias("label_error"))
    return codes.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("__label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
