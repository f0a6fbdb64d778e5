import hashlib
import math
import random

import numpy as np
import pytest

from panelscope.llm import vector_codes
from panelscope.llm.vector_codes import NearestEntry, compressed, embedding_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, parts=16, entries=64, rounds=2):
    """Every part compared with every entry, in whole numbers of any size."""
    kept = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in rows}
    size = len(next(iter(kept.values()))) // parts
    cut = {i: [tuple(v[p * size : (p + 1) * size]) for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), n) for n, e in enumerate(books[p]))

    for _ in range(rounds):
        found = []
        for p in range(parts):
            own = [[] for _ in books[p]]
            for v in cut.values():
                own[nearest(p, v[p])[1]].append(v[p])
            found.append([tuple(sum(c) // len(c) for c in zip(*m)) if m else e for m, e in zip(own, books[p])])
        books = found
    codes = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut.items()}
    flat = ",".join(str(x) for book in books for e in book for x in e)
    return {i: ("".join(f"{n:02x}" for _, n in c), sum(d for d, _ in c)) for i, c in codes.items()}, flat


@pytest.mark.parametrize("n, width", [(700, 64), (40, 16), (300, 48)])
def test_equals_brute_force(spark, tmp_path, n, width):
    rng = random.Random(n)
    center = [[rng.gauss(0, 0.3) for _ in range(width)] for _ in range(9)]
    rows = [(3 * i - 50, [rng.choice([x, x + rng.gauss(0, 0.1)]) for x in center[i % 9]], rng.choice([None, 1, 2])) for i in range(n)]
    rng.shuffle(rows)
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, books = expected(rows)
    sums = {k: sum(codes[i][1] for i, _, label in rows if label == k) for k in (None, 1, 2)}
    got = sorted(map(tuple, embedding_codes(spark, str(tmp_path)).collect()))
    digest = hashlib.sha256(books.encode()).hexdigest()
    assert got == sorted((i, *codes[i], sums[label], digest) for i, _, label in rows)


def test_finds_the_nearest_entry_with_any_cells(monkeypatch):
    monkeypatch.setattr(vector_codes, "REMEMBERED_CELLS", 20)
    monkeypatch.setattr(vector_codes, "HELD", 500)
    rng = np.random.default_rng(2)
    for scale in (1, 30, 5000):
        entries = rng.integers(-scale, scale + 1, (64, 3))
        finder = NearestEntry(entries)
        for _ in range(4):
            parts = rng.integers(-3 * scale, 3 * scale + 1, (200, 3))
            away = ((parts[:, None] - entries) ** 2).sum(axis=2)
            code, distance = finder.find(parts)
            assert (code == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5] * 4, 1), (1, [0.5] * 4, 1), (None, [1e30, -1e30, 0.0, 0.0], None), (3, [1.0], 1), (4, [], 1)]
    gone = [(5, None, 1), (6, [nan] * 4, 1), (7, [inf] * 4, 1), (8, [None, 1.0, 1.0, 1.0], None)]
    df = spark.createDataFrame(rows + gone, SCHEMA)
    codes, books = compressed(df.selectExpr("*", "1 as code", "2 as error"), parts=3)
    got = sorted(((r.vec_id, r.code, r.error) for r in codes.collect()), key=str)
    assert got == [(1, b"\0\0\0", 0), (1, b"\0\0\0", 0), (3, None, None), (4, None, None), (None, b"\2\2\2", 0)]
    assert [b.shape for b in books] == [(3, 2), (3, 1), (3, 1)]
    assert compressed(df.limit(0))[0].count() == 0
