import numpy as np

from panelscope.llm import nearest_vectors
from panelscope.llm.nearest_vectors import nearest, usable_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(vectors, queries, k):
    out = []
    for q in queries:
        scored = sorted((-float((vectors[q] * v).sum()), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_equals_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "BLOCK_BYTES", 90 * 16 * 8)
    rng = np.random.default_rng(3)
    plain = rng.normal(size=(400, 16)).astype(np.float32)
    plain[100:250] = plain[7]  # a large group of equal vectors: ties everywhere
    plain[:, 3] *= 50
    vectors = {i: v.astype(float) for i, v in enumerate(plain)}
    df = usable_vectors(spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(plain)], SCHEMA))
    got = sorted(map(tuple, nearest(df, df.where("vec_id % 20 = 0"), k=5).collect()))
    want = brute_force(vectors, range(0, 400, 20), 5)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.allclose([g[3] for g in got], [w[3] for w in want], rtol=1e-12)


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0], 1),
        (1, [0.5, 0.5], 1),
        (1, [0.5, 0.5], 1),
        (2, [0.0, 0.0], 1),
        (3, None, 1),
        (4, [1.0, None], 1),
        (5, [nan, 1.0], 1),
        (6, [inf, 1.0], 1),
        (None, [1.0, 1.0], 1),
        (7, [], 1),
        (8, [1.0, 2.0, 3.0], 1),
        (9, [-1.0, 0.0], None),
    ]
    df = usable_vectors(spark.createDataFrame(rows, SCHEMA))
    got = sorted(map(tuple, nearest(df, df.where("vec_id = 0")).collect()))
    assert got == [(0, 1, 1, 0.5), (0, 2, 9, -1.0)]
    assert nearest(df.limit(0), df.limit(0)).count() == 0
