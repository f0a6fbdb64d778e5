"""Strong correlations without forming all pairs.  The series are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from panelscope.operators.correlation import near_pairs, pair_correlations, pairs_above, standardized_series, strong_pairs

SERIES = "location string, series array<double>"


def made_up_series(length, n=240):
    """Smooth series around a few shapes, one shape held by a third of them, and odd ones."""
    rng = np.random.default_rng(length)
    shapes = rng.normal(size=(25, length)).cumsum(axis=1)
    rows = shapes[np.where(rng.random(n) < 0.33, 0, rng.integers(0, 25, n))] * rng.uniform(0.1, 50, (n, 1))
    rows += rng.normal(size=(n, length)) * np.abs(rows).mean(axis=1)[:, None] * rng.choice([0, 0.1, 0.6], (n, 1))
    rows[:3] = 7.0
    return [(f"place {i}", r.tolist()) for i, r in enumerate(rows)]


@pytest.mark.parametrize("length", [1, 2, 3, 4, 5, 9, 40])
@pytest.mark.parametrize("threshold", [0.8, 0.97])
def test_same_pairs_as_comparing_all(spark, length, threshold):
    df = spark.createDataFrame(made_up_series(length), SERIES)
    want = {(r.entity_a, r.entity_b): r.r for r in strong_pairs(pair_correlations(df, 240), threshold).collect()}
    rows = pairs_above(df, threshold, block_size=20).collect()
    got = {(r.entity_a, r.entity_b): r.r for r in rows}
    assert len(rows) == len(got) and got == pytest.approx(want)


def test_most_pairs_are_never_formed(spark):
    rng = np.random.default_rng(3)
    rows = [(f"place {i}", np.cos(np.arange(30) * 2 * np.pi / 30 * rng.integers(1, 3) + rng.uniform(0, 7)).tolist()) for i in range(400)]
    z = standardized_series(spark.createDataFrame(rows, SERIES))
    assert near_pairs(z, 0.2, 512).count() < 0.1 * 400 * 399 / 2
