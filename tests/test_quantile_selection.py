"""Exact quantiles by narrowing, against sorting.  The values are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelscope.operators import outliers


@pytest.mark.parametrize("accuracy", [20, 10000])
def test_equals_sorting(spark, monkeypatch, accuracy):
    monkeypatch.setattr(outliers, "FEW_ROWS", 40)
    rng = np.random.default_rng(4)
    n = 20_000
    columns = {
        "plain": rng.normal(size=n),
        "mostly_zero": np.where(rng.random(n) < 0.7, 0.0, rng.exponential(size=n) - 0.3),
        "two_values": rng.integers(0, 2, n).astype(float),
        "wide": np.exp(rng.normal(size=n) * 100),
        "one": np.full(n, 3.5),
        "few": np.where(np.arange(n) < 7, np.arange(n), np.nan),
        "none": np.full(n, np.nan),
    }
    rows = [[None if math.isnan(v) else float(v) for v in r] for r in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).cache()
    probs = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = {(r.feature, r.p): r.value for r in outliers.exact_quantiles(df, list(columns), probs, accuracy).collect()}
    want = {}
    for name, values in columns.items():
        values = np.sort(values[~np.isnan(values)])
        want |= {(name, p): values[max(1, math.ceil(round(p * len(values), 9))) - 1] for p in probs if len(values)}
    assert got == want


def test_estimates_to_merge_stay_small(spark, monkeypatch):
    """The one task that merges them reads an estimate of every partition."""
    used = []
    edges = outliers._edges
    monkeypatch.setattr(outliers, "_edges", lambda df, brackets, accuracy: used.append(accuracy) or edges(df, brackets, accuracy))
    df = spark.range(30_000).selectExpr("CAST(id AS double) AS v")
    assert outliers.exact_quantiles(df, ["v"], [0.25]).first().value == 7499.0
    assert used and max(used) <= 1000
