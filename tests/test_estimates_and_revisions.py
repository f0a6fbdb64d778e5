"""Estimated statistics against exact ones, and revision-feed rules."""

from __future__ import annotations

import bisect
import datetime as dt
import math

from pyspark.sql import functions as F

from panelscope.operators.density import NOISE, grid_density_clusters
from panelscope.plans import panel as panel_plans
from panelscope.plans.base import clean_base, countries, keyed
from panelscope.operators.cleaning import is_reported


def _within_rank(values: list[float], estimate: float, p: float, slack: float) -> bool:
    """True when some position of ``estimate`` in the sorted values lies within
    ``slack`` of the exact discrete quantile position ceil(p * n)."""
    values = sorted(values)
    n = len(values)
    lo = bisect.bisect_left(values, estimate) + 1
    hi = bisect.bisect_right(values, estimate)
    if lo > hi:
        return False
    target = max(1, math.ceil(p * n))
    return not (hi < target - slack or lo > target + slack)


def test_approx_fences_within_rank_error(spark, sf001):
    base = clean_base(spark, sf001)
    values = [r.new_cases for r in base.select("new_cases").collect()]
    rows = panel_plans.approx_iqr_outliers(spark, sf001).collect()
    assert len(rows) == len(values)
    lower, upper = rows[0].lower, rows[0].upper
    iqr = (upper - lower) / 4.0
    q1, q3 = lower + 1.5 * iqr, upper - 1.5 * iqr
    slack = 0.01 * len(values)
    assert _within_rank(values, q1, 0.25, slack)
    assert _within_rank(values, q3, 0.75, slack)
    assert all(r.outlier == (r.new_cases < r.lower or r.new_cases > r.upper) for r in rows)


def test_approx_continent_quantiles_within_rank_error(spark, sf001):
    base = countries(clean_base(spark, sf001))
    rows = panel_plans.approx_continent_quantiles(spark, sf001).collect()
    assert rows
    for r in rows:
        vals = [
            v[0] for v in base.where((F.col("continent") == r.continent) & (F.col(r.measure) != 0))
            .select(r.measure).collect()
        ]
        assert r.n == len(vals)
        for p, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _within_rank(vals, est, p, 0.01 * len(vals))


def test_approx_reporting_locations_within_ten_percent(spark, sf001):
    panel = keyed(spark, sf001).panel
    exact = {
        r.date: (r.n, r.rows)
        for r in panel.groupBy("date").agg(
            F.countDistinct(F.when(is_reported("new_cases"), F.col("location"))).alias("n"),
            F.count(F.lit(1)).alias("rows"),
        ).collect()
    }
    got = {r.date: (r.locations_estimate, r.rows) for r in panel_plans.approx_reporting_locations(spark, sf001).collect()}
    assert set(got) == set(exact)
    for d, (n, rows) in exact.items():
        est, est_rows = got[d]
        assert est_rows == rows
        assert (est == 0) if n == 0 else abs(est - n) <= 0.1 * n


def _feed(spark, rows):
    return spark.createDataFrame(
        rows, "iso_code string, date date, indicator string, value double, published_at timestamp, update_id long"
    )


T0 = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)


def _brute_force_grid(points, eps, min_points):
    """Direct single-machine statement of the grid density rule, for checking."""
    n = len(points)
    mx = sum(p[0] for p in points) / n
    my = sum(p[1] for p in points) / n
    sx = math.sqrt(sum((p[0] - mx) ** 2 for p in points) / n)
    sy = math.sqrt(sum((p[1] - my) ** 2 for p in points) / n)
    side = eps / math.sqrt(2)
    cell = [
        (math.floor(((x - mx) / sx if sx else 0.0) / side), math.floor(((y - my) / sy if sy else 0.0) / side))
        for x, y in points
    ]
    counts = {}
    for c in cell:
        counts[c] = counts.get(c, 0) + 1
    dense = {c for c, k in counts.items() if k >= min_points}
    comp = {}
    for c in sorted(dense):
        if c in comp:
            continue
        stack, comp[c] = [c], c
        while stack:
            cx, cy = stack.pop()
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    nb = (cx + dx, cy + dy)
                    if nb in dense and nb not in comp:
                        comp[nb] = c
                        stack.append(nb)
    groups = []
    for c in cell:
        if c in dense:
            groups.append(("core", comp[c]))
        else:
            near = [comp[(c[0] + dx, c[1] + dy)] for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (c[0] + dx, c[1] + dy) in dense]
            groups.append(("border", near) if near else ("noise", None))
    return groups


def test_grid_density_matches_brute_force(spark):
    # Made-up points: two tight groups, a thin bridge-free gap and a far outlier.
    pts = [(0.0, 0.0), (0.1, 0.0), (0.0, 0.1), (0.1, 0.1), (0.05, 0.05),
           (5.0, 5.0), (5.1, 5.0), (5.0, 5.1), (5.05, 5.05),
           (2.5, 2.5), (20.0, -3.0), (0.3, 0.2)]
    df = spark.createDataFrame(
        [(dt.date(2021, 1, 1), f"L{i}", x, y) for i, (x, y) in enumerate(pts)],
        "date date, location string, x double, y double",
    )
    got = {r.location: (r.cluster, r.core) for r in grid_density_clusters(df, ["date"], eps=0.3, min_points=3).collect()}
    want = _brute_force_grid(pts, 0.3, 3)
    for i, (kind, _) in enumerate(want):
        cluster, core = got[f"L{i}"]
        assert core == (kind == "core")
        assert (cluster == NOISE) == (kind == "noise")
    # Points of one dense component share one cluster number.
    comps = {}
    for i, (kind, comp) in enumerate(want):
        if kind == "core":
            comps.setdefault(comp, set()).add(got[f"L{i}"][0])
    assert all(len(v) == 1 for v in comps.values())
    assert len({next(iter(v)) for v in comps.values()}) == len(comps)
