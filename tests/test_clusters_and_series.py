"""Laws of the clustering analyses on the sf0.01 tables, and the wide series
table against its long form."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelscope.plans import clusters, reporting


def _check_fits(assignments, centroids, composition):
    fits = {}
    for r in assignments:
        fits.setdefault((r.k, r.date), []).append(r)
    cents = {}
    for r in centroids:
        cents.setdefault((r.k, r.date), {})[r.cluster] = r
    assert set(fits) == set(cents)
    for fit, pts in fits.items():
        cs = cents[fit]
        k = fit[0]
        assert len(cs) <= k
        # Sizes add up and centres are the means of their points.
        assert sum(c.size for c in cs.values()) == len(pts)
        for cl, c in cs.items():
            members = [p for p in pts if p.cluster == cl]
            assert c.size == len(members)
            assert c.center_x == pytest.approx(sum(p.x for p in members) / len(members))
            assert c.center_y == pytest.approx(sum(p.y for p in members) / len(members))
        # Clusters are numbered by ascending centre.
        order = sorted(cs, key=lambda cl: (cs[cl].center_x, cs[cl].center_y))
        assert order == sorted(cs)
        # No point is nearer another centre.
        cost = 0.0
        for p in pts:
            d = {cl: (p.x - c.center_x) ** 2 + (p.y - c.center_y) ** 2 for cl, c in cs.items()}
            assert d[p.cluster] <= min(d.values()) * (1 + 1e-9) + 1e-9
            cost += d[p.cluster]
        assert all(c.cost == pytest.approx(cost) for c in cs.values())
    shares = {}
    for r in composition:
        assert r.share == pytest.approx(r.members / r.cluster_size)
        shares.setdefault((r.k, r.date, r.cluster), []).append(r)
    for key, rows in shares.items():
        assert sum(r.share for r in rows) == pytest.approx(1.0)
        assert sum(r.members for r in rows) == cents[key[:2]][key[2]].size


def test_burden_clusters_laws(spark, sf001):
    a = clusters.burden_clusters(spark, sf001).collect()
    c = clusters.burden_cluster_centroids(spark, sf001).collect()
    m = clusters.burden_cluster_composition(spark, sf001).collect()
    assert {r.k for r in a} == {2, 3}
    _check_fits(a, c, m)


def test_development_clusters_laws(spark, sf001):
    a = clusters.development_clusters(spark, sf001).collect()
    c = clusters.development_cluster_centroids(spark, sf001).collect()
    m = clusters.development_cluster_composition(spark, sf001).collect()
    assert {r.k for r in a} == {3}
    _check_fits(a, c, m)


def test_cost_by_k_matches_its_points(spark, sf001):
    rows = clusters.kmeans_cost_by_k(spark, sf001).collect()
    assert [r.k for r in sorted(rows, key=lambda r: r.k)] == list(range(2, 9))
    assert len({r.points for r in rows}) == 1
    assert all(1 <= r.clusters <= r.k and r.cost >= 0 for r in rows)


def test_aligned_series_is_the_long_series_side_by_side(spark, sf001):
    wide = reporting.aligned_series(spark, sf001)
    members = [
        r.location
        for r in reporting.complete_reporters(spark, sf001).where(F.col("continent") == "Europe").collect()
    ]
    assert sorted(wide.columns[1:]) == sorted(members)
    long = {
        (r.location, r.date): r.excess_mortality
        for r in reporting.series_index(spark, sf001).where(F.col("location").isin(members)).collect()
    }
    rows = wide.collect()
    assert len(rows) == len({d for _, d in long})
    for r in rows:
        for name in members:
            assert r[name] == long[(name, r.date)]
