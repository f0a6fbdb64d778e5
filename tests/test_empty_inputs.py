"""Analyses on tables with the right schemas and no rows return empty results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from panelscope.plans import clusters, correlations, health, leaderboards, maps, panel, revisions, trends

TABLES = ["country_days", "indicator_updates", "boundaries", "borders"]

ANALYSES = [
    panel.clean_panel,
    panel.iqr_fences,
    leaderboards.export_leaderboard_frames,
    leaderboards.mortality_board_changes,
    trends.continent_reproduction_change,
    correlations.regional_comovement,
    correlations.outcome_lags,
    health.health_risk_regression,
    maps.world_case_frames,
    clusters.burden_clusters,
    clusters.development_cluster_centroids,
    clusters.kmeans_cost_by_k,
    clusters.density_clusters,
    revisions.apply_indicator_updates,
]


@pytest.fixture(scope="module")
def empty_tables(sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty-tables")
    for t in TABLES:
        table = pq.read_table(os.path.join(sf0001, f"{t}.parquet"))
        pq.write_table(table.slice(0, 0), folder / f"{t}.parquet")
    return str(folder)


@pytest.mark.parametrize("fn", ANALYSES, ids=[f.__name__ for f in ANALYSES])
def test_empty_tables_give_empty_results(spark, empty_tables, fn):
    out = fn(spark, empty_tables)
    rows = out.collect()
    if fn is trends.continent_reproduction_change:
        # One row per continent, with no values to compare.
        assert all(r.first_value is None and r.pct_change is None for r in rows)
    else:
        assert rows == []
