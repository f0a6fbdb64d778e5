"""Each analysis equals its SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import importlib

import duckdb
import pytest

from tests.conftest import sorted_rows

TABLES = ["country_days", "indicator_updates", "boundaries", "borders"]

# (module under panelscope.plans, analysis function, SQL constant)
CASES = [
    ("panel", "ingest_panel", "INGEST_PANEL_SQL"),
    ("panel", "panel_quarantine", "PANEL_QUARANTINE_SQL"),
    ("panel", "dataset_overview", "DATASET_OVERVIEW_SQL"),
    ("panel", "clean_panel", "CLEAN_PANEL_SQL"),
    ("panel", "duplicate_keys", "DUPLICATE_KEYS_SQL"),
    ("panel", "distinct_labels", "DISTINCT_LABELS_SQL"),
    ("panel", "sorted_head", "SORTED_HEAD_SQL"),
    ("panel", "iqr_fences", "IQR_FENCES_SQL"),
    ("panel", "iqr_outliers_all", "IQR_OUTLIERS_ALL_SQL"),
    ("leaderboards", "mortality_leaderboard", "MORTALITY_LEADERBOARD_SQL"),
    ("leaderboards", "mortality_board_changes", "MORTALITY_BOARD_CHANGES_SQL"),
    ("leaderboards", "mortality_endpoint_boards", "MORTALITY_ENDPOINT_BOARDS_SQL"),
    ("leaderboards", "case_rate_leaderboard", "CASE_RATE_LEADERBOARD_SQL"),
    ("leaderboards", "case_rate_board_changes", "CASE_RATE_BOARD_CHANGES_SQL"),
    ("leaderboards", "case_rate_endpoint_boards", "CASE_RATE_ENDPOINT_BOARDS_SQL"),
    ("leaderboards", "death_rate_leaderboard", "DEATH_RATE_LEADERBOARD_SQL"),
    ("leaderboards", "rank_movement", "RANK_MOVEMENT_SQL"),
    ("leaderboards", "board_change_labels", "BOARD_CHANGE_LABELS_SQL"),
    ("leaderboards", "export_leaderboard_frames", "EXPORT_LEADERBOARD_FRAMES_SQL"),
    ("leaderboards", "continent_mortality_leaders", "CONTINENT_MORTALITY_LEADERS_SQL"),
    ("reporting", "excess_report_dates", "EXCESS_REPORT_DATES_SQL"),
    ("reporting", "location_report_counts", "LOCATION_REPORT_COUNTS_SQL"),
    ("reporting", "date_report_coverage", "DATE_REPORT_COVERAGE_SQL"),
    ("reporting", "series_index", "SERIES_INDEX_SQL"),
    ("reporting", "complete_reporters", "COMPLETE_REPORTERS_SQL"),
    ("health", "health_risk_means", "HEALTH_RISK_MEANS_SQL"),
    ("health", "health_risk_profile", "HEALTH_RISK_PROFILE_SQL"),
    ("trends", "hospital_load", "HOSPITAL_LOAD_SQL"),
    ("trends", "hospital_load_change", "HOSPITAL_LOAD_CHANGE_SQL"),
    ("trends", "continent_daily_totals", "CONTINENT_DAILY_TOTALS_SQL"),
    ("trends", "continent_reproduction", "CONTINENT_REPRODUCTION_SQL"),
    ("trends", "continent_reproduction_change", "CONTINENT_REPRODUCTION_CHANGE_SQL"),
    ("trends", "weighted_continent_reproduction", "WEIGHTED_CONTINENT_REPRODUCTION_SQL"),
    ("trends", "location_period_change", "LOCATION_PERIOD_CHANGE_SQL"),
    ("correlations", "regional_comovement", "REGIONAL_COMOVEMENT_SQL"),
    ("correlations", "bordering_comovement", "BORDERING_COMOVEMENT_SQL"),
    ("correlations", "global_comovement", "GLOBAL_COMOVEMENT_SQL"),
    ("correlations", "testing_correlation", "TESTING_CORRELATION_SQL"),
    ("correlations", "testing_correlation_extremes", "TESTING_CORRELATION_EXTREMES_SQL"),
    ("correlations", "vaccination_correlation", "VACCINATION_CORRELATION_SQL"),
    ("correlations", "vaccination_correlation_extremes", "VACCINATION_CORRELATION_EXTREMES_SQL"),
    ("correlations", "feature_correlations", "FEATURE_CORRELATIONS_SQL"),
    ("correlations", "outcome_lags", "OUTCOME_LAGS_SQL"),
    ("findings", "findings_report", "FINDINGS_REPORT_SQL"),
    ("totals", "peak_periods", "PEAK_PERIODS_SQL"),
    ("totals", "rollup_reconciliation", "ROLLUP_RECONCILIATION_SQL"),
    ("totals", "weekly_situation", "WEEKLY_SITUATION_SQL"),
    ("totals", "carried_forward_panel", "CARRIED_FORWARD_PANEL_SQL"),
    ("maps", "boundary_dimension", "BOUNDARY_DIMENSION_SQL"),
    ("maps", "boundary_coverage", "BOUNDARY_COVERAGE_SQL"),
    ("maps", "world_case_frames", "WORLD_CASE_FRAMES_SQL"),
    ("maps", "regional_excess_frames", "REGIONAL_EXCESS_FRAMES_SQL"),
    ("maps", "continent_reproduction_frames", "CONTINENT_REPRODUCTION_FRAMES_SQL"),
    ("maps", "burden_scatter_frames", "BURDEN_SCATTER_FRAMES_SQL"),
    ("maps", "development_scatter_frames", "DEVELOPMENT_SCATTER_FRAMES_SQL"),
    ("revisions", "update_feed_dedupe", "UPDATE_FEED_DEDUPE_SQL"),
    ("revisions", "update_quarantine", "UPDATE_QUARANTINE_SQL"),
    ("revisions", "apply_indicator_updates", "APPLY_INDICATOR_UPDATES_SQL"),
    ("revisions", "refreshed_panel", "APPLY_INDICATOR_UPDATES_SQL"),
    ("revisions", "restated_leaderboard", "RESTATED_LEADERBOARD_SQL"),
    ("revisions", "panel_as_of", "PANEL_AS_OF_SQL"),
    ("revisions", "revision_activity", "REVISION_ACTIVITY_SQL"),
    ("revisions", "late_update_report", "LATE_UPDATE_REPORT_SQL"),
    ("revisions", "value_history", "VALUE_HISTORY_SQL"),
    ("countries", "countries_only_findings", "COUNTRIES_ONLY_FINDINGS_SQL"),
    ("countries", "outbreak_regions", "OUTBREAK_REGIONS_SQL"),
]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, sf001, duck, module, name, sql):
    mod = importlib.import_module(f"panelscope.plans.{module}")
    got = getattr(mod, name)(spark, sf001).collect()
    want = duck.execute(getattr(mod, sql)).fetchall()
    assert sorted_rows(got) == sorted_rows(want)


def test_analyses_read_a_materialised_keyed_panel(spark, sf001, capsys):
    from panelscope.plans import leaderboards, panel
    from panelscope.plans.base import KEYED_PANEL_CONF, KEYED_PANEL_SOURCE_CONF
    from panelscope.sources.sinks import job_output

    direct = leaderboards.mortality_leaderboard(spark, sf001).collect()
    panel.ingest_panel(spark, sf001)
    spark.conf.set(KEYED_PANEL_CONF, job_output(spark, "ingest_panel", sf001))
    spark.conf.set(KEYED_PANEL_SOURCE_CONF, sf001)
    try:
        stored = leaderboards.mortality_leaderboard(spark, sf001)
        stored.explain("formatted")
        plan = capsys.readouterr().out
        # The study window prunes date partitions instead of filtering rows.
        assert "PartitionFilters: [isnotnull(date" in plan
        assert sorted_rows(stored.collect()) == sorted_rows(direct)
    finally:
        spark.conf.unset(KEYED_PANEL_CONF)
