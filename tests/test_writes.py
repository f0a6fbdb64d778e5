"""Jobs that write: one folder per date, and a rerun replaces its output."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from panelscope.plans import leaderboards, maps, panel
from panelscope.sources.sinks import job_output, published_folder


def _date_folders(path: str) -> set[str]:
    local = path.removeprefix("file:")
    return {d for d in os.listdir(local) if d.startswith("date=")}


def test_ingest_rerun_replaces_output(spark, sf0001):
    first = panel.ingest_panel(spark, sf0001).count()
    again = panel.ingest_panel(spark, sf0001)
    assert again.count() == first
    assert again.groupBy("location", "date").count().where(F.col("count") > 1).count() == 0
    (release,) = os.listdir(job_output(spark, "ingest_panel", sf0001, "panel").removeprefix("file:"))
    folders = _date_folders(job_output(spark, "ingest_panel", sf0001, "panel", release))
    assert len(folders) == again.select("date").distinct().count()


def test_frames_are_written_one_folder_per_date(spark, sf0001):
    frames = maps.world_case_frames(spark, sf0001)
    n, dates = frames.count(), frames.select("date").distinct().count()
    assert maps.world_case_frames(spark, sf0001).count() == n
    folders = _date_folders(published_folder(spark, job_output(spark, "world_case_frames", sf0001)))
    assert len(folders) == dates


def test_leaderboard_export_has_one_path_per_metric(spark, sf0001):
    rows = leaderboards.export_leaderboard_frames(spark, sf0001)
    n = rows.count()
    rows = leaderboards.export_leaderboard_frames(spark, sf0001)
    assert rows.count() == n
    for metric in ["mortality", "total_cases_per_million", "total_deaths_per_million"]:
        assert _date_folders(leaderboards.metric_frames_path(spark, sf0001, metric))
    assert rows.groupBy("metric", "date", "rank").count().where(F.col("count") > 1).count() == 0


def test_incremental_upsert_equals_one_full_run(spark, sf0001, tmp_path):
    import shutil

    import pyarrow.parquet as pq

    from panelscope.plans import revisions
    from tests.conftest import sorted_rows

    data = tmp_path / "tables"
    data.mkdir()
    shutil.copy(os.path.join(sf0001, "country_days.parquet"), data / "country_days.parquet")
    feed = pq.read_table(os.path.join(sf0001, "indicator_updates.parquet"))
    # The first delivery holds the first half of the feed; the rest arrives later.
    pq.write_table(feed.slice(0, feed.num_rows // 2), data / "indicator_updates.parquet")
    revisions.apply_indicator_updates(spark, str(data)).count()
    pq.write_table(feed, data / "indicator_updates.parquet")
    spark.catalog.clearCache()
    got = revisions.apply_indicator_updates(spark, str(data)).collect()
    again = revisions.apply_indicator_updates(spark, str(data)).collect()
    want = revisions.refreshed_panel(spark, sf0001).collect()
    assert sorted_rows(got) == sorted_rows(want)
    assert sorted_rows(again) == sorted_rows(want)
