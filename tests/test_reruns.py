"""Reruns over changed inputs give what a first run would give.

The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelscope.operators import clustering, outliers
from panelscope.plans import panel, revisions
from panelscope.plans.clusters import development_clusters
from panelscope.spec import MEASURE_COLUMNS, RAW_PANEL_SCHEMA, UPDATES_SCHEMA


def write_panel(spark, folder, keys):
    rows = [
        {"iso_code": c, "location": p, "continent": "Asia", "date": d} | {m: float(i + 1) for m in MEASURE_COLUMNS}
        for i, (c, p, d) in enumerate(keys)
    ]
    spark.createDataFrame(rows, RAW_PANEL_SCHEMA).write.mode("overwrite").parquet(f"{folder}/country_days.parquet")


def write_feed(spark, folder, updates):
    when = dt.datetime(2021, 2, 1)
    rows = [(i, c, None, d, "new_cases", v, when + dt.timedelta(days=day), "api_push") for i, c, d, v, day in updates]
    spark.createDataFrame(rows, UPDATES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/indicator_updates.parquet")


def refreshed(spark, folder):
    spark.catalog.clearCache()
    rows = revisions.apply_indicator_updates(spark, folder).select("location", "date", "new_cases").collect()
    return sorted((r.location, r.date.isoformat(), r.new_cases) for r in rows)


def test_late_ids_new_panel_rows_and_second_codes(spark, tmp_path):
    folder = str(tmp_path)
    day1, day2 = "2021-01-01", "2021-01-02"
    write_panel(spark, folder, [("AAA", "A", day1), ("BBB", "B", day1)])
    write_feed(spark, folder, [(10, "AAA", day1, 100.0, 1), (11, "CCC", day1, 7.0, 1)])
    assert refreshed(spark, folder) == [("A", day1, 100.0), ("B", day1, 2.0)]
    # An update with a lower id arrives later.
    feed = [(10, "AAA", day1, 100.0, 1), (11, "CCC", day1, 7.0, 1), (5, "BBB", day1, 50.0, 1)]
    write_feed(spark, folder, feed)
    assert refreshed(spark, folder) == [("A", day1, 100.0), ("B", day1, 50.0)]
    # The panel gains a location that an earlier update names, and a second code of A.
    write_panel(spark, folder, [("AAA", "A", day1), ("BBB", "B", day1), ("CCC", "C", day1), ("AA2", "A", day2)])
    assert refreshed(spark, folder) == [("A", day1, 100.0), ("A", day2, 4.0), ("B", day1, 50.0), ("C", day1, 7.0)]
    write_feed(spark, folder, [*feed, (12, "AA2", day1, 1.0, 2)])
    assert refreshed(spark, folder)[:2] == [("A", day1, 100.0), ("A", day2, 4.0)]


def test_one_day_panel_has_one_fit(spark, tmp_path):
    write_panel(spark, str(tmp_path), [(f"A{i}", f"P{i}", "2021-01-31") for i in range(6)])
    found = development_clusters(spark, str(tmp_path))
    assert found.count() == 6


def test_kmeans_continues_until_stable(spark):
    points = spark.range(400).select((F.rand(1) * 10).alias("x"), (F.rand(2) * 10).alias("y"))
    a = clustering.kmeans_assign(points, 5).toPandas()
    centres = a.groupby("prediction")[["x", "y"]].mean()
    distance = [((a[["x", "y"]] - c) ** 2).sum(axis=1) for c in centres.to_numpy()]
    nearest = [min(range(len(distance)), key=lambda k: distance[k][i]) for i in range(len(a))]
    assert [centres.index[k] for k in nearest] == a["prediction"].tolist()


def test_poor_estimates_only_take_more_steps(spark, monkeypatch):
    """Edges that lie on either side of the target, or nowhere near it."""
    df = spark.range(1, 1001).select(F.col("id").cast("double").alias("v"))
    monkeypatch.setattr(outliers, "FEW_ROWS", 3)
    real, calls = outliers._edges, []

    def poor(df, brackets, accuracy):
        calls.append(1)
        wrong = [(900.0, 950.0), (2.0, 3.0), (3.0, 3.0)]
        return [wrong[len(calls) - 1] for _ in brackets] if len(calls) <= 3 else real(df, brackets, accuracy)

    monkeypatch.setattr(outliers, "_edges", poor)
    assert [r["value"] for r in outliers.exact_quantiles(df, ["v"], [0.25]).collect()] == [250.0]
    assert len(calls) > 3


def test_clean_check_raises(spark):
    rows = spark.createDataFrame([("a", dt.date(2021, 1, 1), 1.0)], "location string, date date, v double")
    panel.check_clean(rows)
    with pytest.raises(ValueError, match="repeated"):
        panel.check_clean(rows.union(rows))
    with pytest.raises(ValueError, match="null or NaN"):
        panel.check_clean(rows.withColumn("v", F.lit(float("nan"))))


def test_overview_prints_schema_and_rows(spark, tmp_path, capsys):
    write_panel(spark, str(tmp_path), [("AAA", "A", "2021-01-01")])
    panel.dataset_overview(spark, str(tmp_path))
    printed = capsys.readouterr().out
    assert "new_cases: double" in printed and "AAA" in printed
