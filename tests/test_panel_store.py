"""The stored keyed panel follows its input day by day; releases survive a stop.

The rows are made up for the tests.
"""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from panelscope.operators.keyed import keyed_panel
from panelscope.plans import panel_store
from panelscope.sources.sinks import publish_partitioned, published_folder, read_partitioned
from panelscope.spec import RAW_PANEL_SCHEMA
from tests.conftest import sorted_rows

DAYS = [f"2021-01-0{d}" for d in range(1, 5)]


def delivered(spark, rows):
    return spark.createDataFrame(
        [{"iso_code": p[:3], "location": p, "date": d, "new_cases": v, "total_cases": t} for p, d, v, t in rows],
        RAW_PANEL_SCHEMA,
    )


def keyed_days(monkeypatch):
    """Records the days of the rows that are keyed from now on."""
    seen, real = [], panel_store.keyed_panel

    def recorded(raw):
        seen.append(sorted({r.date for r in raw.select("date").collect()}, key=str))
        return real(raw)

    monkeypatch.setattr(panel_store, "keyed_panel", recorded)
    return seen


def test_only_changed_days_are_keyed(spark, tmp_path, monkeypatch):
    seen, root = keyed_days(monkeypatch), str(tmp_path / "store")
    base = [(p, d, 1.0, 2.0) for p in ("Aland", "Bland") for d in DAYS] + [("Aland", " bad", 1.0, None), ("Aland", "", 1.0, None)]
    steps = [
        (base, ["", " bad", *DAYS]),
        (base, None),
        # A changed value, a repeated row and a second version of a key.
        ([*base[1:], ("Aland", DAYS[0], 5.0, 2.0)], [DAYS[0]]),
        ([*base, base[5]], [DAYS[0], DAYS[1]]),
        ([*base, ("Bland", DAYS[2], None, 2.0)], [DAYS[1], DAYS[2]]),
        # Days and invalid rows that come and go.
        ([r for r in base if r[1] not in (DAYS[3], "")], [" bad", DAYS[2]]),
        ([("Cland", "2021-02-01", 1.0, 1.0)], ["2021-02-01"]),
        ([], []),
        (base, ["", " bad", *DAYS]),
    ]
    for rows, days in steps:
        raw, before = delivered(spark, rows), len(seen)
        got, want = panel_store.refresh_store(spark, raw, root), keyed_panel(raw)
        assert sorted_rows(got.panel.collect()) == sorted_rows(want.panel.collect())
        assert sorted_rows(got.quarantine.collect()) == sorted_rows(want.quarantine.collect())
        assert seen[before:] == ([] if days is None else [days])


def test_rows_that_differ_in_the_place_of_a_null_conflict(spark):
    found = keyed_panel(delivered(spark, [("Aland", DAYS[0], 5.0, None), ("Aland", DAYS[0], None, 5.0)]))
    assert found.panel.count() == 0 and found.quarantine.count() == 2


def test_a_stop_while_writing_keeps_the_old_release(spark, tmp_path):
    path = str(tmp_path / "frames")
    rows = spark.range(10).select(F.col("id"), F.expr("date'2021-01-01' + cast(id % 3 as int)").alias("date"))
    first = publish_partitioned(rows, path)
    fails = F.when(F.col("id") == 9, F.raise_error(F.lit("stopped"))).otherwise(F.col("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_partitioned(rows.repartition(5, "id").withColumn("id", fails.cast("long")), path)
    assert read_partitioned(spark, published_folder(spark, path), rows.schema).count() == 10
    # A rerun replaces the output, not the files of results still in use.
    assert publish_partitioned(rows.where("id < 4"), path).count() == 4
    assert first.count() == 10
    assert read_partitioned(spark, published_folder(spark, path), rows.schema).count() == 4
