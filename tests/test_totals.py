"""Peaks, roll-up checks, carried series and corrections on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelscope.functions.text import format_metric
from panelscope.plans import totals
from panelscope.plans.revisions import board_corrections
from panelscope.spec import RAW_PANEL_SCHEMA

JAN = dt.date(2021, 1, 1)


def write_panel(spark, folder, rows):
    """Rows of (location, continent, date, measures)."""
    full = [{"iso_code": p[:3], "location": p, "continent": c, "date": d} | m for p, c, d, m in rows]
    spark.createDataFrame(full, RAW_PANEL_SCHEMA).write.mode("overwrite").parquet(f"{folder}/country_days.parquet")


def test_peak_weeks(spark, tmp_path):
    write_panel(
        spark,
        tmp_path,
        [
            # Two equal days far apart: the earliest week that holds one wins.
            ("Aland", "Asia", "2021-01-10", {"new_cases": 50.0}),
            ("Aland", "Asia", "2021-02-28", {"new_cases": 50.0}),
            # Only a correction: any week without it is better, with 0 cases.
            ("Bland", "Asia", "2021-01-03", {"new_cases": -5.0}),
            # A roll-up takes no part.
            ("World", None, "2021-01-10", {"new_cases": 900.0}),
        ],
    )
    found = {(r.level, r.name): r for r in totals.peak_periods(spark, str(tmp_path)).collect()}
    assert set(found) == {("location", "Aland"), ("location", "Bland"), ("continent", "Asia"), ("world", "World")}
    a, b = found["location", "Aland"], found["location", "Bland"]
    assert (a.peak_start, a.peak_end) == (dt.date(2021, 1, 4), dt.date(2021, 1, 10))
    assert (a.peak_cases, a.last_cases, a.pct_change) == (50.0, 50.0, 0.0)
    assert (b.peak_start, b.peak_cases, b.pct_change) == (dt.date(2021, 1, 4), 0.0, None)
    assert found["world", "World"].peak_cases == 50.0


def test_rollups_against_members(spark, tmp_path):
    write_panel(
        spark,
        tmp_path,
        [
            ("World", None, "2021-01-01", {"new_cases": 10.0}),
            ("Asia", None, "2021-01-01", {"new_cases": 7.0}),
            ("Asia", None, "2021-01-02", {"new_cases": 1.0}),
            ("Aland", "Asia", "2021-01-01", {"new_cases": 4.0}),
            ("Bland", "Asia", "2021-01-01", {"new_cases": None}),
            ("Cland", "Africa", "2021-01-01", {"new_cases": 6.0}),
            ("Union", None, "2021-01-01", {"new_cases": 99.0}),
        ],
    )
    rows = totals.rollup_reconciliation(spark, str(tmp_path)).where("measure = 'new_cases'").collect()
    assert sorted((r.rollup, r.date.day, r.published, r.summed, r.difference, r.missing) for r in rows) == [
        ("Asia", 1, 7.0, 4.0, 3.0, 1),
        ("Asia", 2, 1.0, 0.0, 1.0, 2),
        ("World", 1, 10.0, 10.0, 0.0, 1),
    ]


def test_reports_are_carried_over_gaps(spark):
    nan = float("nan")
    rows = [("A", 1, None, 1.0), ("A", 2, 5.0, nan), ("A", 5, nan, 0.0), ("A", 6, 3.0, None), ("B", 3, None, None)]
    panel = spark.createDataFrame([(p, JAN.replace(day=d), x, y) for p, d, x, y in rows], "location string, date date, x double, y double")
    found = totals.carried_forward(panel, ["x", "y"]).orderBy("location", "date").collect()
    assert [(r.location, r.date.day, r.x, r.y, r.in_panel) for r in found] == [
        ("A", 1, None, 1.0, True),
        ("A", 2, 5.0, 1.0, True),
        ("A", 3, 5.0, 1.0, False),
        ("A", 4, 5.0, 1.0, False),
        ("A", 5, 5.0, 0.0, True),
        ("A", 6, 3.0, 0.0, True),
        ("B", 3, None, None, True),
    ]


def test_board_corrections(spark):
    schema = "date date, rank int, location string, mortality double"
    later = JAN.replace(day=2)
    published = spark.createDataFrame([(JAN, 1, "A", 0.5), (JAN, 2, "B", 0.4), (JAN, 3, "C", 0.3)], schema)
    revised = spark.createDataFrame([(JAN, 1, "A", 0.5), (JAN, 2, "C", 0.3), (later, 1, "D", 0.1)], schema)
    found = sorted(tuple(r)[1:] for r in board_corrections(published, revised).collect())
    assert found == [("B", 2, None, 0.4, None), ("C", 3, 2, 0.3, 0.3), ("D", None, 1, None, 0.1)]
    assert board_corrections(published, published).isEmpty()


def test_formatted_zero_has_no_sign(spark):
    values = spark.createDataFrame([(-0.0004,), (0.0005,), (-1234567.8915,)], "v double")
    texts = [r[0] for r in values.select(format_metric(F.col("v"), 3)).collect()]
    assert texts == ["0.000", "0.001", "-1234567.892"]
