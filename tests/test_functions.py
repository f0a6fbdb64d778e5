"""Column functions on hand-built values."""

from __future__ import annotations

import datetime as dt

from panelscope.functions.dates import date_label, strict_date
from panelscope.functions.stats import pearson_r, safe_pct_change
from panelscope.functions.text import format_metric


def test_strict_date_accepts_only_exact_real_days(spark):
    texts = [
        "2021-01-09", "2020-02-29", "2021-02-29", "2021-02-30", "2021-1-5", " 2021-01-09",
        "2021-01-09 ", "17.01.2021", "2021/01/17", "", None, "+2021-01-01", "02021-01-01",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r.p for r in df.select(strict_date("d").alias("p")).collect()]
    assert got == [dt.date(2021, 1, 9), dt.date(2020, 2, 29)] + [None] * (len(texts) - 2)


def test_date_label_and_metric_format(spark):
    df = spark.createDataFrame([(dt.date(2020, 3, 7), 0.125, 0.5)], "d date, v double, s double")
    row = df.select(
        date_label("d").alias("md"),
        format_metric("v").alias("two"),
        format_metric("s", 1, percent=True).alias("pct"),
    ).first()
    assert (row.md, row.two, row.pct) == ("03-07", "0.13", "50.0%")


def test_pearson_and_pct_change_never_raise(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 2.0), ("a", 2.0, 4.0), ("a", 3.0, 7.0), ("k", 5.0, 1.0), ("k", 5.0, 2.0)],
        "g string, x double, y double",
    )
    got = {r.g: r.r for r in df.groupBy("g").agg(pearson_r("x", "y").alias("r")).collect()}
    assert got["k"] is None
    assert abs(got["a"] - 0.9933992677987828) < 1e-12
    ch = spark.createDataFrame([(0.0, 5.0), (2.0, 3.0), (None, 1.0)], "f double, l double").select(
        safe_pct_change("f", "l").alias("c")
    )
    assert [r.c for r in ch.collect()] == [None, 50.0, None]
