"""Linear fits and lags against plain versions, on numbers made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelscope.operators.lags import best_lags, daily_increase
from panelscope.operators.regression import linear_fit

FEATURES = ["a", "b", "c"]


def table(spark, rows):
    return spark.createDataFrame([tuple(map(float, r)) for r in rows], "y double, a double, b double, c double")


def terms(df):
    return {r.term: r for r in df.collect()}


def test_fit_equals_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.normal([5, -2, 900], [1, 0.1, 40], (60, 3))
    x[:, 1] += 0.05 * x[:, 0]
    y = 7 + x @ [2, -30, 0.4] + rng.normal(0, 3, 60)
    design = np.column_stack([np.ones(60), x])
    coefficients, (rss,), _, _ = np.linalg.lstsq(design, y)
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rss / 56)
    found = terms(linear_fit(table(spark, np.column_stack([y, x])), "y", FEATURES))
    assert list(found) == ["constant", *FEATURES]
    assert [r.coefficient for r in found.values()] == pytest.approx(coefficients, rel=1e-8)
    assert [r.std_error for r in found.values()] == pytest.approx(errors, rel=1e-8)
    assert found["constant"].effect is None
    assert [found[f].effect for f in FEATURES] == pytest.approx(coefficients[1:] * x.std(axis=0, ddof=1), rel=1e-8)
    assert {r.rows for r in found.values()} == {60}
    assert found["a"].r_squared == pytest.approx(1 - rss / ((y - y.mean()) ** 2).sum())
    # Another unit for one feature leaves all effects alone.
    scaled = terms(linear_fit(table(spark, np.column_stack([y, x * [1, 1000, 1]])), "y", FEATURES))
    assert [scaled[f].effect for f in FEATURES] == pytest.approx([found[f].effect for f in FEATURES], rel=1e-8)


def test_fits_without_a_unique_solution(spark):
    x = np.random.default_rng(4).normal(size=(20, 3))
    fit = lambda y, x: terms(linear_fit(table(spark, np.column_stack([y, x])), "y", FEATURES))
    y = x.sum(axis=1)
    assert fit(y, np.column_stack([x[:, :2], x[:, 0] - 3 * x[:, 1]])) == {}
    assert fit(y, x * [1, 1, 0] + 0.1) == {}
    assert fit(y[:4], x[:4]) == {}
    assert len(fit(y[:5], x[:5])) == 4
    level = fit(np.full(20, 2.5), x)
    assert level["constant"].coefficient == 2.5 and level["a"].coefficient == 0 and level["a"].r_squared is None


def test_lags(spark):
    """Patients follow cases by three days; a day is missing and one has no report."""
    rng = np.random.default_rng(5)
    start, cases = dt.date(2021, 1, 1), [float(v) for v in rng.integers(1, 1000, 40)]
    rows = [("A", start + dt.timedelta(d), cases[d], cases[d - 3] * 2 if d >= 3 else None) for d in range(40) if d != 20]
    rows[10] = (*rows[10][:2], None, rows[10][3])
    rows += [("B", start + dt.timedelta(d), 5.0, float(d)) for d in range(10)]
    rows += [("C", start + dt.timedelta(d), float(d % 2), float(d % 2)) for d in range(12)]
    days = spark.createDataFrame(rows, "location string, date date, cases double, patients double")
    found = best_lags(days, "cases", {"patients": F.col("patients")}, 7, 6).collect()
    # Days 3 to 39 but for day 20 and those whose cause, day 10 or 20, is unknown.
    assert sorted((r.location, r.lag_days, r.pairs) for r in found) == [("A", 3, 34), ("C", 0, 12)]
    assert all(r.r == pytest.approx(1) for r in found)


def test_daily_increase_needs_the_day_before(spark):
    rows = [("A", 1, 5.0), ("A", 2, 5.0), ("A", 4, 9.0), ("A", 5, None), ("A", 6, 10.0), ("A", 7, 8.0), ("B", 8, 1.0)]
    days = spark.createDataFrame([(p, dt.date(2021, 1, d), v) for p, d, v in rows], "location string, date date, deaths double")
    found = days.select("location", "date", daily_increase(F.col("deaths")).alias("new")).orderBy("location", "date").collect()
    assert [r.new for r in found] == [None, 0.0, None, None, None, -2.0, None]
