"""Operators on small hand-built tables with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelscope.functions.text import join_names, signed_percent_label
from panelscope.operators.aggregates import group_daily_mean, period_change, reported_means
from panelscope.operators.cleaning import per_capita, reported
from panelscope.operators.clustering import cluster_centroids, cluster_snapshots
from panelscope.operators.correlation import entity_correlation, pair_correlations, strong_pairs
from panelscope.operators.geo import linear_intensity, shapes_on_dates, two_slope_intensity, with_daily_extent
from panelscope.operators.keyed import keyed_panel
from panelscope.operators.outliers import flag_outliers, iqr_bounds
from panelscope.operators.ranking import board_changes, daily_top_k, rank_movement
from panelscope.operators.series import complete_reporters, entity_series

D = dt.date


def test_leaderboard_ties_gaps_and_changes(spark):
    rows = [
        (D(2021, 1, 1), "A", 30.0, 1000.0), (D(2021, 1, 1), "B", 20.0, 1000.0),
        (D(2021, 1, 1), "C", 5.0, 500.0), (D(2021, 1, 1), "Z", 9.0, 0.0),
        (D(2021, 1, 2), "A", 30.0, 1000.0), (D(2021, 1, 2), "B", 20.0, 1000.0),
        (D(2021, 1, 2), "C", 10.0, 500.0),
        (D(2021, 1, 4), "A", 30.0, 1000.0), (D(2021, 1, 4), "B", 22.0, 1000.0),
        (D(2021, 1, 4), "C", 20.0, 500.0),
        (D(2021, 1, 5), "A", 30.0, 1000.0), (D(2021, 1, 5), "B", 50.0, 1000.0),
        (D(2021, 1, 5), "C", 20.0, 500.0),
    ]
    df = spark.createDataFrame(rows, "date date, location string, total_deaths double, population double")
    board = daily_top_k(per_capita(df, "total_deaths", "population", "m"), "m", 2)
    got = {(r.date, r.rank): r.location for r in board.collect()}
    assert got == {
        (D(2021, 1, 1), 1): "A", (D(2021, 1, 1), 2): "B",
        (D(2021, 1, 2), 1): "A", (D(2021, 1, 2), 2): "B",
        (D(2021, 1, 4), 1): "C", (D(2021, 1, 4), 2): "A",
        (D(2021, 1, 5), 1): "B", (D(2021, 1, 5), 2): "C",
    }
    changes = {(r.date, r.change, r.location) for r in board_changes(board).collect()}
    assert changes == {
        (D(2021, 1, 4), "entered", "C"), (D(2021, 1, 4), "left", "B"),
        (D(2021, 1, 5), "entered", "B"), (D(2021, 1, 5), "left", "A"),
    }
    # Replaying the changes from the first board rebuilds every board.
    members = {}
    for r in board.collect():
        members.setdefault(r.date, set()).add(r.location)
    dates = sorted(members)
    current = set(members[dates[0]])
    for d in dates[1:]:
        current |= {c[2] for c in changes if c[0] == d and c[1] == "entered"}
        current -= {c[2] for c in changes if c[0] == d and c[1] == "left"}
        assert current == members[d]
    moves = {(r.date, r.location): (r.previous_rank, r.movement) for r in rank_movement(board).collect()}
    assert moves[(D(2021, 1, 4), "A")] == (1, -1)
    assert moves[(D(2021, 1, 4), "C")] == (None, None)
    assert moves[(D(2021, 1, 1), "A")] == (None, None)


def test_discrete_quartiles_and_fences(spark):
    xs = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 13.0, None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "id int, x double")
    fences = iqr_bounds(df, ["x"]).first()
    assert (fences.q1, fences.q3, fences.lower, fences.upper) == (2.0, 6.0, -4.0, 12.0)
    flags = {r.id: r.x_outlier for r in flag_outliers(df, "x", iqr_bounds(df, ["x"])).collect()}
    assert [i for i, f in flags.items() if f] == [7]
    eight = spark.createDataFrame([(float(v),) for v in range(1, 9)], "x double")
    q = iqr_bounds(eight, ["x"]).first()
    assert (q.q1, q.q3) == (2.0, 6.0)


SERIES = {
    "A": [1, 2, 3, 4, 5, 6],
    "B": [2, 4, 6, 8, 10, 12],
    "C": [6, 5, 4, 3, 2, 1],
    "D": [1, 3, 2, 5, 4, 6],
    "K": [7, 7, 7, 7, 7, 7],
    "E": [1, 2, 0, 4, 5, 6],
}


@pytest.fixture()
def series_table(spark):
    rows = [
        (loc, "Europe" if i else "OWID", D(2021, 1, 1 + i), float(v))
        for loc, vals in SERIES.items()
        for i, v in enumerate(vals)
    ]
    return spark.createDataFrame(rows, "location string, continent string, date date, x double")


@pytest.mark.parametrize("block_size", [1, 2, 512])
def test_pair_correlations_blocked(spark, series_table, block_size):
    shuffled = series_table.repartition(5)
    members = complete_reporters(shuffled, "x")
    # The first day's rows lack a continent; each location still counts as European.
    assert sorted((r.location, r.continent) for r in members.collect()) == [
        (c, "Europe") for c in ["A", "B", "C", "D", "K"]
    ]
    pairs = pair_correlations(entity_series(shuffled, members, "x"), 5, block_size=block_size)
    got = {(r.entity_a, r.entity_b): r.r for r in pairs.collect()}
    assert len(got) == 10
    assert got[("A", "B")] == pytest.approx(1.0)
    assert got[("A", "C")] == pytest.approx(-1.0)
    assert got[("A", "D")] == pytest.approx(0.885714, abs=1e-6)
    assert got[("A", "K")] is None
    strong = {(r.entity_a, r.entity_b) for r in strong_pairs(pairs, 0.8).collect()}
    assert strong == {("A", "B"), ("A", "D"), ("B", "D")}


def test_entity_correlation_drops_short_and_constant(spark, series_table):
    a = dict(enumerate(SERIES["A"]))
    with_y = series_table.withColumn(
        "y", F.element_at(F.array(*[F.lit(float(v)) for v in a.values()]), F.dayofmonth("date"))
    )
    got = {r.location: (r.reports, r.r) for r in entity_correlation(with_y, "x", "y").collect()}
    assert set(got) == {"A", "B", "C", "D"}
    assert got["D"][1] == pytest.approx(0.885714, abs=1e-6)
    assert got["C"] == (6, pytest.approx(-1.0))


def test_kmeans_recovers_separated_blobs(spark):
    centres = [(1, 1), (101, 101), (201, 1)]
    rows = [
        (D(2021, 1, 1), f"P{i}{j}", "X", float(cx + dx), float(cy + dy))
        for i, (cx, cy) in enumerate(centres)
        for j, (dx, dy) in enumerate([(-1, -1), (-1, 1), (1, -1), (1, 1)])
    ]
    pts = spark.createDataFrame(rows, "date date, location string, continent string, x double, y double")
    for parts in (1, 2, 5):
        a = cluster_snapshots(pts.repartition(parts), [(3, D(2021, 1, 1))])
        cents = sorted(
            (r.cluster, r.center_x, r.center_y, r.size, r.cost)
            for r in cluster_centroids(a, ["k", "date"]).collect()
        )
        assert [(c, x, y, n) for c, x, y, n, _ in cents] == [
            (0, 1.0, 1.0, 4), (1, 101.0, 101.0, 4), (2, 201.0, 1.0, 4)
        ]
        assert cents[0][4] == pytest.approx(24.0)


def test_map_frames_extent_and_intensities(spark):
    shapes = spark.createDataFrame(
        [(c, c.lower(), "POINT (0 0)") for c in ["AAA", "BBB", "CCC", "DDD"]],
        "iso_code string, location string, geometry string",
    )
    values = spark.createDataFrame(
        [(D(2021, 1, 1), c, v) for c, v in [("AAA", 0.0), ("BBB", 20.0), ("CCC", 100.0), ("WLD", 120.0)]],
        "date date, iso_code string, v double",
    )
    grid = shapes_on_dates(shapes, [D(2021, 1, 1)]).join(values, ["date", "iso_code"], "left")
    framed = with_daily_extent(grid, "v").select(
        "iso_code", "lo", "hi",
        linear_intensity("v").alias("lin"), two_slope_intensity("v", 20.0).alias("two"),
    )
    got = {r.iso_code: (r.lo, r.hi, r.lin, r.two) for r in framed.collect()}
    assert got == {
        "AAA": (0.0, 100.0, 0.0, 0.0),
        "BBB": (0.0, 100.0, 0.2, 0.5),
        "CCC": (0.0, 100.0, 1.0, 1.0),
        "DDD": (0.0, 100.0, None, None),
    }


def test_reported_means_and_divergence_labels(spark):
    df = spark.createDataFrame([("A", 10.0, 0.0), ("B", 30.0, 4.0), ("C", 0.0, 12.0)], "location string, a double, b double")
    means = {r.feature: (r.mean, r.reporting) for r in reported_means(df, ["a", "b"]).collect()}
    assert means == {"a": (20.0, 2), "b": (8.0, 2)}
    assert [r.location for r in reported(df, ["a", "b"]).collect()] == ["B"]
    labels = spark.createDataFrame([(50.0,), (-3.24,), (-0.04,), (0.0,), (None,)], "p double").select(
        signed_percent_label("p").alias("l")
    )
    assert [r.l for r in labels.collect()] == ["+50.0%", "-3.2%", "+0.0%", "+0.0%", None]


def test_join_names_sorts_by_code_point(spark):
    df = spark.createDataFrame([(["b", "Ä", "a", "B"],), ([],)], "n array<string>")
    assert [r.s for r in df.select(join_names("n").alias("s")).collect()] == ["B, a, b, Ä", ""]


def test_group_daily_mean_has_every_date_and_group(spark):
    df = spark.createDataFrame(
        [(D(2021, 1, 1), "Asia", 1.0), (D(2021, 1, 1), "Asia", 0.0), (D(2021, 1, 1), "Asia", 3.0),
         (D(2021, 1, 2), "Europe", 2.0), (D(2021, 1, 2), "OWID", 9.0)],
        "date date, continent string, r double",
    )
    got = {(r.date, r.continent): (r.mean_r, r.reporting) for r in group_daily_mean(df, "r", ["Asia", "Europe"]).collect()}
    assert got == {
        (D(2021, 1, 1), "Asia"): (2.0, 2), (D(2021, 1, 1), "Europe"): (None, 0),
        (D(2021, 1, 2), "Asia"): (None, 0), (D(2021, 1, 2), "Europe"): (2.0, 1),
    }
    means = group_daily_mean(df, "r", ["Asia", "Europe"])
    change = {r.continent: (r.first_value, r.last_value, r.pct_change)
              for r in period_change(means, "mean_r", by=["continent"]).collect()}
    # A null mean on an end date stays null; it is not skipped.
    assert change == {"Asia": (2.0, None, None), "Europe": (None, 2.0, None)}


def test_keyed_panel_accounts_for_every_row(spark):
    rows = [
        ("AAA", "A", "Europe", "2020-12-31", 1.0),
        ("AAA", "A", "Europe", "2021-01-01", 10.0),
        ("AAA", "A", "Europe", "2021-01-01", 10.0),
        ("BBB", "B", "Asia", "2021-02-28", None),
        ("BBB", "B", "Asia", "2021-02-30", 4.0),
        ("BBB", "B", "Asia", " 2021-02-28", 4.0),
        ("CCC", "C", None, "2021-01-01", float("nan")),
        ("CCC", "C", None, "2021-01-01", float("nan")),
        ("DDD", "D", None, "2021-01-01", 1.0),
        ("DDD", "D", None, "2021-01-01", 2.0),
    ]
    raw = spark.createDataFrame(rows, "iso_code string, location string, continent string, date string, v double")
    kp = keyed_panel(raw)
    panel = {(r.location, r.date): r.v for r in kp.panel.collect()}
    assert set(panel) == {
        ("A", D(2020, 12, 31)), ("A", D(2021, 1, 1)), ("B", D(2021, 2, 28)), ("C", D(2021, 1, 1))
    }
    q = kp.quarantine.collect()
    assert sorted((r.location, r.reason, r.copies) for r in q) == [
        ("B", "bad_date", 1), ("B", "bad_date", 1), ("D", "conflicting_key", 1), ("D", "conflicting_key", 1)
    ]
    represented = kp.panel.count() + 1 + 1  # one extra copy each for A and C
    assert represented + sum(r.copies for r in q) == len(rows)


def test_exact_quantiles_match_direct_selection(spark):
    import math
    import random
    from decimal import Decimal

    from panelscope.operators.outliers import exact_quantiles

    rng = random.Random(7)
    probs = [0.01, 0.25, 0.5, 0.75, 0.9, 0.99]
    cases = {
        "one": [3.0],
        "two": [2.0, 1.0],
        "ties": [0.0] * 60 + [rng.choice([-1.0, 1.0, 2.0]) for _ in range(40)],
        "spread": [rng.uniform(-1e6, 1e6) for _ in range(997)],
        "steps": [float(i // 7) for i in range(500)],
    }
    rows = [(i, name, v) for name, vals in cases.items() for i, v in enumerate(vals)]
    wide = spark.createDataFrame(rows, "i int, name string, v double")
    for name, vals in cases.items():
        got = {
            r.p: r.value
            for r in exact_quantiles(wide.where(F.col("name") == name).repartition(3), ["v"], probs, accuracy=50).collect()
        }
        ordered = sorted(vals)
        for p in probs:
            rank = math.ceil(Decimal(repr(p)) * len(vals))
            assert got[p] == ordered[max(rank, 1) - 1], (name, p)


def test_bordering_pairs_match_either_direction_once(spark):
    from panelscope.operators.correlation import bordering_pairs, listed_correlations

    codes = spark.createDataFrame(
        [("A", "AAA"), ("A", "AA2"), ("B", "BBB"), ("C", "CCC"), ("D", "DDD")], "entity string, code string"
    )
    borders = spark.createDataFrame(
        [
            ("BBB", "AAA", 10.0), ("AAA", "BBB", 12.0), ("AAA", "BBB", None), ("CCC", "BBB", 5.0), ("EEE", "DDD", 1.0),
            ("AAA", "AA2", 1.0), ("DDD", "CCC", 1.0), ("AAA", "DDD", 2.0),
        ],
        "iso_a string, iso_b string, border_km double",
    )
    pairs = bordering_pairs(codes, borders)
    assert sorted(tuple(r) for r in pairs.collect()) == [("A", "B"), ("A", "D"), ("B", "C"), ("C", "D")]
    # D has no series and C's is constant.
    series = spark.createDataFrame(
        [("A", [1.0, 2.0, 3.0]), ("B", [2.0, 4.0, 6.0]), ("C", [1.0, 1.0, 1.0])], "location string, series array<double>"
    )
    got = sorted((r.entity_a, r.entity_b, r.r and round(r.r, 9)) for r in listed_correlations(series, pairs).collect())
    assert got == [("A", "B", 1.0), ("B", "C", None)]
