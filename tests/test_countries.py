"""Analyses over countries alone and over neighbouring countries."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from panelscope.operators import graphs
from panelscope.operators.graphs import linked_groups, steps_from
from panelscope.operators.ranking import board_changes
from panelscope.plans import clusters, countries, leaderboards, trends
from panelscope.plans.correlations import regional_comovement


def distances(start, links):
    """Fewest links from ``start`` to every node it reaches."""
    steps, edge = {start: 0}, [start]
    for node in edge:
        for other in links[node]:
            if other not in steps:
                steps[other] = steps[node] + 1
                edge.append(other)
    return steps


def made_up_links(rng, n):
    pairs = [(i, i + 1) for i in range(n // 2)] + [(rng.randrange(n // 2, n), rng.randrange(n // 2, n)) for _ in range(n // 4)]
    links = defaultdict(set)
    for a, b in pairs:
        links[a].add(b)
        links[b].add(a)
    return [rng.choice([(a, b), (b, a)]) for a, b in pairs + pairs[:5]], links


def test_groups_and_steps_equal_a_plain_search(spark):
    rng = random.Random(2)
    layers = {layer: made_up_links(rng, 60) for layer in (1, 2)}
    nodes = spark.createDataFrame([(layer, i) for layer in layers for i in range(60)], "layer int, node int")
    table = spark.createDataFrame([(k, a, b) for k, (pairs, _) in layers.items() for a, b in pairs], "layer int, a int, b int")
    got = {(r.layer, r.node): r.group for r in linked_groups(nodes, table).collect()}
    assert got == {(k, i): min(distances(i, links)) for k, (_, links) in layers.items() for i in range(60)}
    starts = spark.createDataFrame([(i, i) for i in range(60)], "start int, node int")
    rows = steps_from(starts, table.where("layer = 1")).collect()
    assert sorted(map(tuple, rows)) == sorted((i, j, s) for i in range(60) for j, s in distances(i, layers[1][1]).items())


def test_long_chains_need_few_rounds_and_files(spark, monkeypatch):
    """A chain of 120 links, searched from its first node and from its middle."""
    files, store = [], graphs.cut_lineage

    def counted(df):
        out = store(df)
        files.append(out.rdd.getNumPartitions())
        return out

    monkeypatch.setattr(graphs, "cut_lineage", counted)
    links = spark.range(120).selectExpr("int(id) as a", "int(id) + 1 as b")
    starts = spark.createDataFrame([(0, 0), (60, 60)], "start int, node int")
    rows = steps_from(starts, links).collect()
    assert sorted(map(tuple, rows)) == [(s, i, abs(i - s)) for s in (0, 60) for i in range(121)]
    assert len(files) < 15 and set(files) == {1}


def test_comovement_by_neighbour_index(spark, sf001):
    con = duckdb.connect()
    links = defaultdict(set)
    for a, b in con.execute(f"SELECT iso_a, iso_b FROM '{sf001}/borders.parquet'").fetchall():
        links[a].add(b)
        links[b].add(a)
    codes = dict(con.execute(f"SELECT location, min(iso_code) FROM '{sf001}/country_days.parquet' GROUP BY location").fetchall())
    pairs, total = Counter(), defaultdict(float)
    for a, b, r in regional_comovement(spark, sf001).where("r is not null").collect():
        index = distances(codes[a], links).get(codes[b])
        pairs[index] += 1
        total[index] += r
    rows = countries.comovement_by_neighbour_index(spark, sf001).collect()
    assert {r.neighbour_index: r.pairs for r in rows} == pairs
    assert {r.neighbour_index: r.mean_r for r in rows} == pytest.approx({i: total[i] / n for i, n in pairs.items()})


def test_countries_only_leaves_out_rollups(spark, sf001):
    rollups = {"World", "Europe", "Asia"}
    for analysis in (leaderboards.mortality_leaderboard, leaderboards.case_rate_leaderboard, clusters.burden_clusters, trends.location_period_change):
        names = {r.location for r in analysis(spark, sf001, countries_only=True).select("location").distinct().collect()}
        assert names and not names & rollups
    assert trends.location_period_change(spark, sf001).where(F.col("location").isin(*rollups)).count() == 3
    findings = countries.countries_only_findings(spark, sf001).where("metric = 'hosp_patients'")
    alone = trends.hospital_load(spark, sf001, countries_only=True)
    assert findings.agg(F.sum("value")).first()[0] == pytest.approx(alone.agg(F.sum("hosp_patients")).first()[0])


def test_changes_of_the_last_board_can_be_left_out(spark):
    days = [dt.date(2021, 1, d) for d in (1, 2, 3)]
    board = spark.createDataFrame(list(zip(days, "abc")), "date date, location string")
    assert {r.date for r in board_changes(board).collect()} == set(days[1:])
    assert {tuple(r) for r in board_changes(board, include_last=False).collect()} == {(days[1], "entered", "b"), (days[1], "left", "a")}
