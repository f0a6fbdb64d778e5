"""How the revision feed is dealt to tasks.  The rows are made up for the tests."""

from __future__ import annotations
from panelscope.plans import revisions
from panelscope.spec import  UPDATES_SCHEMA


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_restated_board_reads_only_updates_of_its_days(spark, sf0001):
    plan = plan_of(revisions.restated_leaderboard(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "update_id" in line]
    assert scans and all("GreaterThanOrEqual(date,2021-01-01)" in line for line in scans)


def made_feed(spark):
    """Two copies each of 400 updates for four codes on 20 days."""
    return spark.range(800).selectExpr(
        "id DIV 2 AS update_id", "concat('A', id DIV 2 % 4) AS iso_code", "concat('Land ', id DIV 2 % 4) AS location",
        "concat('2021-03-', 10 + id DIV 2 % 20) AS date", "'new_cases' AS indicator", "CAST(id DIV 2 AS double) AS value",
        "timestamp_seconds(1612224000 + id DIV 2) AS published_at", "'made up' AS source",
    ).select(*UPDATES_SCHEMA.fieldNames())
