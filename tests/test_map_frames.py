"""Frames of shapes are dealt out once and written without another sort."""

import datetime as dt

from pyspark.sql import functions as F

from panelscope.operators import geo
from panelscope.sources.sinks import write_partitioned


def test_shapes_are_dealt_once_and_stay_in_order_of_date(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(geo, "SHAPES_PER_TASK", 10)
    shapes = spark.createDataFrame(
        [("A", "a", "POINT 1"), ("-99", "b", "POINT 2"), ("-99", "c", None), (None, "d", "POINT 4")], "iso_code string, location string, geometry string"
    )
    days = [dt.date(2021, 1, d) for d in (3, 1, 2)]
    values = spark.createDataFrame([(days[0], "A", 5.0), (days[1], "-99", 7.0), (days[1], "X", 9.0)], "date date, iso_code string, total_cases double")
    frames = geo.valued_shapes(shapes, days, values, "total_cases")
    rows = frames.select("date", "location", "total_cases", "lo", "hi").collect()
    extent = {days[0]: (5.0, 5.0), days[1]: (7.0, 7.0), days[2]: (None, None)}
    value = {(days[0], "a"): 5.0, (days[1], "b"): 7.0, (days[1], "c"): 7.0}
    assert sorted(rows, key=str) == sorted(((d, s, value.get((d, s)), *extent[d]) for d in days for s in "abcd"), key=str)
    order = frames.select("date", F.spark_partition_id().alias("task")).collect()
    for task in {r.task for r in order}:
        own = [r.date for r in order if r.task == task]
        assert own == sorted(own)
    ordered = frames.sortWithinPartitions("date")._jdf.queryExecution().executedPlan().toString()
    assert ordered.index("ShuffledHashJoin") < ordered.index("Sort [date")
    write_partitioned(frames, str(tmp_path / "frames"), dealt=True)
    assert spark.read.parquet(str(tmp_path / "frames")).count() == 12
