"""Panel rows survive a round trip through CSV files.  The rows are made up."""

from __future__ import annotations

import pytest

from panelscope.sources.delivery import inferred_schema, read_csv_delivery, write_csv_delivery
from panelscope.sources.tables import read_country_days
from panelscope.spec import RAW_PANEL_SCHEMA
from tests.conftest import sorted_rows

SCHEMA = "name string, note string, value double, whole double, unused double"
TEXTS = [
    None, "", " ", "  padded\t", "a,b", 'say "hi"', '"', '""', "back\\slash", "\\", 'end\\"', "two\nlines", "carriage\r\nreturn",
    "lone\rreturn", "\n", "Åland – 日本", "null", "NaN", "#note", "name", "'",
]
NUMBERS = [None, float("nan"), 0.0, -0.0, 0.1 + 0.2, 1e300, -5e-324, float("inf"), float("-inf"), 123456789.0]


def test_values_come_back_unchanged(spark, tmp_path):
    path = str(tmp_path / "delivery")
    rows = [(t, u, NUMBERS[(i + j) % len(NUMBERS)], 3.0, None) for i, t in enumerate(TEXTS) for j, u in enumerate(TEXTS)]
    rows += rows[:5]
    sent = spark.createDataFrame(rows, SCHEMA)
    for parts in (3, 1):
        write_csv_delivery(sent.repartition(parts), path)
        found = read_csv_delivery(spark, path, sent.schema)
        assert found.schema == sent.schema
        assert sorted(map(repr, found.collect())) == sorted(map(repr, sent.collect()))


def test_other_header_fails(spark, tmp_path):
    path = str(tmp_path / "delivery")
    sent = spark.createDataFrame([("a", 1.0)], "name string, value double")
    write_csv_delivery(sent.withColumnRenamed("value", "other"), path)
    with pytest.raises(Exception, match="header"):
        read_csv_delivery(spark, path, sent.schema).collect()


def test_empty_table(spark, tmp_path):
    sent = spark.createDataFrame([], SCHEMA)
    write_csv_delivery(sent, str(tmp_path / "delivery"))
    assert read_csv_delivery(spark, str(tmp_path / "delivery"), sent.schema).collect() == []


def test_types_come_from_the_files_alone(spark, sf001, tmp_path):
    raw = read_country_days(spark, sf001)
    write_csv_delivery(raw, str(tmp_path / "panel"))
    assert inferred_schema(spark, str(tmp_path / "panel")) == RAW_PANEL_SCHEMA
    got = read_csv_delivery(spark, str(tmp_path / "panel"), schema=None)
    assert sorted_rows(got.collect()) == sorted_rows(raw.collect())


def test_inferred_types_keep_every_value(spark, tmp_path):
    """Made-up columns, each with a text that a hasty guess would change."""
    columns = {
        "day": ("date", ["2021-02-28", None]),
        "no_day": ("string", ["2021-02-28", "2021-02-30"]),
        "whole": ("bigint", ["-5", "9007199254740993"]),
        "too_long": ("string", ["1", "99999999999999999999"]),
        "number": ("double", ["1", "-2.5E-7"]),
        "code": ("string", ["007", "12"]),
        "blank": ("string", ["", "1"]),
        "yes": ("boolean", ["true", "false"]),
        "at": ("timestamp", ["2021-02-28 10:00:00", None]),
        "empty": ("string", [None, None]),
    }
    rows = list(zip(*[values for _, values in columns.values()]))
    write_csv_delivery(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)), str(tmp_path / "odd"))
    found = inferred_schema(spark, str(tmp_path / "odd"))
    assert {f.name: f.dataType.simpleString() for f in found} == {c: kind for c, (kind, _) in columns.items()}
