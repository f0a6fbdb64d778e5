"""The panel as CSV files with header lines, the form its publisher delivers."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelscope.spec import RAW_PANEL_SCHEMA

# Quotes are doubled inside quoted text, white space belongs to the value, an
# empty field is null and a quoted empty field is empty text.
CSV_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
}
# Text may hold line breaks, so a file is read by one task; this bounds its size.
ROWS_PER_FILE = 1_000_000


def write_csv_delivery(df: DataFrame, path: str) -> None:
    """Writes ``df`` as CSV files, replacing earlier files at ``path``."""
    writer = df.write.mode("overwrite").options(**CSV_FORMAT, quoteAll=False, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(path)


def _kinds(column: str) -> dict[str, Column]:
    """Narrow to wide: the types that a text column may stand for, and which texts fit them.

    A text fits only if the type keeps all of it: ``007`` and numbers beyond 64 bits stay text.
    """
    v = F.col(column)
    whole = v.rlike(r"\A-?(0|[1-9][0-9]*)\z")
    day = v.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & v.try_cast("date").isNotNull()
    real = v.rlike(r"\A(-?(0|[1-9][0-9]*)(\.[0-9]+)?(E-?[0-9]+)?|NaN|-?Infinity)\z") & v.try_cast("double").isNotNull()
    return {
        "boolean": v.isin("true", "false"),
        "bigint": whole & v.try_cast("bigint").isNotNull(),
        # A whole number among others is fine if a double holds it exactly.
        "double": real & (~whole | (F.length(v) <= 15)),
        "date": day,
        "timestamp": v.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}") & v.try_cast("timestamp").isNotNull(),
    }


def inferred_schema(spark: SparkSession, path: str) -> T.StructType:
    """The schema that the values of the CSV files at ``path`` ask for.

    Each column gets the first type of boolean, whole number, number, date and
    timestamp that all its texts fit, else text.  A column without any value
    is text as well.  Takes one pass over the files.
    """
    # A quoted empty field is read as a text that fits no other type.
    rows = spark.read.options(**CSV_FORMAT, emptyValue="empty", multiLine=True, maxCharsPerColumn=-1).csv(path)
    tests = [(f.name, kind, fits) for f in rows.schema for kind, fits in _kinds(f"`{f.name}`").items()]
    every = [F.bool_and(F.when(F.col(f"`{c}`").isNotNull(), fits)) for c, _, fits in tests]
    fitted = rows.agg(*[fits.alias(str(i)) for i, fits in enumerate(every)]).first()
    found = {f.name: "string" for f in rows.schema}
    for fits, (name, kind, _) in reversed(list(zip(fitted, tests))):
        if fits:
            found[name] = kind
    return T.StructType([T.StructField(c, T.DataType.fromDDL(kind)) for c, kind in found.items()])


def read_csv_delivery(spark: SparkSession, path: str, schema: T.StructType | None = RAW_PANEL_SCHEMA) -> DataFrame:
    """Every row of the CSV files at ``path``, with the types of ``schema``.

    Without a schema, the types are those of :func:`inferred_schema`.  Fails on a header that names other columns and on a line that does not fit
    the schema.  Null, empty text and NaN stay apart: Spark reads a quoted empty
    field as a marker that no text equals, which is then turned into empty text.
    """
    schema = schema or inferred_schema(spark, path)
    empty = uuid.uuid4().hex
    rows = spark.read.schema(schema).options(
        **CSV_FORMAT, emptyValue=empty, multiLine=True, enforceSchema=False, mode="FAILFAST", maxCharsPerColumn=-1
    )
    texts = {f.name for f in schema if isinstance(f.dataType, T.StringType)}
    found = rows.csv(path)
    return found.select(
        *[F.when(F.col(c) == empty, "").otherwise(F.col(c)).alias(c) if c in texts else c for c in found.columns]
    )
