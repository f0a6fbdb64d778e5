"""From the delivered panel to the keyed panel: one row per (location, date).

The delivered file repeats some rows exactly and delivers some
(location, date) keys twice with different values.  Exact repeats collapse
to one row; a key with two or more different versions cannot be resolved and
is quarantined whole, together with rows whose report day is not a valid
``yyyy-MM-dd`` date.  Every input row ends up either in the keyed panel or in
the quarantine (the quarantine keeps a ``copies`` count per distinct row).

Plan shape: one aggregate per key keeps one row and the smallest and largest
hash of its versions.  Its partial (map-side) step merges whatever a task holds
of a key before the one shuffle, so a key with very many rows reaches it once
per map task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelscope.functions.dates import strict_date
from panelscope.spec import PANEL, RAW_PANEL_SCHEMA, PanelSpec

BAD_DATE = "bad_date"
CONFLICTING_KEY = "conflicting_key"


# Quarantined delivered rows: the raw columns, why, and how many copies.
QUARANTINE_SCHEMA = T.StructType(
    list(RAW_PANEL_SCHEMA.fields)
    + [T.StructField("reason", T.StringType(), True), T.StructField("copies", T.LongType(), True)]
)


class KeyedPanel(NamedTuple):
    panel: DataFrame
    quarantine: DataFrame


def row_hash(columns: list[str]) -> Column:
    """A 64-bit hash of a whole row.  Null equals null and NaN equals NaN.

    Hash functions skip nulls, so where the nulls are is hashed as well.
    """
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def keyed_panel(raw: DataFrame, spec: PanelSpec = PANEL) -> KeyedPanel:
    """Validates report days, collapses exact repeats and isolates conflicts.

    ``raw`` has the report day as text.  The keyed panel has it as a date and
    keeps every other column unchanged, with no filling.  The quarantine has
    the raw columns plus ``reason`` and ``copies``.
    """
    cols = raw.columns
    parsed = raw.withColumn("_day", strict_date(spec.date))

    invalid = (
        parsed.where(F.col("_day").isNull())
        .drop("_day")
        .withColumn("reason", F.lit(BAD_DATE))
        .withColumn("copies", F.lit(1).cast("long"))
    )

    # A key has one version if all its rows have the same hash.
    valid = parsed.where(F.col("_day").isNotNull()).drop("_day")
    version = row_hash(cols)
    keys = valid.groupBy(spec.entity, spec.date).agg(
        F.first(F.struct(*cols)).alias("_row"), F.min(version).alias("_low"), F.max(version).alias("_high")
    )
    single = F.col("_low") == F.col("_high")

    panel = keys.where(single).select("_row.*").withColumn(spec.date, strict_date(spec.date))
    split = keys.where(~single).select(F.col(spec.entity).alias("_entity"), F.col(spec.date).alias("_date"))
    same_key = F.col(spec.entity).eqNullSafe(F.col("_entity")) & (F.col(spec.date) == F.col("_date"))
    conflicts = (
        valid.join(split, same_key, "left_semi")
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("reason", F.lit(CONFLICTING_KEY))
        .select(*cols, "reason", "copies")
    )
    quarantine = invalid.select(*cols, "reason", "copies").unionByName(conflicts)
    return KeyedPanel(panel, quarantine)
