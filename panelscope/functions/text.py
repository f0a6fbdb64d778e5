"""Presentation labels built from values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def signed_percent_label(pct: Column | str, digits: int = 1) -> Column:
    """Renders a percentage with an explicit sign, e.g. ``+50.0%``.

    The value is rounded half away from zero first; a result of zero is
    written as ``+0.0%`` whatever the sign of the unrounded value.
    """
    c = F.col(pct) if isinstance(pct, str) else pct
    r = F.round(c, digits)
    r = F.when(r == 0, F.lit(0.0)).otherwise(r)
    sign = F.when(r >= 0, F.lit("+")).otherwise(F.lit(""))
    return F.when(
        r.isNotNull(), F.concat(sign, F.format_string(f"%.{digits}f", r), F.lit("%"))
    )


def join_names(names: Column | str, sep: str = ", ") -> Column:
    """Joins an array of names sorted by code point; empty string for none."""
    c = F.col(names) if isinstance(names, str) else names
    return F.coalesce(F.array_join(F.array_sort(c), sep), F.lit(""))


def format_metric(value: Column | str, digits: int = 2, percent: bool = False) -> Column:
    """Renders a number with fixed decimals, optionally times 100 with '%'.

    The value is rounded half away from zero before formatting, so the text
    never depends on how the formatter breaks ties.  Zero has no sign.
    """
    c = F.col(value) if isinstance(value, str) else value
    scaled = c * F.lit(100.0) if percent else c
    rounded = F.round(scaled, digits)
    text = F.format_string(f"%.{digits}f", F.when(rounded == 0, F.lit(0.0)).otherwise(rounded))
    return F.concat(text, F.lit("%")) if percent else text
