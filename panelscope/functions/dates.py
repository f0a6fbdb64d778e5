"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A report day must be written exactly as four-digit year, two-digit month and
# two-digit day joined by hyphens.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(text: Column | str) -> Column:
    """Parses ``yyyy-MM-dd`` text into a date, null for anything else.

    Other layouts, padding and impossible days such as February 30 give
    null instead of failing the job, so bad rows can be quarantined.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(
        (F.length(c) == 10) & c.rlike(ISO_DAY_PATTERN),
        F.try_to_date(c, "yyyy-MM-dd"),
    )


def date_label(date: Column | str, fmt: str = "MM-dd") -> Column:
    """Renders a date as text, by default as two-digit month and day."""
    c = F.col(date) if isinstance(date, str) else date
    return F.date_format(c, fmt)
