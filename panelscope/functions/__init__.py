"""Column expressions shared by the operators."""

from panelscope.functions.dates import date_label, strict_date
from panelscope.functions.stats import pearson_r, safe_pct_change
from panelscope.functions.text import format_metric, join_names, signed_percent_label

__all__ = [
    "date_label",
    "format_metric",
    "join_names",
    "pearson_r",
    "safe_pct_change",
    "signed_percent_label",
    "strict_date",
]
