"""Readers for the input tables, always with their declared schemas."""

from panelscope.sources.delivery import read_csv_delivery, write_csv_delivery
from panelscope.sources.tables import (
    read_borders,
    read_boundaries,
    read_country_days,
    read_indicator_updates,
    table_path,
)

__all__ = [
    "read_csv_delivery",
    "read_borders",
    "read_boundaries",
    "read_country_days",
    "read_indicator_updates",
    "table_path",
    "write_csv_delivery",
]
