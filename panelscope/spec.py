"""Column roles, declared schemas and the analysis constants of the panel."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class PanelSpec:
    """Names the key columns of an entity-by-day panel.

    The operators take a spec so that the same code serves any panel whose
    entity, date, grouping and code columns are named differently.
    """

    entity: str = "location"
    date: str = "date"
    group: str = "continent"
    code: str = "iso_code"

    @property
    def key(self) -> list[str]:
        return [self.entity, self.date]


PANEL = PanelSpec()

# Label (string) columns of the delivered panel, in file order.
LABEL_COLUMNS = ["iso_code", "location", "continent", "date", "tests_units"]

# Measure (double) columns of the delivered panel, in file order.
MEASURE_COLUMNS = [
    "population",
    "new_cases",
    "total_cases",
    "total_deaths",
    "total_cases_per_million",
    "total_deaths_per_million",
    "hosp_patients",
    "icu_patients",
    "reproduction_rate",
    "new_tests",
    "new_tests_smoothed",
    "new_vaccinations",
    "total_vaccinations",
    "excess_mortality",
    "excess_mortality_cumulative_per_million",
    "female_smokers",
    "male_smokers",
    "diabetes_prevalence",
    "cardiovasc_death_rate",
    "human_development_index",
]

PANEL_COLUMNS = LABEL_COLUMNS + MEASURE_COLUMNS

# The panel as its publisher delivers it: every column nullable, the report
# day still text.  Reading with this schema avoids an inference pass and the
# type drift inference brings (dates read as dates, whole numbers as int).
RAW_PANEL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in LABEL_COLUMNS]
    + [T.StructField(c, T.DoubleType(), True) for c in MEASURE_COLUMNS]
)

# The keyed panel: the same columns with the report day as a date value.
KEYED_PANEL_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DateType() if f.name == "date" else f.dataType, True)
        for f in RAW_PANEL_SCHEMA.fields
    ]
)

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType(), True),
        T.StructField("iso_code", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("date", T.StringType(), True),
        T.StructField("indicator", T.StringType(), True),
        T.StructField("value", T.DoubleType(), True),
        T.StructField("published_at", T.TimestampType(), True),
        T.StructField("source", T.StringType(), True),
    ]
)

BOUNDARIES_SCHEMA = T.StructType(
    [
        T.StructField("adm0_a3", T.StringType(), True),
        T.StructField("admin", T.StringType(), True),
        T.StructField("geometry", T.StringType(), True),
    ]
)

BORDERS_SCHEMA = T.StructType(
    [
        T.StructField("iso_a", T.StringType(), True),
        T.StructField("iso_b", T.StringType(), True),
        T.StructField("border_km", T.DoubleType(), True),
    ]
)

# The study window of the analyses, both ends included.
STUDY_START = dt.date(2021, 1, 1)
STUDY_END = dt.date(2021, 2, 28)

# Fill values for missing labels: roll-up rows have no continent.
ROLLUP_CONTINENT = "OWID"
UNKNOWN_TESTS_UNITS = "no info"
LABEL_FILLS = {"continent": ROLLUP_CONTINENT, "tests_units": UNKNOWN_TESTS_UNITS}

# The six continents, by their exact names in the panel.
CONTINENTS = ["Africa", "Asia", "Europe", "North America", "Oceania", "South America"]

# Roll-up locations left out of the per-location correlations.
CORRELATION_EXCLUDED_LOCATIONS = [
    "Europe",
    "World",
    "Asia",
    "North America",
    "South America",
    "Africa",
    "Oceania",
    "Upper middle income",
]

# The four health-risk attributes of the health profile.
HEALTH_FEATURES = [
    "female_smokers",
    "male_smokers",
    "diabetes_prevalence",
    "cardiovasc_death_rate",
]

# Centre of the two-slope colour scale of the world case map.
WORLD_CASES_CENTER = 1629258.08

# Map dimension: the boundary export's name column value that is dropped.
BOUNDARY_EXCLUDED_NAMES = ["Antarctica"]

# Outlier fences sit this many inter-quartile ranges beyond the quartiles.
IQR_ALPHA = 1.5
