"""Spark-native analytics for entity-by-day panels.

The package reads a wide location-by-day table of public-health indicators
(a *panel*), keys and cleans it, and answers the usual questions about it --
daily leaderboards, regional time series, map frames, correlations and
clusters -- as lazy Spark DataFrame plans.  It also keeps the panel current
from a feed of cell revisions, in batch or as a Structured Streaming job.

Layout:

* ``sources``   -- readers with declared schemas for the input tables.
* ``functions`` -- column expressions (strict dates, labels, Pearson r).
* ``operators`` -- reusable ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- the named analyses, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` -- incremental versions of the ingest and revision jobs.
"""

from panelscope.spec import PanelSpec, PANEL

__all__ = ["PanelSpec", "PANEL"]
