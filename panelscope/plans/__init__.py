"""The named analyses.

Every analysis is a function ``(spark, data_dir) -> DataFrame`` that reads
the tables in ``data_dir`` and returns a lazy plan (writes, model fits and a
few bounded scalar statistics run eagerly).  Where an analysis can be stated
in SQL, the module beside it carries that SQL as a constant, used by the
tests as an independent statement of the result.
"""
