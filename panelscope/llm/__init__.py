"""Operators for preparing language-model training data on Spark.

Each module holds one operator with a general DataFrame interface and the
function of ``(spark, data_dir)`` that applies it to the stored tables.
"""
