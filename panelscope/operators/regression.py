"""Ordinary least squares over a table of any size.

The rows only enter through one aggregate of means, deviations and
correlations, which Spark merges map-side.  Solving for a handful of
coefficients then takes that single row.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

CONSTANT = "constant"
FIT_SCHEMA = "term string, coefficient double, std_error double, effect double, rows bigint, r_squared double"
# Features count as collinear if their correlation matrix has a smaller eigenvalue.
LEAST_EIGENVALUE = 1e-10


def linear_fit(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """``target`` explained as a constant plus a multiple of each feature.

    One row per term.  ``effect`` is the coefficient times the feature's
    standard deviation, so it does not depend on the feature's unit.  No rows
    if there are no more rows than terms, or no unique solution.  A constant
    target has no ``r_squared``.
    """
    columns = [target, *features]
    moments = df.agg(
        F.count("*").alias("rows"),
        F.array(*[F.avg(c) for c in columns]).alias("means"),
        F.array(*[F.stddev_samp(c) for c in columns]).alias("deviations"),
        F.array(*[F.covar_samp(target, f) for f in features]).alias("with_target"),
        F.array(*[F.covar_samp(a, b) for a, b in combinations(features, 2)]).alias("between"),
    )

    found = moments.first()
    rows = _solution(found, features) if found["rows"] > len(columns) else []
    return df.sparkSession.createDataFrame(rows, FIT_SCHEMA)


def _solution(moments: Row, features: list[str]) -> list[tuple]:
    """The fit from its moments, on features scaled to unit deviation; nothing if not unique."""
    means, deviations = (np.asarray(v, dtype=float) for v in (moments.means, moments.deviations))
    scale, n = deviations[1:], moments["rows"]
    if not (np.isfinite(deviations).all() and (scale > 0).all()):
        return []
    correlations = np.eye(len(features))
    upper = np.triu_indices(len(features), 1)
    correlations[upper] = np.asarray(moments.between, dtype=float) / (scale[upper[0]] * scale[upper[1]])
    correlations.T[upper] = correlations[upper]
    if np.linalg.eigvalsh(correlations)[0] < LEAST_EIGENVALUE:
        return []
    inverse = np.linalg.inv(correlations)
    with_target = np.asarray(moments.with_target, dtype=float) / scale
    effects = inverse @ with_target
    variance, explained = deviations[0] ** 2, with_target @ effects
    noise = max(variance - explained, 0.0) * (n - 1) / (n - len(features) - 1)
    centre = means[1:] / scale
    errors = np.sqrt(noise * np.diag(inverse) / (n - 1)) / scale
    constant_error = np.sqrt(noise * (1 / n + centre @ inverse @ centre / (n - 1)))
    r_squared = float(explained / variance) if variance > 0 else None
    constant = (CONSTANT, float(means[0] - centre @ effects), float(constant_error), None, n, r_squared)
    terms = zip(features, (effects / scale).tolist(), errors.tolist(), effects.tolist())
    return [constant, *((*term, n, r_squared) for term in terms)]
