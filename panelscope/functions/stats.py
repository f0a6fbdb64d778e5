"""Statistical aggregate expressions that never raise on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson_r(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation of the non-null (x, y) pairs of a group.

    Null, never an error, when either side is constant: the co-moments are
    computed by Spark's streaming covariance aggregates, which merge partial
    results, so the aggregate runs map-side before any shuffle.
    """
    xc, yc = _col(x), _col(y)
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    den = F.sqrt(sxx * syy)
    # A constant side is detected exactly (min = max), not from a co-moment
    # that rounding could leave a hair above zero.
    varying = (F.min(xc) != F.max(xc)) & (F.min(yc) != F.max(yc))
    return F.when(varying & (den > 0), F.try_divide(sxy, den))


def safe_pct_change(first: Column | str, last: Column | str) -> Column:
    """``100 * (last - first) / first``; null when first is 0 or null."""
    f, l = _col(first), _col(last)
    return F.when(f != 0, F.try_divide((l - f) * F.lit(100.0), f))
