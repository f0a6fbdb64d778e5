"""Inter-quartile-range fences and outlier flags.

Quartiles are discrete: Qp is the smallest value with at least a fraction p
of the rows at or below it, i.e. the value at rank ceil(p * n).

Exact quantiles are found by selection.  Every target has a bracket of values
that holds it, at first all of them.  A ``percentile_approx`` over the bracket
proposes two edges close to the target, and an exact count of the rows below,
at, between and above the edges tells which of these parts the target is in.
Each step leaves a few hundredths of the rows at most, so their number hardly
grows with the data.  Once a bracket holds few rows, its distinct values are
counted and the target is read off.  All targets narrow together, and each
step is one aggregate over the columns as they are.

The estimated form is a single ``percentile_approx`` (``relative_error > 0``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import ROUND_CEILING, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscope.spec import IQR_ALPHA

DEFAULT_ACCURACY = 10000
# Accuracy of the estimates that only propose edges.  One task merges those of all
# partitions, and their size grows with it; exact counts decide in any case.
EDGE_ACCURACY = 500
# Up to so many rows, the values of a bracket are sent to the driver.
FEW_ROWS = 1000


def _fences(q: DataFrame, alpha: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "feature",
        "q1",
        "q3",
        (F.col("q1") - F.lit(alpha) * iqr).alias("lower"),
        (F.col("q3") + F.lit(alpha) * iqr).alias("upper"),
    )


@dataclass
class _Bracket:
    """The values strictly between ``low`` and ``high`` (null: no limit) of a column.

    ``rank`` is the target's rank among the ``rows`` inside.
    """

    feature: str
    p: float
    rank: int
    rows: int
    low: float | None = None
    high: float | None = None
    value: float | None = None

    def inside(self) -> Column:
        v = F.col(self.feature)
        above = F.lit(True) if self.low is None else v > F.lit(self.low)
        below = F.lit(True) if self.high is None else v < F.lit(self.high)
        return v.isNotNull() & above & below

    def narrow(self, edges: tuple[float, float], counts: tuple[int, int, int, int]) -> None:
        """Keeps the part that holds the target.

        ``counts`` are the rows below, at the first edge, between, and at the
        second edge, where only the first two count if the edges are equal.
        """
        parts = [(None, edges[0]), edges[0], edges, edges[1], (edges[1], None)]
        for part, n in zip(parts, [*counts, self.rows]):
            if self.rank > n:
                self.rank -= n
                self.rows -= n
            elif isinstance(part, tuple):
                self.low = self.low if part[0] is None else part[0]
                self.high = self.high if part[1] is None else part[1]
                self.rows = n
                return
            else:
                self.value = part
                return


def _edges(df: DataFrame, brackets: list[_Bracket], accuracy: int) -> list[tuple[float, float]]:
    """Two estimates around the target of each bracket."""
    # The estimates may be off by 1 / accuracy of the rows.
    around = [[min(1.0, max(0.0, b.rank / b.rows + side * 3 / accuracy)) for side in (-1, 1)] for b in brackets]
    row = df.agg(
        *[
            F.percentile_approx(F.when(b.inside(), F.col(b.feature)), p, accuracy).alias(f"q{i}")
            for i, (b, p) in enumerate(zip(brackets, around))
        ]
    ).first()
    return [tuple(q) for q in row]


def _counts(df: DataFrame, brackets: list[_Bracket], edges: list[tuple[float, float]]) -> list[tuple[int, int, int, int]]:
    """Exact counts of the rows of each bracket below, at, between and at its edges."""
    tallies = []
    for i, (b, (low, high)) in enumerate(zip(brackets, edges)):
        v, own = F.col(b.feature), b.inside()
        parts = [v < F.lit(low), v == F.lit(low), (v > F.lit(low)) & (v < F.lit(high)), (v > F.lit(low)) & (v == F.lit(high))]
        tallies += [F.count_if(own & part).alias(f"n{i}_{j}") for j, part in enumerate(parts)]
    row = df.agg(*tallies).first()
    return [tuple(row[4 * i : 4 * i + 4]) for i in range(len(brackets))]


def _read_off(df: DataFrame, brackets: list[_Bracket]) -> None:
    """Solves brackets of at most ``FEW_ROWS`` rows from their distinct values."""
    each = [F.when(b.inside(), F.struct(F.lit(i).alias("i"), F.col(b.feature).alias("v"))) for i, b in enumerate(brackets)]
    values = df.select(F.explode(F.array_compact(F.array(*each))).alias("e")).groupBy("e.i", "e.v").count()
    reached = [0] * len(brackets)
    for i, value, n in values.orderBy("i", "v").collect():
        if reached[i] < brackets[i].rank <= reached[i] + n:
            brackets[i].value = value
        reached[i] += n


def exact_quantiles(
    df: DataFrame,
    features: Sequence[str],
    probs: Sequence[float],
    accuracy: int = EDGE_ACCURACY,
) -> DataFrame:
    """Exact discrete quantiles: one row per (feature, p) with ``value``.

    Nulls are ignored; features without values give no row.  ``df`` is read a
    few times, so cache the result of a long plan first.  The result has
    len(features) * len(probs) rows and is returned as a small local table.
    """
    features = list(features)
    sizes = df.agg(*[F.count(c).alias(c) for c in features]).first()
    # The rank is computed in decimal so p * n is not rounded up by floats.
    brackets = [
        _Bracket(c, float(p), max(1, int((Decimal(repr(float(p))) * sizes[c]).to_integral_value(ROUND_CEILING))), sizes[c])
        for c in features
        for p in probs
        if sizes[c]
    ]
    while large := [b for b in brackets if b.value is None and b.rows > FEW_ROWS]:
        edges = _edges(df, large, accuracy)
        for b, e, n in zip(large, edges, _counts(df, large, edges)):
            b.narrow(e, n)
    if small := [b for b in brackets if b.value is None]:
        _read_off(df, small)
    values = [(b.feature, b.p, b.value) for b in brackets]
    return df.sparkSession.createDataFrame(values, "feature string, p double, value double")


def iqr_bounds(
    df: DataFrame,
    features: Sequence[str],
    alpha: float = IQR_ALPHA,
    relative_error: float = 0.0,
) -> DataFrame:
    """One row per feature: ``feature, q1, q3, lower, upper``.

    ``relative_error = 0`` gives exact discrete quartiles; a positive value
    uses ``percentile_approx`` with accuracy ``1 / relative_error``.
    """
    features = [features] if isinstance(features, str) else list(features)
    if relative_error <= 0:
        qs = exact_quantiles(df, features, [0.25, 0.75])
        q = qs.groupBy("feature").agg(
            F.max(F.when(F.col("p") == 0.25, F.col("value"))).alias("q1"),
            F.max(F.when(F.col("p") == 0.75, F.col("value"))).alias("q3"),
        )
    else:
        long = df.select(*features).unpivot([], features, "feature", "value")
        accuracy = max(1, int(round(1.0 / relative_error)))
        qs = F.percentile_approx("value", [0.25, 0.75], accuracy)
        q = (
            long.groupBy("feature")
            .agg(qs.alias("_q"))
            .select("feature", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
        )
    return _fences(q, alpha)


def flag_outliers(
    df: DataFrame,
    feature: str,
    fences: DataFrame,
    name: str | None = None,
) -> DataFrame:
    """Adds ``<feature>_outlier``: strictly outside the fences, false for null.

    ``fences`` is the one-row-per-feature output of :func:`iqr_bounds`; the
    feature's bounds enter the plan as scalar subqueries, so the flag is a
    plain projection of the rows and no join is planned.
    """
    name = name or f"{feature}_outlier"
    one = fences.where(F.col("feature") == F.lit(feature))
    lo = one.select("lower").scalar()
    hi = one.select("upper").scalar()
    v = F.col(feature)
    return df.withColumn(name, F.coalesce((v < lo) | (v > hi), F.lit(False)))


def outlier_rows(
    df: DataFrame,
    features: Sequence[str],
    fences: DataFrame,
    keep: Sequence[str],
) -> DataFrame:
    """One row per (keep..., feature) whose value lies strictly outside.

    The fence table has one row per feature, a size bound set by the schema,
    so it is broadcast to the unpivoted rows.
    """
    long = df.select(*keep, *features).unpivot(list(keep), list(features), "feature", "value")
    f = fences.select("feature", "lower", "upper")
    return (
        long.join(F.broadcast(f), "feature")
        .where((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
        .select(*keep, "feature", "value")
    )


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Estimated quantiles of ``value`` per group plus the exact row count.

    Output: ``by..., n, q`` where ``q`` is an array aligned with ``probs``.
    Each estimate is a value of the group whose rank is within
    ``n / accuracy`` of the exact discrete quantile's rank.
    """
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("q"),
    )
