"""Correlations within entities and between the series of entity pairs.

Per-entity correlation is one grouped aggregate of co-moments, merged
map-side, so a roll-up with a large share of the rows is no hot spot.

All-pairs correlation treats entities as variables and report dates as
observations.  Each member's series becomes one standardised array
``z = (v - mean) / ||v - mean||`` (members report on every report date, so
arrays align by position), and ``r(a, b)`` is the dot product ``z_a . z_b``.
Pairs are formed block by block: members are hashed into B blocks and the
block pair (i, j), i <= j, is the join key, so each task multiplies at most
``block_size x block_size`` arrays and no key carries all pairs of a date.
The output itself has n(n-1)/2 rows, which is the result asked for.

If only strong correlations are wanted, :func:`pairs_above` does not form all pairs.
Two standardised series lie ``sqrt(2 - 2r)`` apart, and their first Fourier
coefficients are never further apart than they are.  Series are
put into grid cells by these coefficients, with cells as wide as the distance
that the threshold allows, so only neighbouring cells can hold a strong pair.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscope.functions.stats import pearson_r
from panelscope.operators.cleaning import is_reported
from panelscope.session import cut_lineage
from panelscope.spec import PANEL, PanelSpec

DEFAULT_BLOCK_SIZE = 512


def entity_correlation(
    df: DataFrame, x: str, y: str, min_reports: int = 6, spec: PanelSpec = PANEL
) -> DataFrame:
    """Pearson r of x and y per entity over rows where x is reported.

    Entities with fewer than ``min_reports`` such rows, and entities whose r
    is undefined (x or y constant), give no row.  Output:
    ``entity, reports, r``.
    """
    return (
        df.where(is_reported(x))
        .groupBy(spec.entity)
        .agg(F.count(F.lit(1)).cast("long").alias("reports"), pearson_r(x, y).alias("r"))
        .where((F.col("reports") >= min_reports) & F.col("r").isNotNull())
    )


def correlation_extremes(
    corrs: DataFrame, n: int = 10, value: str = "r", spec: PanelSpec = PANEL
) -> DataFrame:
    """The n highest and n lowest signed values, ties by entity.

    Output ``list, rank, entity, value``; the two lists may overlap.  Each
    list is a top-n (``orderBy`` + ``limit``), ranked after the limit.
    """

    def one(name: str, order: Column) -> DataFrame:
        keys = [order, F.col(spec.entity).asc()]
        top = corrs.orderBy(*keys).limit(n)
        return top.select(
            F.lit(name).alias("list"),
            F.row_number().over(Window.orderBy(*keys)).alias("rank"),
            spec.entity,
            value,
        )

    return one("highest", F.col(value).desc()).unionByName(one("lowest", F.col(value).asc()))


def standardized_series(series: DataFrame, col: str = "series") -> DataFrame:
    """Adds ``z``: the centred series scaled to unit length; null if constant."""
    v = F.col(col)
    n = F.size(v)
    mean = F.aggregate(v, F.lit(0.0), lambda acc, e: acc + e) / n
    centred = F.transform(v, lambda e: e - mean)
    norm = F.sqrt(F.aggregate(centred, F.lit(0.0), lambda acc, e: acc + e * e))
    constant = F.array_min(v) == F.array_max(v)
    return series.withColumn(
        "z",
        F.when(~constant & (norm > 0), F.transform(centred, lambda e: e / norm)),
    )


def _unit_dot(za: str, zb: str) -> Column:
    """r of two standardised series; null if either is."""
    dot = F.aggregate(F.zip_with(za, zb, lambda p, q: p * q), F.lit(0.0), lambda acc, e: acc + e)
    # Rounding can push a perfect correlation a hair past +-1.
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot))
    return F.when(F.col(za).isNotNull() & F.col(zb).isNotNull(), r)


def pair_correlations(
    series: DataFrame,
    n_members: int,
    block_size: int = DEFAULT_BLOCK_SIZE,
    spec: PanelSpec = PANEL,
) -> DataFrame:
    """Pearson r for every unordered pair of aligned series.

    ``series`` has ``entity, series`` (equal-length arrays aligned by
    position).  Output ``entity_a, entity_b, r`` with ``entity_a < entity_b``;
    r is null when either series is constant.
    """
    blocks = max(1, math.ceil(n_members / block_size))
    z = standardized_series(series).select(
        F.col(spec.entity).alias("e"),
        "z",
        F.pmod(F.xxhash64(spec.entity), F.lit(blocks)).cast("int").alias("blk"),
    )
    last = F.lit(blocks - 1)
    # Left side: block i meets every block j >= i; right side: block j meets
    # every block i <= j.  Both replicate each member at most B times.
    left = z.select(
        F.col("e").alias("ea"), F.col("z").alias("za"), F.col("blk").alias("i"),
        F.explode(F.sequence(F.col("blk"), last)).alias("j"),
    )
    right = z.select(
        F.col("e").alias("eb"), F.col("z").alias("zb"), F.col("blk").alias("j"),
        F.explode(F.sequence(F.lit(0), F.col("blk"))).alias("i"),
    )
    # Block pair (i, j) with i < j meets each of its member pairs exactly
    # once; within a block (i = j) each pair meets twice, so keep one order.
    pairs = left.join(right, ["i", "j"]).where((F.col("i") < F.col("j")) | (F.col("ea") < F.col("eb")))
    return pairs.select(
        F.least("ea", "eb").alias("entity_a"),
        F.greatest("ea", "eb").alias("entity_b"),
        _unit_dot("za", "zb").alias("r"),
    )


def strong_pairs(pairs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs with r strictly above ``threshold`` (undefined r never passes)."""
    return pairs.where(F.col("r") > threshold)


def _fourier(z: str, frequency: int) -> list[Column]:
    """The cosine and sine coefficient of a series; 0 beyond what its length carries."""
    n = F.size(z)
    scale = F.when(n > 2 * frequency, F.sqrt(F.lit(2.0) / n)).otherwise(0.0)

    def coefficient(wave) -> Column:
        waves = F.transform(z, lambda v, i: v * wave(i * (2 * math.pi * frequency) / n))
        return F.aggregate(waves, F.lit(0.0), lambda acc, e: acc + e) * scale

    return [coefficient(F.cos), coefficient(F.sin)]


def near_pairs(series: DataFrame, distance: float, block_size: int, spec: PanelSpec = PANEL) -> DataFrame:
    """``ea, za, eb, zb``: pairs whose first coefficients are at most ``distance`` apart.

    ``series`` has the standardised ``z``.  A crowded cell is dealt to blocks,
    so no task meets more than ``block_size`` series of a side.
    """
    coefficients = F.array(*[c for f in (1, 2) for c in _fourier("z", f)])
    placed = series.where(F.col("z").isNotNull()).select(F.col(spec.entity).alias("e"), "z", coefficients.alias("c"))
    placed = cut_lineage(placed.withColumn("cell", F.transform("c", lambda x: F.floor(x / distance))))
    cells = placed.groupBy("cell").agg(F.ceil(F.count("*") / block_size).cast("int").alias("blocks"))
    around = F.array(*[F.array(*map(F.lit, step)) for step in product((-1, 0, 1), repeat=4)])
    steps = cells.select(F.col("cell").alias("a"), F.col("blocks").alias("na"), F.explode(around).alias("step"))
    steps = steps.withColumn("b", F.zip_with("a", "step", lambda x, y: x + y)).where("a <= b").drop("step")
    met = steps.join(cells.select(F.col("cell").alias("b"), F.col("blocks").alias("nb")), "b")

    def side(own: str, other: str) -> DataFrame:
        members = placed.select(F.col("e").alias(f"e{own}"), F.col("z").alias(f"z{own}"), F.col("c").alias(f"c{own}"), F.col("cell").alias(own))
        return members.join(met, own).select(
            "a", "b", f"e{own}", f"z{own}", f"c{own}",
            F.pmod(F.xxhash64(f"e{own}"), F.col(f"n{own}")).cast("int").alias(f"i{own}"),
            F.explode(F.sequence(F.lit(0), F.col(f"n{other}") - 1)).alias(f"i{other}"),
        )

    pairs = side("a", "b").join(side("b", "a"), ["a", "b", "ia", "ib"]).where("a < b or ea < eb")
    apart = F.aggregate(F.zip_with("ca", "cb", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, e: acc + e)
    return pairs.where(apart <= distance * distance).select("ea", "za", "eb", "zb")


def pairs_above(
    series: DataFrame, threshold: float = 0.8, block_size: int = DEFAULT_BLOCK_SIZE, spec: PanelSpec = PANEL
) -> DataFrame:
    """The pairs of :func:`pair_correlations` with r strictly above ``threshold``."""
    # A hair wider, so that rounding loses no pair.
    distance = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6
    pairs = near_pairs(standardized_series(series), distance, block_size, spec).select(
        F.least("ea", "eb").alias("entity_a"), F.greatest("ea", "eb").alias("entity_b"), _unit_dot("za", "zb").alias("r")
    )
    return strong_pairs(pairs, threshold)


def bordering_pairs(codes: DataFrame, borders: DataFrame) -> DataFrame:
    """Entities that share a border, each pair once with ``entity_a < entity_b``.

    ``codes`` maps ``entity -> code``; ``borders`` lists ``iso_a, iso_b`` in
    either order and possibly repeatedly.
    """
    a = codes.select(F.col("entity").alias("a"), F.col("code").alias("iso_a"))
    b = codes.select(F.col("entity").alias("b"), F.col("code").alias("iso_b"))
    pairs = borders.select("iso_a", "iso_b").join(a, "iso_a").join(b, "iso_b").where("a <> b")
    return pairs.select(F.least("a", "b").alias("entity_a"), F.greatest("a", "b").alias("entity_b")).distinct()


def listed_correlations(series: DataFrame, pairs: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """Pearson r of the listed pairs ``entity_a, entity_b`` that both have a series.

    Takes and gives what :func:`pair_correlations` does, for these pairs only.
    """
    z = standardized_series(series)
    a = z.select(F.col(spec.entity).alias("entity_a"), F.col("z").alias("za"))
    b = z.select(F.col(spec.entity).alias("entity_b"), F.col("z").alias("zb"))
    return pairs.join(a, "entity_a").join(b, "entity_b").select("entity_a", "entity_b", _unit_dot("za", "zb").alias("r"))


__all__ = [
    "bordering_pairs",
    "correlation_extremes",
    "entity_correlation",
    "listed_correlations",
    "pair_correlations",
    "pairs_above",
    "standardized_series",
    "strong_pairs",
]
