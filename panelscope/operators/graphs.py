"""Groups and distances in a graph that is given as a table of links.

Both run in rounds of joins and end when a round finds nothing new.  Each
round's table is written to the shared folder, so a lost executor repeats one
round at most.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscope.session import cut_lineage


# ``_surroundings`` widen as long as that takes at most this many rows for each link.
ROWS_PER_LINK = 200
ROWS_PER_TASK = 100_000


def linked_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``layer, node, group``: the smallest node that each node hangs together with.

    ``nodes`` has ``layer, node`` without repeats, ``links`` has ``layer, a, b``
    in one direction or both.  Layers are separate graphs that are worked on
    together.  Besides the groups of its neighbours, a node takes over the group of its
    group, so long chains need few rounds.
    """
    both = links.select("layer", "a", "b").union(links.select("layer", "b", "a"))
    ends = [nodes.select("layer", F.col("node").alias(end)) for end in "ab"]
    both = cut_lineage(both.join(ends[0], ["layer", "a"], "left_semi").join(ends[1], ["layer", "b"], "left_semi").distinct())
    groups = cut_lineage(nodes.select("layer", "node", F.col("node").alias("group"), F.lit(True).alias("moved")))
    while not groups.where("moved").isEmpty():
        near = both.join(groups.select("layer", F.col("node").alias("b"), "group"), ["layer", "b"])
        seen = groups.select("layer", "node", "group").union(near.select("layer", "a", "group"))
        least = seen.groupBy("layer", "node").agg(F.min("group").alias("group"))
        further = groups.select("layer", F.col("node").alias("group"), F.col("group").alias("further"))
        jumped = least.join(further, ["layer", "group"]).select("layer", "node", F.least("group", "further").alias("group"))
        old = groups.select("layer", "node", F.col("group").alias("old"))
        groups = cut_lineage(jumped.join(old, ["layer", "node"]).select("layer", "node", "group", (F.col("group") != F.col("old")).alias("moved")))
    return groups.drop("moved")


def _keep(df: DataFrame, rows: int) -> DataFrame:
    """``df``, made from ``rows`` rows, stored in as few files as they need.

    Rounds over small tables would otherwise spend their time on empty files.
    """
    return cut_lineage(df.coalesce(rows // ROWS_PER_TASK + 1))


def _rows_ahead(rim: DataFrame, near: DataFrame) -> int:
    """How many rows the join of ``rim`` with ``near`` on ``a`` has."""
    sizes = near.groupBy("a").agg(F.count("*").alias("rows"))
    return rim.groupBy("a").count().join(sizes, "a").agg(F.sum(F.col("count") * F.col("rows"))).first()[0] or 0


def _surroundings(links: DataFrame) -> tuple[DataFrame, int]:
    """``a, b, far``: fewest links between nodes at most ``radius`` apart, and that radius.

    Each round doubles the radius.  The rounds end once the next one would need more
    rows than the links allow, so the table stays in proportion to them.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    near, radius = _keep(both.withColumn("far", F.lit(1)), 2 * links.count()), 1
    most = ROWS_PER_LINK * near.count()
    while True:
        rim = near.where(F.col("far") == radius).select(F.col("a").alias("start"), F.col("b").alias("a"))
        size = _rows_ahead(rim, near)
        if not 0 < size <= most:
            return near, radius
        further = rim.join(near, "a").where("start <> b").select("start", "b", F.col("far") + radius)
        near = _keep(near.union(further).groupBy("a", "b").agg(F.min("far").alias("far")), size)
        radius *= 2


def steps_from(starts: DataFrame, links: DataFrame) -> DataFrame:
    """``start, node, steps``: fewest links from every start to all it can reach.

    ``starts`` has ``start, node``, where a start may have several nodes, and
    ``links`` has ``a, b`` in one direction or both.  Each round goes as far as
    the surroundings of a node do, so long chains need few rounds.
    """
    near, radius = _surroundings(links)
    # One row per node, as every round reads them all.
    around = near.groupBy("a").agg(F.count("*").alias("rows"), F.collect_list(F.struct("b", "far")).alias("around"))
    around = _keep(around, near.count())
    found = [_keep(starts.select("start", "node", F.lit(0).alias("steps")).distinct(), starts.count())]
    for last in count(0, radius):
        # Whatever lies further away is reached through a node at exactly this distance.
        rim = found[-1].where(F.col("steps") == last).select("start", F.col("node").alias("a")).join(around, "a")
        size = rim.agg(F.sum("rows")).first()[0]
        if not size:
            return reduce(DataFrame.union, found)
        ahead = rim.select("start", F.inline("around")).groupBy("start", F.col("b").alias("node")).agg((F.min("far") + last).alias("steps"))
        # Links go both ways, so this can only come back to what the last two rounds found.
        found.append(_keep(ahead.join(reduce(DataFrame.union, found[-2:]), ["start", "node"], "left_anti"), size))
