"""Daily leaderboards and how they change from one board date to the next.

``daily_top_k`` ranks with ``row_number`` over a window partitioned by date.
Because the rank is filtered with ``<= k``, Spark plans a partial
``WindowGroupLimit`` before the exchange: each map task ships at most k rows
per date, so the shuffle stays k x dates x tasks however many locations
report.  The change operators then work on the boards only (k rows per date).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscope.operators.cleaning import reported
from panelscope.spec import PANEL, PanelSpec

ENTERED = "entered"
LEFT = "left"


def daily_top_k(
    df: DataFrame,
    metric: str,
    k: int = 10,
    by: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    spec: PanelSpec = PANEL,
) -> DataFrame:
    """The k highest rows per group (default: per date), ties by entity.

    Output: ``by..., rank, entity, keep..., metric`` with ``rank`` 1..k.
    A group with fewer rows has fewer ranks.
    """
    by = list(by or [spec.date])
    w = Window.partitionBy(*by).orderBy(F.col(metric).desc(), F.col(spec.entity).asc())
    return (
        df.select(*by, spec.entity, *keep, metric)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*by, "rank", spec.entity, *keep, metric)
    )


def previous_board_dates(board: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """``date, previous_date`` for every board date (null for the first).

    The window runs over one row per board date, a count bounded by the
    panel's day span, never over the panel rows.
    """
    dates = board.select(spec.date).distinct()
    return dates.withColumn(
        "previous_date", F.lag(spec.date).over(Window.orderBy(spec.date))
    )


def board_changes(board: DataFrame, include_last: bool = True, spec: PanelSpec = PANEL) -> DataFrame:
    """Who entered and who left each board since the previous board date.

    Output ``date, change, entity``.  The first board date gives no row, and
    a change of rank alone gives no row.  ``include_last=False`` leaves out
    the changes of the last board date.  The per-date member sets hold at
    most k names and the window runs over one row per board date.
    """
    members = board.groupBy(spec.date).agg(F.collect_set(spec.entity).alias("members"))
    w = Window.orderBy(spec.date)
    with_prev = members.withColumn("previous", F.lag("members").over(w)).where(
        F.col("previous").isNotNull()
    )
    if not include_last:
        with_prev = with_prev.where(F.col(spec.date) < board.agg(F.max(spec.date)).scalar())
    entered = with_prev.select(
        spec.date, F.lit(ENTERED).alias("change"),
        F.explode(F.array_except("members", "previous")).alias(spec.entity),
    )
    left = with_prev.select(
        spec.date, F.lit(LEFT).alias("change"),
        F.explode(F.array_except("previous", "members")).alias(spec.entity),
    )
    return entered.unionByName(left)


def endpoint_boards(board: DataFrame, cols: Sequence[str], spec: PanelSpec = PANEL) -> DataFrame:
    """All rows of the first and of the last board date, marked by ``endpoint``."""
    first = board.agg(F.min(spec.date)).scalar()
    last = board.agg(F.max(spec.date)).scalar()
    return board.where(F.col(spec.date) == first).select(
        F.lit("first").alias("endpoint"), *cols
    ).unionByName(
        board.where(F.col(spec.date) == last).select(F.lit("last").alias("endpoint"), *cols)
    )


def rank_movement(board: DataFrame, spec: PanelSpec = PANEL) -> DataFrame:
    """Each board row's rank on the previous board date and its movement.

    ``movement = previous_rank - rank``: positive when the entity rose.
    """
    prev = previous_board_dates(board, spec)
    cur = board.select(spec.date, spec.entity, "rank").join(prev, spec.date)
    earlier = board.select(
        F.col(spec.date).alias("previous_date"),
        F.col(spec.entity),
        F.col("rank").alias("previous_rank"),
    )
    return cur.join(earlier, ["previous_date", spec.entity], "left").select(
        spec.date, spec.entity, "rank", "previous_rank",
        (F.col("previous_rank") - F.col("rank")).alias("movement"),
    )


def extreme_entities(
    df: DataFrame,
    metric: str,
    require: Sequence[str] = (),
    n: int = 5,
    keep: Sequence[str] = (),
    spec: PanelSpec = PANEL,
) -> DataFrame:
    """The n highest and n lowest rows by ``metric`` among rows whose
    ``require`` columns are all reported; ties by entity.

    Output ``list`` ('highest' / 'lowest'), ``rank`` 1..n, the entity,
    ``metric`` and ``keep`` columns.  Each list is an ``orderBy`` + ``limit``
    (a per-partition top-n), ranked after the limit on n rows only.
    """
    candidates = reported(df, require)

    def one(name: str, ascending: bool) -> DataFrame:
        m = F.col(metric).asc() if ascending else F.col(metric).desc()
        order = [m, F.col(spec.entity).asc()]
        top = candidates.orderBy(*order).limit(n)
        return top.select(
            F.lit(name).alias("list"),
            F.row_number().over(Window.orderBy(*order)).alias("rank"),
            spec.entity, metric, *keep,
        )

    return one("highest", False).unionByName(one("lowest", True))
