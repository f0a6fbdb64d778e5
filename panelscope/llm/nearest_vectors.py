"""Exact nearest neighbours by inner product, as a block matrix join.

Queries and candidates are cut into blocks; each pair of blocks meets in one
task.  There an int8 product of the whole tile gives every score with an error
bound, only pairs that can still reach the top are scored again in double
precision, and a heap keeps the best of each query.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelscope.llm.tables import read_table, stored

# Vectors in a block: as many as fit, fewer if some cores would have no block.
BLOCK_BYTES, LEAST_ROWS = 1 << 26, 4096
# Queries and candidates multiplied at once inside a task.
TILE_QUERIES, TILE_ROWS = 256, 4096
FLOAT_SLACK = 1e-6


def usable_vectors(df: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (doubles) of the vectors that take part.

    Left out: null ids, null or all-zero vectors, and vectors with a null or
    non-finite component.  Of several vectors with one id the smallest stays.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        df.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
        .groupBy("vec_id")
        .agg(F.min(vector).alias("embedding"))
    )


def _quantised(v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes, scale, and the norms of the coded vector and of its error."""
    scale = np.abs(v).max(axis=1) / 127
    codes = np.rint(v / scale[:, None]).astype(np.int8)
    coded = codes * scale[:, None]
    return codes, scale, np.linalg.norm(coded, axis=1), np.linalg.norm(v - coded, axis=1)


def nearest_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int
) -> list[list[tuple[float, int]]]:
    """Per query the ``k`` best ``(-score, id)`` of ``rows``, its own id left out."""
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    q_codes, q_scale, _, q_error = _quantised(queries)
    q_norm = np.linalg.norm(queries, axis=1)
    for start in range(0, len(ids), TILE_ROWS):
        part, part_ids = rows[start : start + TILE_ROWS], ids[start : start + TILE_ROWS]
        codes, scale, coded_norm, error = _quantised(part)
        # float32 holds these integer sums exactly, and its product is fast.
        codes = codes.astype(np.float32).T
        for first in range(0, len(query_ids), TILE_QUERIES):
            own = slice(first, first + TILE_QUERIES)
            rough = (q_codes[own].astype(np.float32) @ codes) * q_scale[own, None] * scale
            # |qv - q'v'| <= |q - q'| |v'| + |q| |v - v'|
            bound = q_error[own, None] * coded_norm + q_norm[own, None] * error
            bound += FLOAT_SLACK * q_norm[own, None] * (coded_norm + error)
            mine = query_ids[own, None] == part_ids
            low = np.where(mine, -np.inf, rough - bound)
            high = np.where(mine, -np.inf, rough + bound)
            floor = np.partition(low, -k, axis=1)[:, -k] if len(part_ids) > k else np.full(len(low), -np.inf)
            for i in range(len(low)):
                kept = best[first + i]
                least = max(floor[i], -kept[-1][0] if len(kept) == k else -np.inf)
                near = np.flatnonzero((high[i] >= least) & ~mine[i])
                if len(near):
                    scores = (part[near] * queries[first + i]).sum(axis=1)
                    found = zip((-scores).tolist(), part_ids[near].tolist())
                    best[first + i] = heapq.nsmallest(k, [*kept, *found])
    return best


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products.

    Both inputs have ``vec_id`` and ``embedding`` as ``usable_vectors`` gives
    them.  Every candidate with another id is considered; ties go to the
    smaller id; vectors are compared with those of their own length only.
    """

    def in_blocks(df: DataFrame, own: str, other: str, n_own: int, n_other: int) -> DataFrame:
        # Copies for every block of the other side; blocks are filled in turn.
        return df.select(
            F.size("embedding").alias("width"),
            F.pmod(F.monotonically_increasing_id(), F.lit(n_own)).alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<long>")).alias(other),
            "vec_id",
            "embedding",
        )

    def tile(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = asked["vec_id"].to_numpy()
        best = nearest_in_tile(
            ids, np.stack(asked["embedding"]), rows["vec_id"].to_numpy(), np.stack(rows["embedding"]), k
        )
        flat = [(q, v, -s) for q, found in zip(ids.tolist(), best) for s, v in found]
        return pd.DataFrame(flat, columns=["query_id", "vec_id", "score"])

    def n_blocks_of(df: DataFrame, at_least: int) -> int:
        rows, numbers = df.agg(F.count("*"), F.sum(F.size("embedding"))).first()
        return max(1, ceil(8 * (numbers or 0) / BLOCK_BYTES), min(at_least, ceil(rows / LEAST_ROWS)))

    n_query_blocks = n_blocks_of(queries, 1)
    n_blocks = n_blocks_of(vectors, vectors.sparkSession.sparkContext.defaultParallelism)
    key = ["width", "query_block", "block"]
    found = (
        in_blocks(queries, "query_block", "block", n_query_blocks, n_blocks)
        .groupBy(key)
        .cogroup(in_blocks(vectors, "block", "query_block", n_blocks, n_query_blocks).groupBy(key))
        .applyInPandas(tile, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest stored vectors of every vector whose id 20 divides."""
    vectors = stored(usable_vectors(read_table(spark, data_dir, "embeddings")), "vectors")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
