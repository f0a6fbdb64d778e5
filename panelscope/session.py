"""Where jobs keep the tables they write.

Jobs that write output (partitioned panels, map frames, stream state) put it
under a shared folder that every executor can reach.  The folder comes from
the session: ``panelscope.output.dir`` when set, otherwise the cluster's
``spark.checkpoint.dir``.  Nothing here falls back to a machine-local temp
folder, which would break on a multi-node cluster.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.storagelevel import StorageLevel

OUTPUT_DIR_CONF = "panelscope.output.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session, or an error if none is set."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared output folder: set spark.checkpoint.dir or "
            f"{OUTPUT_DIR_CONF} on the session"
        )
    return root.rstrip("/")


# Version of the on-disk layout of job outputs and stream state.  Bumped when
# a change makes earlier state unreadable or different in meaning, so a new
# release never resumes from state it does not understand.
LAYOUT_VERSION = "layout-4"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, e.g. for a named job's output."""
    return posixpath.join(shared_root(spark), "panelscope", LAYOUT_VERSION, *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the session's shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(posixpath.join(shared_root(spark), "panelscope", "rdd-checkpoints"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where a plan is iterated on (k-means refinement, label propagation)
    so that a lost executor recomputes from the checkpoint, not from the scan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Without the cache, writing the checkpoint would compute the plan twice.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def run_id() -> str:
    """A fresh id for scratch output of one run."""
    return uuid.uuid4().hex
