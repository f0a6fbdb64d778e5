"""Output folders that stay readable while a job writes them anew.

Each run writes to a folder of its own.  Only when everything in it is
complete does an empty pointer file name it as the newest release.  A run that stops
half-way therefore leaves the previous release in force, and results that
still read an older release keep working.  Old releases are kept; delete
them once nothing reads them any more.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import SparkSession

from panelscope.session import run_id


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """The names in ``folder`` in order; none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in files.listStatus(path)) if files.exists(path) else []


class Releases:
    """The releases of one job's output under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")

    def folder(self, release: str) -> str:
        return posixpath.join(self.root, "releases", release)

    def newest(self) -> str | None:
        """Name of the newest complete release."""
        names = folder_names(self.spark, posixpath.join(self.root, "complete"))
        return names[-1] if names else None

    def publish(self, write: Callable[[str], None]) -> str:
        """Lets ``write(name)`` fill a release, then makes it the newest one.

        Returns its name.  Of two runs at the same time, one becomes the newest.
        """
        newest = self.newest()
        number = int(newest.split("-")[0]) + 1 if newest else 1
        name = f"{number:08d}-{run_id()}"
        write(name)
        pointer = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(posixpath.join(self.root, "complete", name))
        pointer.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(pointer).close()
        return name
