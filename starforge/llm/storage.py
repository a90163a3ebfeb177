"""Intermediate tables and files of a job, in storage that the cluster shares."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from starforge.operators.graph import ensure_checkpoint_dir


#: Parquet settings: size of a row group, rows between two looks at it, and no largest and
#: smallest values, which a task would keep until its file is complete.
LARGE_ROWS = {"parquet.block.size": 8 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1, "parquet.column.statistics.enabled": False}


class Workspace:
    """A new folder under the session's checkpoint directory.

    Tables stored here cut a job's lineage: a lost executor costs the current
    step only. They stay until the cluster clears its checkpoint directory,
    because results are read from them lazily.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{uuid.uuid4().hex}"

    def store(self, frame: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
        """Write a DataFrame once and return a scan of what was written.

        With `large_rows`, of megabytes each, files are flushed every few rows.
        Otherwise a task would hold at least a hundred rows to write or read them.
        Zstandard takes much less room for texts than the default compression.
        """
        target = f"{self.path}/{name}"
        frame.write.options(compression="zstd", **LARGE_ROWS if large_rows else {}).parquet(target)
        return self.spark.read.schema(frame.schema).parquet(target)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI and the path within it, for use inside tasks."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    return fs.FileSystem.from_uri(path)
