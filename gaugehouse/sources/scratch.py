"""Working space for one run, inside the shared folder named by ``spark.checkpoint.dir``."""

import re
import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.session import preferring
from gaugehouse.sources.storage import Location

# Once a result is materialized, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


class Scratch:
    """A temporary directory, deleted when its ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.name = f"gaugehouse_{uuid4().hex}"
        self._root = Location(spark, f"{get_shared_folder(spark)}/{self.name}")
        self._root.make_folder()
        self._root.file_system.deleteOnExit(self._root.handle)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._root.file_system.delete(self._root.handle, True)
        self._root.file_system.cancelDeleteOnExit(self._root.handle)

    def path(self, name: str) -> str:
        return f"{self._root.path}/{name}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and truncate their lineage. The result survives executor loss."""
        with preferring(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
            return save(rows, self.path(uuid4().hex))


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Store ``rows`` until the application exits, for results read after their job finishes."""
    return Scratch(rows.sparkSession).store(rows)
