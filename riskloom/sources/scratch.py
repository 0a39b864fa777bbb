"""Materialize intermediate results in the cluster's shared checkpoint directory.

The data survives executor loss, so a job never has to recompute it from the source tables.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import get_checkpoint_dir
from riskloom.sources import files

_scratch_scope: ContextVar[list[files.OwnedFolder] | None] = ContextVar(
    "scratch", default=None
)


def create_scratch_folder(spark: SparkSession, prefix: str = "scratch") -> str:
    """Create an empty directory that all executors can access, deleted on application exit."""
    return _create_folder(spark, prefix).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch directories created in the block, even via ``run_concurrently``."""
    created_folders = []
    token = _scratch_scope.set(created_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(table: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back in ``spark``, or by default its own session.

    Unlike an RDD checkpoint, Parquet gives later steps column pruning and accurate size statistics.
    """
    spark = spark or table.sparkSession
    return _write_and_read(table, spark, create_scratch_folder(spark))


class LoopState:
    """Materialized state of an iterative algorithm. Only the latest iteration stays on disk."""

    def __init__(self):
        self._folder: files.OwnedFolder | None = None

    def store(self, table: DataFrame) -> DataFrame:
        """Materialize a DataFrame, then delete the data stored by the previous call."""
        spark = table.sparkSession
        previous_folder = self._folder
        self._folder = _create_folder(spark, "state")
        materialized_df = _write_and_read(table, spark, self._folder.path)
        if previous_folder is not None:
            previous_folder.remove()
        return materialized_df


def _create_folder(spark: SparkSession, prefix: str) -> files.OwnedFolder:
    folder = files.OwnedFolder(spark, get_checkpoint_dir(spark), f"{prefix}-")
    folder.remove_on_exit()
    if (created_folders := _scratch_scope.get()) is not None:
        created_folders.append(folder)
    return folder


def _write_and_read(table: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    table.write.mode("append").parquet(path)
    return spark.read.schema(table.schema).parquet(path)
