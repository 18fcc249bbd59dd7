"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from erario.session import temporary_conf
from erario.sources.storage import ManagedFolder, Storage, join_path

_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("scoped_folders")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share.")


def _create_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = Storage(spark).new_folder(_shared_root(spark), f"erario-{label}-")
    folder.remove_at_exit()
    _scoped_folders.get([]).append(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder shared by all executors. It is deleted when its scope or the application exits."""
    return _create_folder(spark, label).path


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    """Write to Parquet and read it back. Shuffle files are not needed after the write, so they are cleaned up eagerly."""
    path = join_path(folder, "rows")
    with temporary_conf(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and return it backed by a Parquet table in the shared folder.

    Unlike caching, this survives executor loss and truncates the lineage. It also lets Spark
    use the actual size on disk to decide whether to broadcast the table.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, "step"))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created within the block on exit. Intended for long-running jobs."""
    token = _scoped_folders.set(folders := [])
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


class RollingCheckpoint:
    """Checkpoints successive versions of an intermediate table, deleting each once the next is written."""

    def __init__(self) -> None:
        self._latest: ManagedFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame as ``materialize`` does. It may be derived from the previous version."""
        return self.build(df.sparkSession, lambda: df)

    def build(
        self, spark: SparkSession, build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        """Checkpoint the result of ``build_df`` and delete any scratch tables that it created."""
        folder = _create_folder(spark, "step")
        with scratch_scope():
            checkpointed = _write_and_reload(build_df(), folder.path)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return checkpointed
