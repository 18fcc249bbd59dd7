"""Append-only Parquet change log, partitioned by batch, for incremental jobs.

Each batch writes only its changed rows and never rewrites earlier files, so write cost is independent of
table size. Readers select the latest row per key. Concurrent writers are not supported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import StructType

from erario.errors import MissingInputError
from erario.sources.storage import Storage, join_path

_PARTITION_PREFIX = "batch="


def get_latest_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``batch`` for each key, dropping the ``batch`` column."""
    columns = df.drop("batch").columns
    latest_values = max_by(
        struct(*[name for name in columns if name not in keys]), "batch"
    )
    return (
        df.groupBy(*keys)
        .agg(latest_values.alias("newest"))
        .select(*keys, "newest.*")
        .select(*columns)
    )


class ChangeLog:
    """A log of batches numbered from 1. A batch without ``_SUCCESS`` is uncommitted; the next append overwrites it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._storage = Storage(spark)
        self._schema: StructType | None = None
        partition_count = sum(
            name.startswith(_PARTITION_PREFIX)
            for name in self._storage.children(folder)
        )
        self._known_batches = max(partition_count - 1, 0)

    def _path(self, batch_id: int) -> str:
        return join_path(self._folder, f"{_PARTITION_PREFIX}{batch_id}")

    def batch_count(self) -> int:
        """Return the number of the last committed batch."""
        while self._storage.exists(
            join_path(self._path(self._known_batches + 1), "_SUCCESS")
        ):
            self._known_batches += 1
        return self._known_batches

    def require(self) -> None:
        """Raise ``MissingInputError`` if no batch has been committed."""
        if not self.batch_count():
            raise MissingInputError(f"No table has been written to {self._folder} yet.")

    def append(self, df: DataFrame) -> DataFrame:
        """Atomically append the rows as the next batch and return them read back from storage."""
        path, self._schema = self._path(self.batch_count() + 1), df.schema
        df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(path)
        return self._spark.read.schema(self._schema).parquet(path)

    def read(self) -> DataFrame:
        """Return a snapshot of all committed rows with their ``batch``. Later appends do not affect it."""
        self.require()
        self._schema = self._schema or self._spark.read.parquet(self._path(1)).schema
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._folder)
            .filter(col("batch") <= self.batch_count())
        )

    def last_batch(self) -> DataFrame:
        """Return only the rows of the last committed batch."""
        return self.read().filter(col("batch") == self.batch_count()).drop("batch")
