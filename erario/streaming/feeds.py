"""Streaming sources for filings and archives, and helpers for running jobs on them."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from erario.running import StreamJob
from erario.sources.archives import is_archive
from erario.sources.file_tree import read_tree
from erario.sources.scratch import materialize, create_scratch_folder, scratch_scope
from erario.sources.storage import Storage, join_path
from erario.sources.tables import read_table, table_path

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3
MIN_REPLAY_FILE_BYTES = 256 * 1024

_ARRIVALS_SCHEMA = (
    "file_path string, modified_at timestamp, size_bytes bigint, location string"
)
_ARRIVALS_PER_FILE = 1000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet landing folder, or a single Parquet file, as a stream."""
    Storage(spark).require(path, "Create the landing folder first.")
    # By default Spark skips files over a week older than the newest one. A single file must be passed as a glob.
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    folder, _, name = path.rpartition("/")
    return reader.parquet(
        f"{folder}/{{{name}}}" if Storage(spark).is_file(path) else path
    )


def replay(
    spark: SparkSession, data_dir: str, table_name: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a table from a data folder as a stream of micro-batches, for a backfill.

    A table with enough files is streamed in place. Otherwise it is first split into files in a scratch folder.
    """
    path = table_path(data_dir, table_name)
    df = read_table(spark, data_dir, table_name)
    if len(df.inputFiles()) < batches:
        max_tasks_per_batch = math.ceil(
            Storage(spark).size_bytes(path) / batches / MIN_REPLAY_FILE_BYTES
        )
        file_count = batches * min(
            max_tasks_per_batch, spark.sparkContext.defaultParallelism
        )
        path = join_path(create_scratch_folder(spark, "replay"), "files")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / file_count)
        ).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return read_parquet_stream(
        spark, path, df.schema, max(round(len(df.inputFiles()) / batches), 1)
    )


def _for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame], None], interval: str | None
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            handler(batch_df)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_stream(
    stream: DataFrame, job: StreamJob, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start the job's streaming query, triggered every ``interval`` or with ``availableNow`` if none is given.

    Offsets and state are checkpointed to ``<folder>/_checkpoint`` so that the next run can resume.
    """
    writer = _for_each_batch(job.changes(stream), job.absorb, interval)
    return writer.option("checkpointLocation", join_path(folder, "_checkpoint")).start()


def run_available_now(stream: DataFrame, job: StreamJob, folder: str) -> None:
    """Process all data that has arrived since the job's last run, blocking until the query terminates."""
    start_stream(stream, job, folder).awaitTermination()


class ArchiveWatcher:
    """Watches a root directory for ``<folder>/<name>.zip`` files and streams their locations.

    The executors list the root, as in the batch jobs, and append new entries to ``<folder>/arrivals``.
    This picks up empty, unusually named and very large archives alike. An archive that changes later,
    such as a download that was incomplete when first listed, is emitted again.
    """

    def __init__(self, spark: SparkSession, root: str, folder: str) -> None:
        self._spark = spark
        self._root = root
        self._arrivals = join_path(folder, "arrivals")

    def look(self) -> None:
        """Scan the root and append new or modified archives to the arrivals table."""
        with scratch_scope():
            archive_files = read_tree(self._spark, self._root).filter(
                is_archive(col("file_path"))
            )
            if Storage(self._spark).exists(self._arrivals):
                archive_files = materialize(
                    archive_files.subtract(
                        self._spark.read.schema(_ARRIVALS_SCHEMA).parquet(
                            self._arrivals
                        )
                    )
                )
                if archive_files.isEmpty():
                    return
            archive_files.write.mode("append").option(
                "maxRecordsPerFile", _ARRIVALS_PER_FILE
            ).parquet(self._arrivals)

    def keep_looking(self, interval: str) -> StreamingQuery:
        """Start a query that polls the root every ``interval``."""
        ticks = (
            self._spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        writer = _for_each_batch(ticks, lambda _: self.look(), interval)
        return writer.option(
            "checkpointLocation", create_scratch_folder(self._spark, "clock")
        ).start()

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Scan the root once, then return a stream of existing and future arrivals."""
        self.look()
        return read_parquet_stream(
            self._spark, self._arrivals, _ARRIVALS_SCHEMA, files_per_batch
        )
