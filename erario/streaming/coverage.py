"""Track reporting coverage as late filings arrive, advancing the reference year once a later year is complete."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from erario.filings.versions import line_bucket
from erario.running import StreamJob
from erario.settings import DEFAULTS, ReportSettings
from erario.sources.change_log import ChangeLog
from erario.sources.parquet import replace_parquet
from erario.sources.storage import join_path

_ENTITY_YEAR_KEY = ["year", "entity"]


def _counts(entities: DataFrame) -> DataFrame:
    """Count entities per year. Null entities are not counted, but their years still appear in the result."""
    return entities.groupBy("year").agg(count("entity").alias("entity_count"))


class CoverageTracker(StreamJob):
    """Tracks the distinct reporting entity count per year. The first change log batch holds the baseline counts."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: ReportSettings = DEFAULTS
    ) -> None:
        self._loaded_names = join_path(folder, "loaded_names")
        self._coverage = ChangeLog(spark, join_path(folder, "coverage"))
        self._min_entities = settings.min_entities

    def start_from(self, ledger: DataFrame) -> None:
        """Initialize the baseline from the ledger's entities, unless a previous run already did."""
        if not self._coverage.batch_count():
            self._coverage.append(
                _counts(
                    replace_parquet(
                        ledger.select(*_ENTITY_YEAR_KEY).distinct(), self._loaded_names
                    )
                )
            )

    def changes(self, stream: DataFrame) -> DataFrame:
        """Return updated counts for years with new entities. Baseline entities seed the state in the first batch."""
        self._coverage.require()
        # Deduplicate within line buckets first to avoid shuffling all lines of a large entity to one task.
        filed_entities = (
            stream.select(
                *_ENTITY_YEAR_KEY, "filing_id", line_bucket().alias("stretch")
            )
            .dropDuplicates()
            .select(*_ENTITY_YEAR_KEY)
        )
        baseline_entities = stream.sparkSession.readStream.schema(
            filed_entities.schema
        ).parquet(self._loaded_names)
        return _counts(filed_entities.union(baseline_entities).dropDuplicates())

    def absorb(self, counts: DataFrame) -> None:
        """Append the updated counts to the change log."""
        self._coverage.append(counts)

    def read(self) -> DataFrame:
        """Return the current coverage, one row per year."""
        current_count = F.max("entity_count")
        baseline_count = F.max(
            when(col("batch") == 1, col("entity_count")).otherwise(0)
        )
        yearly_coverage = (
            self._coverage.read()
            .groupBy("year")
            .agg(
                current_count.alias("entity_count"),
                (current_count - baseline_count).alias("late_count"),
                (current_count >= self._min_entities).alias("is_complete"),
            )
        )
        latest_complete_year = F.max(when(col("is_complete"), col("year"))).over(
            Window.partitionBy()
        )
        return yearly_coverage.withColumn(
            "is_reference_year", col("year").eqNullSafe(latest_complete_year)
        )
