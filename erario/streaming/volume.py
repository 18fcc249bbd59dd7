"""Track the number of filings signed each day and how many of them arrive late."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    count_if,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from erario.filings.versions import LINE_KEYS
from erario.operators.balance import broadcast_if_small
from erario.running import StreamJob
from erario.sources.change_log import ChangeLog, get_latest_rows
from erario.sources.storage import join_path

DAY_KEY = ["day_start", "year"]
MAX_DELAY = timedelta(days=7)


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _truncate_to_utc_day(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its UTC day, regardless of the session time zone."""
    microseconds = unix_micros(timestamp_col)
    return timestamp_micros(
        microseconds - pmod(microseconds, lit(_to_microseconds(timedelta(days=1))))
    )


class VolumeTracker(StreamJob):
    """Maintains exact daily counts, recomputing a day whenever new lines arrive for it."""

    def __init__(
        self, spark: SparkSession, folder: str, max_delay: timedelta = MAX_DELAY
    ) -> None:
        self._filings = ChangeLog(spark, join_path(folder, "filings"))
        self._days = ChangeLog(spark, join_path(folder, "days"))
        self._max_delay = max_delay

    def changes(self, stream: DataFrame) -> DataFrame:
        """Return updated metrics for filings with new lines. State is keyed by filing to avoid hot keys on busy days."""
        is_delayed = unix_micros("received_at") - unix_micros(
            "filed_at"
        ) > _to_microseconds(self._max_delay)
        lines = stream.select(
            *LINE_KEYS, "year", "filed_at", "received_at"
        ).dropDuplicates(LINE_KEYS)
        return lines.groupBy(
            _truncate_to_utc_day("filed_at").alias("day_start"), "year", "filing_id"
        ).agg(
            count("*").alias("line_count"),
            bool_or(is_delayed).alias("is_delayed"),
            F.max("received_at").alias("received_at"),
        )

    def absorb(self, filings: DataFrame) -> None:
        """Append the updated filings and recompute the aggregates for the affected days."""
        affected_days = broadcast_if_small(
            self._filings.append(filings).select(*DAY_KEY).distinct()
        )
        current_filings = get_latest_rows(
            self._filings.read().join(affected_days, DAY_KEY, "left_semi"),
            [*DAY_KEY, "filing_id"],
        )
        self._days.append(
            current_filings.groupBy(*DAY_KEY).agg(
                F.sum("line_count").alias("line_count"),
                count("*").alias("filing_count"),
                count_if("is_delayed").alias("delayed_filings"),
                F.max("received_at").alias("last_received_at"),
            )
        )

    def read(self) -> DataFrame:
        """Return the current metrics, one row per UTC signing day and budget year."""
        return get_latest_rows(self._days.read(), DAY_KEY)
