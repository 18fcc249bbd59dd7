"""Version history (SCD Type 2) of late statements, with a validity period for each version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from erario.filings.versions import FILING_KEYS, LINE_KEYS, filter_coded_lines
from erario.functions.accounts import is_function
from erario.functions.money import total
from erario.operators.balance import broadcast_if_small, join_summary
from erario.operators.cells import STATEMENT_KEYS
from erario.operators.order_statistics import with_position
from erario.running import StreamJob
from erario.sources.change_log import ChangeLog, get_latest_rows
from erario.sources.storage import join_path
from erario.vocabulary import PAID


def _build_validity_periods(filing_totals: DataFrame) -> DataFrame:
    """Assign each filing a version number within its statement and a validity period ending at the next filing.

    Filings are sorted globally and self-joined on position to find the next version. A window function
    is equivalent, but would put all versions of a frequently restated statement in a single task.
    """
    position = col("position")
    valid_to = col("valid_to")
    filings = with_position(filing_totals, FILING_KEYS)
    first_positions = filings.groupBy(*STATEMENT_KEYS).agg(
        F.min(position).alias("first_position")
    )
    successors = filings.select(
        *STATEMENT_KEYS,
        (position - 1).alias("position"),
        col("filed_at").alias("valid_to"),
    )
    return (
        join_summary(filings, first_positions, STATEMENT_KEYS)
        .join(successors, [*STATEMENT_KEYS, "position"], "left")
        .select(
            *STATEMENT_KEYS,
            (position - col("first_position") + 1).cast("int").alias("version_no"),
            "filing_id",
            col("filed_at").alias("valid_from"),
            valid_to,
            valid_to.isNull().alias("is_current"),
            "line_count",
            "paid",
        )
    )


class FilingHistory(StreamJob):
    """A version history table updated incrementally from batches of filing lines.

    Validity periods are recomputed for each statement in a batch, so a late-arriving older version
    is inserted in order and the adjacent versions are corrected.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._filings = ChangeLog(spark, join_path(folder, "filings"))
        self._history = ChangeLog(spark, join_path(folder, "history"))

    def changes(self, rows: DataFrame) -> DataFrame:
        """Return the updated line count and paid total of each filing that receives new lines."""
        paid = when((col("stage") == PAID) & is_function(col("account")), col("amount"))
        lines = (
            filter_coded_lines(rows)
            .select(*FILING_KEYS, "line_no", paid.alias("paid"))
            .dropDuplicates(LINE_KEYS)
        )
        return lines.groupBy(*FILING_KEYS).agg(
            count("*").alias("line_count"), total("paid").alias("paid")
        )

    def absorb(self, filing_totals: DataFrame) -> None:
        """Append the filing totals and recompute the validity periods of the affected statements."""
        affected_keys = broadcast_if_small(
            self._filings.append(filing_totals).select(*STATEMENT_KEYS)
        )
        versions = self._filings.read().join(affected_keys, STATEMENT_KEYS, "left_semi")
        self._history.append(
            _build_validity_periods(get_latest_rows(versions, FILING_KEYS))
        )

    def read(self) -> DataFrame:
        """Return the current state of the history table."""
        return get_latest_rows(self._history.read(), [*STATEMENT_KEYS, "version_no"])
