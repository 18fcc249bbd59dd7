"""Alerts for filings that change a budget function's published payments by more than a percentage threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from erario.filings.versions import LINE_KEYS
from erario.functions.money import percentage, multiply_exact, total
from erario.operators.balance import broadcast_if_small
from erario.operators.cells import (
    CELL_KEYS,
    STATEMENT_KEYS,
    cell_payments,
    coded_function_rows,
)
from erario.running import StreamJob
from erario.sources.change_log import ChangeLog, get_latest_rows
from erario.sources.scratch import materialize
from erario.sources.storage import join_path
from erario.vocabulary import PAID

_FILING_FUNCTION_KEY = ["filing_id", *STATEMENT_KEYS, "filed_at", "function_code"]


class RestatementAlerts(StreamJob):
    """Maintains one alert per filing and budget function that deviates from the loaded ledger beyond the threshold.

    An alert always reflects all lines of its filing received so far, so it is updated or
    retracted as more arrive.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold_pct: float = 10
    ) -> None:
        self._published = ChangeLog(spark, join_path(folder, "published"))
        self._verdicts = ChangeLog(spark, join_path(folder, "alerts"))
        self._threshold_pct = threshold_pct

    def start_from(self, ledger: DataFrame) -> None:
        """Initialize the published baseline from the ledger's positive payments, unless a previous run already did."""
        if not self._published.batch_count():
            payments = cell_payments(ledger).filter(col("paid") > 0)
            self._published.append(
                payments.select(*CELL_KEYS, col("paid").alias("old_paid"))
            )

    def changes(self, filings: DataFrame) -> DataFrame:
        """Deduplicate filing lines and return the updated payment totals per filing and budget function."""
        self._published.require()
        lines = (
            coded_function_rows(filings, PAID)
            .select(*_FILING_FUNCTION_KEY, "line_no", "amount")
            .dropDuplicates(LINE_KEYS)
        )
        return lines.groupBy(*_FILING_FUNCTION_KEY).agg(total().alias("new_paid"))

    def absorb(self, payments: DataFrame) -> None:
        """Record whether each change exceeds the threshold. Small batches are broadcast to avoid shuffling the baseline."""
        old_paid = col("old_paid")
        new_paid = col("new_paid")
        joined = self._published.last_batch().join(
            broadcast_if_small(materialize(payments)), CELL_KEYS
        )
        is_alert = multiply_exact(F.abs(new_paid - old_paid), 100) > multiply_exact(
            old_paid, self._threshold_pct
        )
        change_pct = percentage(new_paid - old_paid, old_paid).alias("change_pct")
        self._verdicts.append(
            joined.select(
                *_FILING_FUNCTION_KEY,
                old_paid,
                new_paid,
                change_pct,
                is_alert.alias("is_alert")
            )
        )

    def read(self) -> DataFrame:
        """Return the currently active alerts."""
        return (
            get_latest_rows(self._verdicts.read(), _FILING_FUNCTION_KEY)
            .filter("is_alert")
            .drop("is_alert")
        )
