"""Update execution rates as late filings arrive, with each restatement superseding the earlier figures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from erario.filings import versions
from erario.functions.money import rounded_percentage, stage_total
from erario.operators.cells import STATEMENT_KEYS, with_function_code
from erario.running import StreamJob
from erario.sources.change_log import ChangeLog, get_latest_rows
from erario.sources.storage import join_path
from erario.vocabulary import COMMITTED, PAID

_FILING_FUNCTION_KEY = [*versions.FILING_KEYS, "function_code"]


class RateTracker(StreamJob):
    """Tracks totals and execution rates per filing and budget function, and returns those of the latest filings.

    A function that is missing from a newer filing therefore drops out along with the superseded filing.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._rates = ChangeLog(spark, join_path(folder, "rates"))

    def changes(self, stream: DataFrame) -> DataFrame:
        """Return updated totals for each filing and budget function with new lines."""
        lines = (
            with_function_code(versions.execution_lines(stream, "account"))
            .drop("account")
            .dropDuplicates()
        )
        return lines.groupBy(*_FILING_FUNCTION_KEY).agg(
            stage_total(COMMITTED).alias("committed"),
            stage_total(PAID).alias("paid"),
            (bool_or(col("stage") == COMMITTED) & bool_or(col("stage") == PAID)).alias(
                "is_paired"
            ),
        )

    def absorb(self, totals: DataFrame) -> None:
        """Compute execution rates from the updated totals and append them to the change log."""
        self._rates.append(
            totals.withColumn(
                "execution_pct", rounded_percentage(col("paid"), col("committed"))
            )
        )

    def read(self) -> DataFrame:
        """Return the current rates for budget functions with both committed and paid lines."""
        rate_history = self._rates.read()
        paired_rates = get_latest_rows(rate_history, _FILING_FUNCTION_KEY).filter(
            "is_paired"
        )
        current_rates = versions.filter_lines_by_filings(
            paired_rates, versions.get_latest_filings(rate_history)
        )
        return current_rates.select(
            *STATEMENT_KEYS,
            "function_code",
            "filing_id",
            "committed",
            "paid",
            "execution_pct"
        )
