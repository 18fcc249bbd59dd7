"""Resolve the latest filing of each statement and apply it to the ledger.

A filing is one entity's full statement for one year. The latest is chosen by ``filed_at``, regardless
of arrival order, with the filing id as tiebreaker. Lines can be delivered more than once and are keyed
by filing id and line number, so identical content under different line numbers is not a duplicate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct, when

from erario.functions.accounts import is_function
from erario.operators.balance import with_lookup_join_hint, repartition_by_row_count
from erario.operators.cells import STATEMENT_KEYS
from erario.vocabulary import COMMITTED, PAID

VERSION_KEYS = ["filed_at", "filing_id"]
FILING_KEYS = [*STATEMENT_KEYS, *VERSION_KEYS]
LINE_KEYS = ["filing_id", "line_no"]
LINEAGE_COLUMNS = [*VERSION_KEYS, "line_no"]


def filter_coded_lines(filings: DataFrame) -> DataFrame:
    """Return the lines with a non-null entity code."""
    return filings.filter(col("entity_code").isNotNull())


def line_bucket() -> Column:
    """Return a line's bucket index, with 1,024 consecutive line numbers per bucket."""
    return shiftright("line_no", 10)


def execution_lines(filings: DataFrame, *columns: str) -> DataFrame:
    """Select each filing's committed and paid function lines, with ``stage``, ``amount`` and any extra columns.

    Other lines are nulled out instead of dropped. They deduplicate to one placeholder row per line bucket,
    so a filing with no matching lines still supersedes the previous version.
    """
    is_execution_line = col("stage").isin(COMMITTED, PAID) & is_function(col("account"))
    lines = filter_coded_lines(filings).withColumn("is_wanted", is_execution_line)
    line_no = when(col("is_wanted"), col("line_no")).otherwise(line_bucket())
    masked_columns = (
        when(col("is_wanted"), col(name)).alias(name)
        for name in ("stage", "amount", *columns)
    )
    return lines.select(*FILING_KEYS, line_no.alias("line_no"), *masked_columns)


def get_latest_filings(lines: DataFrame) -> DataFrame:
    """Return the ``FILING_KEYS`` of the latest filing for each statement."""
    filings = (
        filter_coded_lines(lines)
        .groupBy(*STATEMENT_KEYS, "filed_at")
        .agg(F.max("filing_id").alias("filing_id"))
    )
    return (
        filings.groupBy(*STATEMENT_KEYS)
        .agg(F.max(struct(*VERSION_KEYS)).alias("latest"))
        .select(*STATEMENT_KEYS, "latest.*")
    )


def filter_lines_by_filings(lines: DataFrame, filings: DataFrame) -> DataFrame:
    """Return the lines that belong to the given filings.

    Deduplicate before this step, not after: a later ``distinct`` would reuse the
    join's partitioning and process a very large filing in a single task.
    """
    return lines.join(filings, FILING_KEYS, "left_semi").select(*lines.columns)


def get_current_lines(lines: DataFrame) -> DataFrame:
    """Return the deduplicated lines of the latest filings. Partitioning by line bucket avoids skew on large filings."""
    bucketed_lines = repartition_by_row_count(
        lines.withColumn("stretch", line_bucket()), "filing_id", "stretch"
    )
    return filter_lines_by_filings(
        bucketed_lines.distinct().drop("stretch"),
        with_lookup_join_hint(get_latest_filings(lines)),
    )


def exclude_restated(base_rows: DataFrame, restated: DataFrame) -> DataFrame:
    """Drop the base rows of restated statements. Rows with a null entity code are always kept.

    Materialize ``restated`` first so that Spark knows its size. If it is small, it is broadcast and
    the base rows are not shuffled; otherwise Spark splits the skewed join partitions.
    """
    return base_rows.join(restated, STATEMENT_KEYS, "left_anti").select(
        *base_rows.columns
    )
