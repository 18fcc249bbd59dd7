"""Consistency checks within a statement: detail rows against totals, and each stage against the previous one."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    greatest,
    lit,
    shiftright,
    try_mod,
    when,
)

from erario.functions import accounts
from erario.functions.money import (
    cast_to_sum_type,
    zero_if_null,
    multiply_exact,
    total,
    sum_if,
)
from erario.operators.balance import broadcast_if_small, use_small_splits
from erario.operators.cells import (
    STATEMENT_KEYS,
    cell_balances,
    coded_function_rows,
    with_function_code,
)
from erario.operators.ledger import sum_committed_and_paid
from erario.schemas import AMOUNT
from erario.sources.scratch import materialize
from erario.vocabulary import COMMITTED

_CENT = Decimal("0.01")


def _filter_valid_keys(ledger: DataFrame) -> DataFrame:
    return ledger.filter(col("entity_code").isNotNull() & col("stage").isNotNull())


def function_subtotal_reconciliation(ledger: DataFrame) -> DataFrame:
    """Find functions whose subtotal differs from their subfunctions plus remainder, with zero tolerance."""
    account = col("account")
    is_function = col("is_function")
    return (
        with_function_code(
            _filter_valid_keys(ledger).filter(accounts.has_function_code(account))
        )
        .withColumn("is_function", accounts.is_function(account))
        .groupBy(*STATEMENT_KEYS, "stage", "function_code")
        .agg(
            zero_if_null(sum_if(is_function)).alias("function_total"),
            zero_if_null(sum_if(~is_function)).alias("detail_total"),
        )
        .withColumn(
            "gap", cast_to_sum_type(col("function_total") - col("detail_total"))
        )
        .filter(col("gap") != 0)
    )


def unit_slip_candidates(ledger: DataFrame, factor: int = 100) -> DataFrame:
    """Return rows that were probably entered in cents, with their corrected amount and the ``evidence``.

    ``other_years``: the statement's committed total is about ``factor`` times the median of the entity's
    other statements. Such a statement still balances, so reconciliation cannot detect it.
    ``subtotal``: dividing this single row by ``factor`` makes its function reconcile exactly.
    """
    account = col("account")
    amount = col("amount")
    size = col("size")
    sizes = (
        coded_function_rows(ledger, COMMITTED)
        .groupBy(*STATEMENT_KEYS)
        .agg(total().cast("double").alias("size"))
    )
    entity_window = Window.partitionBy("entity_code").orderBy(size)
    smaller_sizes = collect_list(size).over(
        entity_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    larger_sizes = collect_list(size).over(
        entity_window.rowsBetween(1, Window.unboundedFollowing)
    )
    sizes = sizes.withColumn("others", concat(smaller_sizes, larger_sizes))
    other_count = F.size("others")
    median = (
        get("others", shiftright(other_count - 1, 1))
        + get("others", shiftright(other_count, 1))
    ) / 2
    is_inflated = (median > 0) & size.between(median * factor / 3, median * factor * 3)
    inflated = sizes.select(*STATEMENT_KEYS, is_inflated.alias("is_inflated")).filter(
        "is_inflated"
    )
    inflated_rows = ledger.filter(amount != 0).join(
        broadcast_if_small(materialize(inflated)), STATEMENT_KEYS, "left_semi"
    )

    keys = [*STATEMENT_KEYS, "stage", "function_code"]
    gaps = function_subtotal_reconciliation(ledger).select(
        *keys, multiply_exact(col("gap"), factor).alias("scaled_gap")
    )
    # Few gaps can be explained by a whole-cent amount, so those can be broadcast to avoid shuffling the ledger.
    with use_small_splits(ledger.sparkSession):
        candidate_gaps = materialize(
            gaps.filter(
                try_mod("scaled_gap", multiply_exact(lit(_CENT), factor - 1)) == 0
            )
        )
    gap_matches = (
        with_function_code(
            _filter_valid_keys(ledger).filter(accounts.has_function_code(account))
        )
        .withColumn(
            "scaled_gap",
            multiply_exact(
                when(accounts.is_function(account), amount).otherwise(-amount),
                factor - 1,
            ),
        )
        .join(broadcast_if_small(candidate_gaps), [*keys, "scaled_gap"], "left_semi")
    )

    columns = [
        *STATEMENT_KEYS,
        "stage",
        account,
        amount,
        (amount / factor).cast(AMOUNT).alias("corrected_amount"),
    ]
    return inflated_rows.select(*columns, lit("other_years").alias("evidence")).union(
        gap_matches.select(*columns, lit("subtotal"))
    )


def grand_total_reconciliation(ledger: DataFrame) -> DataFrame:
    """Reconcile declared totals with the sum of the functions for each statement and stage."""
    account = col("account")
    is_function = col("is_function")
    declared_total = zero_if_null(sum_if(~is_function))
    function_total = zero_if_null(sum_if(is_function))
    status = (
        when(bool_and(is_function), "no_total")
        .when(~bool_or(is_function), "no_functions")
        .when(declared_total == function_total, "balanced")
        .otherwise("unbalanced")
    )
    return (
        _filter_valid_keys(ledger)
        .withColumn("is_function", accounts.is_function(account))
        .filter(is_function | accounts.is_total(account))
        .groupBy(*STATEMENT_KEYS, "stage")
        .agg(
            declared_total.alias("declared_total"),
            function_total.alias("function_total"),
            cast_to_sum_type(declared_total - function_total).alias("gap"),
            status.alias("status"),
        )
    )


def stage_flow_violations(ledger: DataFrame) -> DataFrame:
    """Find functions where verified exceeds committed, paid exceeds verified, or the carry-over does not reconcile."""
    committed = col("committed")
    verified = col("verified")
    paid = col("paid")
    keys = [*STATEMENT_KEYS, "function_code"]
    differences = cell_balances(ledger).select(
        *keys,
        cast_to_sum_type(greatest(verified - committed, lit(0))).alias(
            "verified_over_committed"
        ),
        cast_to_sum_type(greatest(paid - verified, lit(0))).alias("paid_over_verified"),
        cast_to_sum_type(committed - paid - col("carried")).alias(
            "carry_over_mismatch"
        ),
    )
    return differences.unpivot(keys, None, "violation", "difference").filter(
        col("difference") != 0
    )


def unpaired_function_cells(ledger: DataFrame) -> DataFrame:
    """Find functions that have no execution rate because the committed or paid stage is missing."""
    keys = ["entity", "account", "year"]
    committed_rows = col("committed_rows")
    paid_rows = col("paid_rows")
    return (
        sum_committed_and_paid(ledger, keys)
        .filter((committed_rows == 0) | (paid_rows == 0))
        .select(
            *keys,
            when(paid_rows == 0, "paid").otherwise("committed").alias("missing_stage"),
            (committed_rows + paid_rows).alias("row_count"),
            coalesce("committed", "paid").alias("amount_sum"),
        )
    )
