"""Payment concentration by subfunction and by entity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, min_by, row_number, struct

from erario.functions import accounts
from erario.functions.money import zero_if_null, share_pct, total
from erario.operators.cells import cell_payments, with_function_code
from erario.operators.order_statistics import top_n_per_group
from erario.vocabulary import PAID

REMAINDER_CODE = "rest"


def _sum_paid_by_subfunction(ledger: DataFrame) -> DataFrame:
    """Sum payments across entities by year, function and subfunction code; remainders get the code ``rest``.

    Rows are pre-aggregated by label, so the codes are parsed once per label instead of once per row.
    """
    account = col("account")
    breakdown_rows = ledger.filter((col("stage") == PAID) & accounts.is_part(account))
    label_totals = breakdown_rows.groupBy("year", account).agg(total().alias("paid"))
    code = coalesce(accounts.subfunction_code(account), lit(REMAINDER_CODE))
    return (
        with_function_code(label_totals)
        .groupBy("year", "function_code", code.alias("subfunction_code"))
        .agg(zero_if_null(total("paid")).alias("paid"))
    )


def subfunction_shares(ledger: DataFrame) -> DataFrame:
    """Rank each function's subfunctions by descending payments, with their share and cumulative share."""
    function_window = Window.partitionBy("year", "function_code")
    rank_window = function_window.orderBy(desc("paid"), "subfunction_code")
    function_total = F.sum("paid").over(function_window)
    return _sum_paid_by_subfunction(ledger).withColumns(
        {
            "place": row_number().over(rank_window).cast("bigint"),
            "share_pct": share_pct(col("paid"), function_total),
            "running_pct": share_pct(F.sum("paid").over(rank_window), function_total),
        }
    )


def cross_function_subfunctions(ledger: DataFrame) -> DataFrame:
    """Sum payments for each subfunction, such as general administration, across the functions it appears in."""
    subfunction_totals = (
        _sum_paid_by_subfunction(ledger)
        .filter(col("subfunction_code") != REMAINDER_CODE)
        .groupBy("year", "subfunction_code")
        .agg(
            total("paid").alias("paid"),
            F.count("*").alias("function_count"),
            min_by("function_code", struct(-col("paid"), "function_code")).alias(
                "top_function_code"
            ),
        )
    )
    year_total = F.sum("paid").over(Window.partitionBy("year"))
    return subfunction_totals.withColumn(
        "share_pct", share_pct(col("paid"), year_total)
    )


def top_spenders_by_function(ledger: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` entities by payments for each function and year, with their share of the total."""
    group_keys = ["year", "function_code"]
    payments = cell_payments(ledger)
    totals = payments.groupBy(*group_keys).agg(total("paid").alias("all_paid"))
    top_spenders = top_n_per_group(
        payments, group_keys, [desc("paid"), "entity_code"], count
    )
    return top_spenders.join(totals, group_keys).select(
        *group_keys,
        "place",
        "entity_code",
        "paid",
        share_pct(col("paid"), col("all_paid")).alias("share_pct")
    )
