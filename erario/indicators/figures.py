"""Unsorted metrics shared by reports and charts.

Names and labels are grouped without normalization, and rows are not deduplicated.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from erario.functions import money
from erario.functions.accounts import is_subfunction
from erario.functions.labels import is_focus
from erario.operators.ledger import function_rows, pair_stages
from erario.operators.order_statistics import with_rank
from erario.settings import ReportSettings
from erario.vocabulary import PAID


def yearly_execution(ledger: DataFrame) -> DataFrame:
    """Compute totals across all functions, the unpaid balance and the unrounded execution rate per entity and year.

    A function present in only one stage is included, although it has no rate of its own.
    """
    committed = col("committed")
    paid = col("paid")
    return pair_stages(ledger, ["entity", "year"]).withColumns(
        {
            "unpaid": money.cast_to_sum_type(committed - paid),
            "execution_pct": money.percentage(paid, committed),
        }
    )


def average_yearly_rates(yearly_totals: DataFrame) -> DataFrame:
    """Compute each entity's unweighted mean of the rates from ``yearly_execution``."""
    return money.mean_percentages(
        yearly_totals, ["entity"], "paid", "committed", "mean_execution_pct"
    )


def mean_execution(ledger: DataFrame) -> DataFrame:
    """Compute each entity's mean yearly execution rate, including incomplete years."""
    return average_yearly_rates(yearly_execution(ledger))


def compare_rankings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each entity's rate and rank in two ranking snapshots, and the number of places gained."""
    snapshots = {"before": before, "after": after}
    combined = DataFrame.unionByName(
        *(
            ranking.withColumn("moment", lit(name))
            for name, ranking in snapshots.items()
        )
    )
    return (
        with_rank(combined, ["moment"], "mean_execution_pct")
        .groupBy("entity")
        .agg(
            *(
                F.max(when(col("moment") == snapshot, col(column))).alias(
                    f"{snapshot}_{suffix}"
                )
                for column, suffix in (
                    ("mean_execution_pct", "pct"),
                    ("place", "place"),
                )
                for snapshot in snapshots
            )
        )
        .withColumn("places_gained", col("before_place") - col("after_place"))
    )


def paid_per_capita(year_rows: DataFrame) -> DataFrame:
    """Compute per-capita payments by entity and function. Conflicting population values produce separate rows."""
    return (
        function_rows(year_rows, PAID)
        .groupBy("year", "entity", "account", "population")
        .agg(money.total().alias("paid"))
        .withColumn(
            "per_capita", money.rounded_ratio(col("paid"), col("population"), places=2)
        )
    )


def starts_with_code(function_codes: Iterable[str]) -> Column:
    """Check whether the label starts with one of the codes, spaced exactly as in ``10 -``."""
    return reduce(
        or_,
        (col("account").startswith(f"{code} -") for code in function_codes),
        lit(False),
    )


def focus_and_mean(
    ledger: DataFrame, account_filter: Column, settings: ReportSettings
) -> DataFrame:
    """Compute the focus entity's payments and the mean payment per row, for each year and matching account.

    The mean includes the focus entity. Its payments default to zero in groups where it has no rows.
    """
    in_period = col("year").between(settings.first_year, settings.last_year)
    focus_amount = when(
        is_focus(col("entity"), settings.focus), col("amount")
    ).otherwise(0)
    totals = (
        ledger.filter((col("stage") == PAID) & in_period & account_filter)
        .groupBy("year", "account")
        .agg(
            money.total(focus_amount).alias("focus_paid"),
            money.total().alias("paid"),
            count("amount").alias("amount_count"),
        )
    )
    mean = money.rounded_ratio(col("paid"), col("amount_count"), places=2)
    return totals.select("year", "account", "focus_paid", mean.alias("mean_paid"))


def paid_per_subfunction(year_rows: DataFrame, function_code: str) -> DataFrame:
    """Sum payments across all entities for each subfunction of the given function.

    The remainder line is excluded, so the rows may not add up to the function total.
    """
    account = col("account")
    subfunction_rows = year_rows.filter(
        (col("stage") == PAID)
        & account.startswith(f"{function_code}.")
        & is_subfunction(account)
    )
    return subfunction_rows.groupBy("account").agg(money.total().alias("paid"))
