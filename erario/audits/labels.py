"""Account label audits: classification, conformance to the standard labels and usage counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from erario.functions import accounts
from erario.operators.cells import with_function_code
from erario.operators.ledger import function_rows
from erario.sources.scratch import materialize

# 2**13 registers give a standard error of 1.1%.
SKETCH_PRECISION = 13


def classify_accounts(ledger: DataFrame) -> DataFrame:
    """Return each distinct account label with its level, codes and row count."""
    account = col("account")
    return ledger.groupBy(account).agg(
        accounts.account_kind(account).alias("account_kind"),
        accounts.function_code(account).alias("function_code"),
        accounts.subfunction_code(account).alias("subfunction_code"),
        count("*").alias("row_count"),
    )


def function_label_audit(ledger: DataFrame, budget_functions: DataFrame) -> DataFrame:
    """Compare reported function labels with the standard labels and list unused standard functions.

    Reports that group or filter by label split a function across its label variants or miss those rows.
    """
    standard = budget_functions.select(
        "function_code",
        concat("function_code", lit(" - "), "function_name").alias("standard_label"),
    )
    count_exprs = count("*").alias("row_count"), count_distinct("entity_code").alias(
        "entity_count"
    )
    reported = materialize(
        with_function_code(function_rows(ledger).groupBy("account").agg(*count_exprs))
    )
    unused = standard.join(
        reported.select("function_code").distinct(), "function_code", "left_anti"
    )
    account = col("account")
    standard_label = col("standard_label")
    status = (
        when(standard_label.isNull(), "unknown_code")
        .when(account.isNull(), "unused")
        .when(account == standard_label, "standard")
        .otherwise("variant")
    )
    # A full outer join is equivalent, but Spark can neither broadcast it nor split its skewed partitions.
    return (
        reported.join(standard, "function_code", "left")
        .unionByName(unused, allowMissingColumns=True)
        .fillna(0, ["row_count", "entity_count"])
        .select(
            "function_code",
            account,
            standard_label,
            status.alias("status"),
            "row_count",
            "entity_count",
        )
    )


def approx_reporters_per_account(ledger: DataFrame) -> DataFrame:
    """Estimate the distinct entity count of each label, per year and across all years (null ``year``).

    The ledger is scanned once to build a HyperLogLog sketch per label and year. Merging a label's yearly
    sketches counts each entity once, regardless of how many years it reported.
    """
    sketches = (
        ledger.filter(col("account").isNotNull() & col("entity_code").isNotNull())
        .groupBy("account", "year")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("entity_code", SKETCH_PRECISION).alias("sketch"),
        )
    )
    return sketches.groupingSets(
        [["account", "year"], ["account"]], "account", "year"
    ).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("reporters"),
    )
