"""Star schema for dashboards that supports drill-down from functions to subfunctions without double counting."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from erario.errors import ReconciliationError
from erario.functions import accounts
from erario.functions.money import zero_if_null, total
from erario.indicators.charts import coverage_status_chart
from erario.operators.balance import (
    with_lookup_join_hint,
    use_small_splits,
    repartition_by_row_count,
)
from erario.operators.cells import STATEMENT_KEYS
from erario.running import log_rows, run_concurrently
from erario.settings import DEFAULTS, ReportSettings
from erario.sources.catalog import read_ledger_table
from erario.sources.parquet import replace_parquet
from erario.sources.scratch import materialize
from erario.sources.storage import join_path
from erario.vocabulary import STAGES

FACTS = "facts"
UNALLOCATED = "unallocated"
DIMENSION_KEYS = {
    "entity": ["entity_code"],
    "function": ["function_code"],
    "entity_year": STATEMENT_KEYS,
    "year": ["year"],
}

_FUNCTION_KEYS = [*STATEMENT_KEYS, "stage", "function_code"]


@dataclass(frozen=True)
class Mart:
    """A published data mart.

    Attributes:
        tables: The fact table and the four dimension tables, read back from storage.
        left_out: Counts of ledger rows excluded from the fact table, by reason.
    """

    tables: dict[str, DataFrame]
    left_out: DataFrame

    def described_facts(self) -> DataFrame:
        """Return the fact table joined to all of its dimensions."""
        joined_df = self.tables[FACTS]
        for name, join_keys in DIMENSION_KEYS.items():
            # Struct equality is null-safe, so the unknown entity also matches its dimension rows.
            dim_df = (
                self.tables[name].withColumn("key", struct(*join_keys)).drop(*join_keys)
            )
            joined_df = (
                joined_df.withColumn("key", struct(*join_keys))
                .join(with_lookup_join_hint(dim_df), "key")
                .drop("key")
            )
        return joined_df


def _aggregate_cells(ledger: DataFrame) -> DataFrame:
    """Aggregate the full ledger by function and part. Groups excluded from the fact table are tagged with a ``reason``."""
    account = col("account")
    stage = when(col("stage").isin(*STAGES), col("stage"))
    exclusion_reason = when(isnull("function_code"), "no_function_code").when(
        isnull("stage"), "unknown_stage"
    )
    function_code = accounts.function_code(account)
    part = accounts.part(account)
    key_cols = [
        stage.alias("stage"),
        function_code.alias("function_code"),
        part.alias("part"),
    ]
    agg_exprs = [
        total().alias("amount"),
        count("*").alias("row_count"),
        F.max("population").alias("population"),
    ]
    repartitioned_df = repartition_by_row_count(
        ledger.select(*STATEMENT_KEYS, *key_cols, "amount", "population"),
        *STATEMENT_KEYS,
        "function_code",
    )
    return (
        repartitioned_df.groupBy(*_FUNCTION_KEYS, "part")
        .agg(*agg_exprs)
        .withColumn("reason", exclusion_reason)
    )


def _build_facts(cells_df: DataFrame) -> DataFrame:
    """Build the subfunction facts, plus an unallocated row wherever their sum differs from the reported function total."""
    valid_df = cells_df.filter(isnull("reason"))
    amount = col("amount")
    is_function_total = col("part") == accounts.WHOLE_FUNCTION_PART
    subfunction_code = col("part").alias("subfunction_code")
    signed_amount = when(is_function_total, amount).otherwise(-amount)
    subfunctions_df = valid_df.filter(~is_function_total).select(
        *_FUNCTION_KEYS, subfunction_code, zero_if_null(amount).alias("amount")
    )
    unallocated_df = (
        valid_df.groupBy(*_FUNCTION_KEYS)
        .agg(
            total(signed_amount).alias("gap"),
            count(when(is_function_total, amount)).alias("figures"),
        )
        .filter((col("figures") > 0) & (col("gap") != 0))
    )
    return subfunctions_df.union(
        unallocated_df.select(*_FUNCTION_KEYS, lit(UNALLOCATED), "gap")
    )


def check_dimensions(tables: dict[str, DataFrame]) -> None:
    """Raise ``ReconciliationError`` unless dimension keys are unique and every fact matches a row in each dimension."""

    def find_key_violations(name: str, keys: list[str]) -> DataFrame:
        keys_df = (
            tables[FACTS]
            .select(*keys, lit(False).alias("is_row"))
            .union(tables[name].select(*keys, lit(True)))
        )
        counts_df = keys_df.groupBy(*keys).agg(count_if("is_row").alias("rows"))
        return counts_df.filter(col("rows") != 1).select(
            lit(name), struct(*keys).cast("string"), "rows"
        )

    if violation := reduce(
        DataFrame.union,
        map(find_key_violations, DIMENSION_KEYS, DIMENSION_KEYS.values()),
    ).first():
        raise ReconciliationError(
            "The {0} dimension has {2} rows for the key {1}.".format(*violation)
        )


def publish_mart(
    spark: SparkSession,
    table: str,
    municipalities: DataFrame,
    budget_functions: DataFrame,
    output: str,
    settings: ReportSettings = DEFAULTS,
) -> Mart:
    """Overwrite ``<output>/facts`` and one folder per dimension, then validate referential integrity.

    Rows without a municipality code map to a single unknown entity with a null code. That entity, and any
    code missing from ``municipalities`` or ``budget_functions``, gets a dimension row with null attributes.
    """
    ledger = read_ledger_table(spark, table)
    with use_small_splits(spark):
        cells_df = materialize(_aggregate_cells(ledger))
    valid_population = when(
        isnotnull("entity_code") & (col("population") > 0), col("population")
    )
    tables = {
        FACTS: _build_facts(cells_df),
        "entity": cells_df.select("entity_code")
        .distinct()
        .join(municipalities, "entity_code", "full"),
        "function": cells_df.select("function_code")
        .dropna()
        .distinct()
        .join(budget_functions, "function_code", "full"),
        "entity_year": cells_df.groupBy(*STATEMENT_KEYS).agg(
            F.max(valid_population).alias("population")
        ),
        "year": coverage_status_chart(ledger, settings).select("year", "is_complete"),
    }
    write_actions = [
        partial(replace_parquet, df, join_path(output, name))
        for name, df in tables.items()
    ]
    excluded_counts_df = (
        cells_df.dropna(subset="reason")
        .groupBy("reason")
        .agg(F.sum("row_count").alias("row_count"))
    )
    with use_small_splits(spark):
        mart = Mart(
            dict(zip(tables, run_concurrently(spark, write_actions))),
            excluded_counts_df,
        )
    check_dimensions(mart.tables)
    log_rows("Left out of the mart", excluded_counts_df)
    return mart
