"""Infer null amounts, which sums silently ignore, from the other amounts in the same statement.

A function's amounts form a grid of stages by parts that satisfies two kinds of equation: in each stage
the function total is the sum of the other parts, and in each part the committed or verified amount
equals the next stage's amount plus the amount carried over.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from erario.functions import accounts
from erario.functions.money import cast_to_sum_type, zero_if_null, total
from erario.operators.balance import broadcast_if_small
from erario.operators.cells import STATEMENT_KEYS, with_function_code
from erario.schemas import LEDGER
from erario.sources.scratch import RollingCheckpoint
from erario.vocabulary import (
    CARRIED_UNVERIFIED,
    CARRIED_VERIFIED,
    COMMITTED,
    PAID,
    STAGES,
    VERIFIED,
)

_GRID_KEYS = [*STATEMENT_KEYS, "function_code"]
_CELL_KEYS = [*_GRID_KEYS, "stage", "part"]

# Maps a stage to the two stages that sum to it.
_STAGE_FLOWS = {
    COMMITTED: (VERIFIED, CARRIED_UNVERIFIED),
    VERIFIED: (PAID, CARRIED_VERIFIED),
}


def _get_incomplete_grids(ledger: DataFrame) -> DataFrame:
    """Return the cells of each function with a null amount. Cells without ledger rows count as 0 and are omitted."""
    is_valid = (
        isnotnull("entity_code")
        & col("stage").isin(*STAGES)
        & accounts.has_function_code(col("account"))
    )
    rows = with_function_code(ledger.select(*LEDGER.names).filter(is_valid))
    affected_keys = broadcast_if_small(
        rows.filter(isnull("amount")).select(*_GRID_KEYS).distinct()
    )
    deduplicated = (
        rows.join(affected_keys, _GRID_KEYS, "left_semi")
        .distinct()
        .withColumn("part", accounts.part(col("account")))
    )
    return deduplicated.groupBy(*_CELL_KEYS).agg(
        when(F.count("amount") == 0, "open").alias("status"),
        total().alias("amount"),
        *(lit(None).cast("int").alias(name) for name in ("round_no", "support")),
    )


def _equation_terms() -> Column:
    """Build the array of (equation, sign) terms for a cell. Each equation's signed amounts must sum to zero."""
    stage, part = col("stage"), col("part")

    def build_term(equation: Column, is_total: Column) -> Column:
        return struct(
            equation.alias("equation"), when(is_total, 1).otherwise(-1).alias("sign")
        )

    flow_terms = [
        when(
            stage.isin(source, *targets),
            build_term(array(lit(source), part), stage == source),
        )
        for source, targets in _STAGE_FLOWS.items()
    ]
    return array_compact(
        array(
            build_term(array(stage), part == accounts.WHOLE_FUNCTION_PART), *flow_terms
        )
    )


def _solve_round(cells: DataFrame, round_no: int) -> DataFrame:
    """Solve each equation with exactly one unknown. Account codes bound the grid size, so a grid fits in one task."""
    window = Window.partitionBy(*_GRID_KEYS, "equation")
    sign = col("sign")
    is_unknown = isnull("amount")
    is_only_unknown = is_unknown & (count_if(is_unknown).over(window) == 1)
    candidate = when(
        is_only_unknown,
        cast_to_sum_type(
            zero_if_null(F.sum(cast_to_sum_type(sign * col("amount"))).over(window))
        )
        * -sign,
    )
    candidate_stats = (
        cells.repartition(*_GRID_KEYS)
        .select("*", inline(_equation_terms()))
        .withColumn("proposal", cast_to_sum_type(candidate))
        .groupBy(*cells.columns)
        .agg(
            F.min("proposal").alias("low"),
            F.max("proposal").alias("high"),
            F.count("proposal").alias("proposals"),
        )
    )
    is_consistent = col("low") == col("high")
    return candidate_stats.select(
        *_CELL_KEYS,
        when(is_consistent, "recovered")
        .when(~is_consistent, "conflict")
        .otherwise(col("status"))
        .alias("status"),
        when(is_consistent, col("low")).otherwise(col("amount")).alias("amount"),
        when(is_consistent, round_no).otherwise(col("round_no")).alias("round_no"),
        when(is_consistent, col("proposals").cast("int"))
        .otherwise(col("support"))
        .alias("support"),
    )


def recover_missing_amounts(ledger: DataFrame) -> DataFrame:
    """Return a recovery result for each cell whose amounts are all null. Identical rows are deduplicated.

    A cell is ``recovered`` in the round in which all equations that determine it agree, and ``support``
    counts those equations. Its value may determine other cells in the next round. The status is
    ``conflict`` if the equations disagree, and stays ``open`` if none determines the cell.
    """
    cells = _get_incomplete_grids(ledger)
    checkpoint = RollingCheckpoint()
    for round_no in count(1):
        cells = checkpoint.store(_solve_round(cells, round_no))
        if cells.filter(col("round_no") == round_no).isEmpty():
            return cells.filter(isnotnull("status"))
