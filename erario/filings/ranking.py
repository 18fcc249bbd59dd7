"""Materialized execution ranking, refreshed incrementally from late filings without rescanning the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from erario.filings.restated import RestatedTable
from erario.filings.versions import execution_lines
from erario.functions.money import total
from erario.indicators.figures import mean_execution
from erario.operators.balance import broadcast_if_small
from erario.operators.cells import STATEMENT_KEYS
from erario.operators.ledger import function_rows
from erario.running import MergeJob
from erario.sources.change_log import ChangeLog, get_latest_rows
from erario.sources.scratch import materialize
from erario.sources.storage import join_path
from erario.vocabulary import COMMITTED, FUNCTION, PAID


def _distinct_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return broadcast_if_small(materialize(df.select(*keys).distinct()))


class MaterializedRanking(MergeJob):
    """The execution ranking, persisted with the committed and paid totals of each statement.

    Filings replace statements in these totals just as they do in the ledger, so an incremental refresh
    matches a full rebuild, and an entity with no ranked years left is removed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._amounts = RestatedTable(spark, join_path(folder, "amounts"))
        self._ranking = ChangeLog(spark, join_path(folder, "ranking"))

    def load(self, ledger: DataFrame) -> None:
        """Rank a consolidated ledger as the starting point."""
        by_stage = function_rows(ledger, COMMITTED, PAID).groupBy(
            *STATEMENT_KEYS, "entity", "stage"
        )
        self._amounts.load(by_stage.agg(total().alias("amount")))
        previous_ranking = (
            self.read() if self._ranking.batch_count() else ledger.limit(0)
        )
        self._rank(self._amounts.read(), previous_ranking.select("entity"))

    def changes(self, filings: DataFrame) -> DataFrame:
        """Extract the committed and paid function lines."""
        return execution_lines(filings, "entity")

    def absorb(self, lines: DataFrame) -> None:
        """Upsert the restated totals and recompute only the entities found in any version of those statements."""
        filed_lines = self._amounts.merge(lines.distinct())
        all_versions = self._amounts.all_versions()
        entities = _distinct_keys(
            all_versions.join(
                _distinct_keys(filed_lines, STATEMENT_KEYS), STATEMENT_KEYS, "left_semi"
            ),
            ["entity"],
        )
        statements = _distinct_keys(
            all_versions.join(entities, "entity", "left_semi"), STATEMENT_KEYS
        )
        self._rank(
            self._amounts.read(statements).join(entities, "entity", "left_semi"),
            entities,
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current ranking that is unaffected by the next refresh."""
        return (
            get_latest_rows(self._ranking.read(), ["entity"])
            .filter("is_ranked")
            .drop("is_ranked")
        )

    def _rank(self, amounts: DataFrame, stale_entities: DataFrame) -> None:
        mean_rates = mean_execution(
            amounts.withColumn("account_kind", lit(FUNCTION))
        ).withColumn("is_ranked", lit(True))
        by_entity = mean_rates.unionByName(
            stale_entities, allowMissingColumns=True
        ).groupBy("entity")
        self._ranking.append(
            by_entity.agg(
                *(
                    F.max(name).alias(name)
                    for name in ("mean_execution_pct", "is_ranked")
                )
            )
        )
