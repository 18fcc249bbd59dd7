"""Step 2: parse the raw extracts into one typed, classified ledger in UTF-8 CSV."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from erario.errors import MissingInputError
from erario.operators.ledger import year_profile
from erario.running import log, log_rows, run_concurrently
from erario.sources import extracts
from erario.sources.csv_files import write_ledger_csv
from erario.sources.file_tree import read_tree
from erario.sources.parquet import replace_parquet
from erario.sources.scratch import materialize


@dataclass(frozen=True)
class Consolidated:
    """The result of the consolidation step.

    Attributes:
        ledger: The ledger rows, read back from the CSV.
        rejected: The quarantined folders, files and lines, with rejection reasons.
        years: Row and entity counts per year, plus the total row count.
        first_extracts: The first extract in path order for each year that has one.
    """

    ledger: DataFrame
    rejected: DataFrame
    years: DataFrame
    first_extracts: dict[int, str]


def _first_extracts(folders: DataFrame) -> dict[int, str]:
    """Validate the year folders and return the path of each year's first extract.

    Collecting to the driver is safe because four-digit years allow at most 10,000 folders.
    """
    paths_by_year = dict(
        sorted(
            folders.filter(col("year").isNotNull())
            .select("year", "chosen_path")
            .collect()
        )
    )
    if not paths_by_year:
        raise MissingInputError(
            "There is no year folder to consolidate. Unpack the archives first."
        )
    for year, path in paths_by_year.items():
        if path is None:
            log.warning("The folder of %d holds no CSV and is skipped.", year)
    return {year: path for year, path in paths_by_year.items() if path is not None}


def consolidate_tree(
    tree: DataFrame,
    csv_path: str,
    quarantine_path: str,
    first_only: bool = False,
    parsed_path: str | None = None,
) -> Consolidated:
    """Parse the extracts in a file tree and overwrite the consolidated CSV and its quarantine.

    With ``first_only``, only each year's first extract in path order is read. Use it for folders with
    one authoritative file alongside stale ones; there is no fallback if that file is rejected.
    The text is parsed once into Parquet, which is persisted at ``parsed_path`` if given.
    """
    folders = extracts.discover_extracts(tree)
    first_extracts = _first_extracts(folders)
    if first_only:
        for year, path in first_extracts.items():
            log.info("Reading %d from %s", year, path)
        tree = tree.filter(col("file_path").isin(list(first_extracts.values())))

    lines = extracts.parse_lines(extracts.extract_lines(extracts.read_extracts(tree)))
    parsed = replace_parquet(lines, parsed_path) if parsed_path else materialize(lines)
    valid_rows = extracts.select_ledger_rows(parsed)
    non_year_folders = folders.filter(col("year").isNull()).select(
        col("folder").alias("file_path"), lit("folder_is_no_year").alias("reason")
    )
    invalid_rows = extracts.select_rejected_rows(parsed).unionByName(
        non_year_folders, allowMissingColumns=True
    )
    ledger, rejected = run_concurrently(
        tree.sparkSession,
        [
            lambda: write_ledger_csv(valid_rows, csv_path),
            lambda: replace_parquet(invalid_rows, quarantine_path),
        ],
    )

    result = Consolidated(ledger, rejected, year_profile(ledger), first_extracts)
    log_rows("Quarantined", rejected.groupBy("reason").count())
    log_rows("Consolidated", result.years)
    return result


def consolidate_extracts(
    spark: SparkSession,
    extract_root: str,
    csv_path: str,
    quarantine_path: str | None = None,
    first_only: bool = False,
) -> Consolidated:
    """Consolidate the ``<year>/<name>.csv`` files under a root. The quarantine defaults to ``<csv_path>_rejected``."""
    quarantine_path = quarantine_path or f"{csv_path.rstrip('/')}_rejected"
    return consolidate_tree(
        read_tree(spark, extract_root), csv_path, quarantine_path, first_only
    )
