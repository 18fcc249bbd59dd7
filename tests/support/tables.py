"""Test data builders for ledgers, filings, extracts and archives."""

import io
import warnings
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario.schemas import FILINGS, LEDGER
from erario.sources.tables import SCHEMAS, table_path
from erario.vocabulary import EXTRACT_HEADERS, PAID

HEALTH = "10 - Saúde"
EDUCATION = "12 - Educação"
HEADER = ";".join(EXTRACT_HEADERS.values())
BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=UTC)


def make_ledger_row(
    code: int | None = 1,
    year: int = 2024,
    stage=PAID,
    account=HEALTH,
    amount=1,
    **overrides,
) -> dict:
    """Build a ledger row for a synthetic municipality with the given entity code."""
    return {
        "entity": f"Town {code}",
        "entity_code": code,
        "state": "AA",
        "population": 100,
        "stage": stage,
        "account": account,
        "account_id": "id",
        "amount": None if amount is None else Decimal(str(amount)),
        "year": year,
    } | overrides


def day_to_timestamp(day_offset: float) -> datetime:
    """Return the timestamp ``day_offset`` days after the start of 2026 (UTC)."""
    return BASE_TIMESTAMP + timedelta(days=day_offset)


def make_filing_rows(
    filing_id: int, filed_day: float, rows: Iterable[dict], delay_days: float = 0
) -> list[dict]:
    """Add filing metadata and line numbers to ledger rows. ``filed_day`` is a day offset from the start of 2026."""
    filed_at = day_to_timestamp(filed_day)
    metadata = {
        "filing_id": filing_id,
        "filed_at": filed_at,
        "received_at": filed_at + timedelta(days=delay_days),
    }
    return [
        row | metadata | {"line_no": line_no} for line_no, row in enumerate(rows, 1)
    ]


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table using the given Spark schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_ledger_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the ledger schema."""
    return spark.createDataFrame(to_arrow_table(rows, LEDGER))


def create_filings_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the filings schema."""
    return spark.createDataFrame(to_arrow_table(rows, FILINGS))


def write_data_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table to the folder as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), table_path(str(folder), name)
        )
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from a data folder as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def read_table_files(data_dir: str, table_name: str) -> dict[str, bytes]:
    """Read a file table as a mapping of path to content."""
    return {
        row["file_path"]: row["content"]
        for row in read_table_rows(data_dir, table_name)
    }


def write_files(root: Path, files: Mapping[str, bytes]) -> str:
    """Write files under ``root`` on the local filesystem and return the root path."""
    root.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def read_files(root: Path) -> dict[str, bytes]:
    """Recursively read the local files under ``root``, keyed by relative path."""
    return {
        path.relative_to(root).as_posix(): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def make_extract(
    *lines: str, header: str = HEADER, year: int = 2020, ending: str = "\n"
) -> bytes:
    """Build a raw Latin-1 extract with a preamble, a header and the given records."""
    header_lines = (f"Exercício: {year}", "Escopo", "Tabela", header)
    return "".join(line + ending for line in (*header_lines, *lines)).encode("latin-1")


def make_extract_line(
    entity: str = "Town 1", stage: str = PAID, amount: str = "1,00"
) -> str:
    """Build a valid extract line."""
    return f"{entity};1;AA;1.000;{stage};{HEALTH};id;{amount}"


def make_zip_archive(
    *members: tuple[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
