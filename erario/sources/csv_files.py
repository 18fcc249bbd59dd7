"""Read and write standard UTF-8 CSV that is compatible with other tools and round-trips losslessly."""

import csv
import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, raise_error, when
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from erario.errors import MalformedInputError
from erario.schemas import CLASSIFIED_LEDGER
from erario.sources.storage import Storage
from erario.vocabulary import EXTRACT_HEADERS

# Values may contain line breaks, so files are not splittable. Capping file size keeps reads parallel.
ROWS_PER_FILE = 200_000

# RFC 4180 quoting, preserving all whitespace and line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads both quoted and unquoted empty fields as null unless nullValue is set to something else.
# This sentinel is delimited by Unicode noncharacters.
_NULL_SENTINEL = "\ufdd0\ufdd1null\ufdd1\ufdd0"

# Matches malformed-input errors from Spark's CSV reader and from strict number parsing.
_CSV_ERROR_PATTERN = re.compile(
    r"(Malformed CSV record|CSV header does not|Number of column in CSV|'.*' is no valid).*"
)

# Ledger column -> its header in a consolidated CSV that keeps the Portuguese names.
PORTUGUESE_HEADERS = {**EXTRACT_HEADERS, "year": "ano", "account_kind": "tipo_conta"}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Overwrite the folder with CSV files, each with a header. Reading them in name order preserves row order.

    ``compression="gzip"`` writes the same text as ``*.csv.gz``. The readers in this module accept both formats.
    """
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.option("zlib.compress.level", "BEST_SPEED").csv(
        path, compression=compression
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keep_empty_text: bool = False,
    line_end: str = "\n",
) -> DataFrame:
    """Read CSV with an explicit schema. A header mismatch or a malformed row fails the job."""
    null_value = _NULL_SENTINEL if keep_empty_text else ""
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=null_value,
    )
    return reader.schema(schema).csv(path, lineSep=line_end)


def write_ledger_csv(
    ledger: DataFrame, path: str, compression: str = "none"
) -> DataFrame:
    """Overwrite the consolidated CSV with a classified ledger and read it back. Empty strings become null."""
    write_csv(ledger.select(*CLASSIFIED_LEDGER.names), path, compression)
    return read_csv(ledger.sparkSession, path, CLASSIFIED_LEDGER)


def _parse_number_strict(column: str, number_type: DataType) -> Column:
    """Parse a string column as numbers, failing on invalid values. Accepts integers exported as floats (``10.0``)."""
    text = col(column)
    as_decimal = text.try_cast("decimal(38,18)")
    from_float = when(
        as_decimal == as_decimal.try_cast(number_type), as_decimal.try_cast(number_type)
    )
    parse_error = when(
        text.isNotNull(), raise_error(format_string(f"'%s' is no valid {column}", text))
    )
    # A failed cast incurs exception overhead, so skip the direct integer cast for values with a decimal point.
    cast_input = (
        when(~text.contains("."), text)
        if isinstance(number_type, IntegralType)
        else text
    )
    return coalesce(cast_input.try_cast(number_type), from_float, parse_error)


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a consolidated CSV with the ten ledger columns in any order and English or Portuguese headers.

    Lines may end in LF or CRLF. A malformed row fails the job that reads it; see ``translate_csv_errors``.
    """
    Storage(spark).require(path, "Consolidate the extracts first.")
    (first_line,) = spark.read.text(path, lineSep="\n").first() or [""]
    headers = next(csv.reader([first_line.strip("\ufeff\r")]))
    header_to_column = {header: column for column, header in PORTUGUESE_HEADERS.items()}
    columns = [header_to_column.get(header, header) for header in headers]
    if sorted(columns) != sorted(CLASSIFIED_LEDGER.names):
        raise MalformedInputError(
            f"{path} is no consolidated ledger: its header is {headers}."
        )
    string_schema = StructType(
        [StructField(header, StringType()) for header in headers]
    )
    raw_df = read_csv(
        spark,
        path,
        string_schema,
        line_end="\r\n" if first_line.endswith("\r") else "\n",
    ).toDF(*columns)
    numeric_columns = {
        f.name: _parse_number_strict(f.name, f.dataType)
        for f in CLASSIFIED_LEDGER
        if f.dataType != StringType()
    }
    return raw_df.withColumns(numeric_columns).select(*CLASSIFIED_LEDGER.names)


@contextmanager
def translate_csv_errors(path: str) -> Iterator[None]:
    """Re-raise Spark errors caused by a malformed CSV row or header as a concise ``MalformedInputError``."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if reason := _CSV_ERROR_PATTERN.search(str(error)):
            raise MalformedInputError(f"{path} was refused: {reason[0]}") from error
        raise
