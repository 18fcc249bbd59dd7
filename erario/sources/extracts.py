"""Read and parse the raw yearly extracts at ``<year>/<name>.csv``.

An extract is Latin-1 text with three preamble lines, a header, and one semicolon-separated
record per line. Columns are resolved by name from each file's header, so a single query plan
handles files with reordered, missing or extra columns. The year comes from the folder name,
regardless of the preamble. All parsing uses built-in Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    decode,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from erario.functions.delimited import split_fields, unquote
from erario.functions.numbers import parse_amount, parse_integer, parse_year
from erario.functions.text import strip
from erario.operators.ledger import classify_accounts
from erario.schemas import CLASSIFIED_LEDGER
from erario.sources.file_tree import top_folder
from erario.sources.text_pieces import read_file_heads, read_text_pieces
from erario.vocabulary import EXTRACT_HEADERS

ENCODING = "ISO-8859-1"
HEADER_LINE_NO = 4
REQUIRED_COLUMNS = ("entity", "account")
NUMBER_PARSERS = {
    "entity_code": parse_integer,
    "population": parse_integer,
    "amount": parse_amount,
}
UNUSABLE_HEADER = "unusable_header"


def _is_top_level_csv(file_path: Column) -> Column:
    return file_path.rlike(r"\A[^/]*/[^/]*\.csv\z")


def folder_year(file_path: Column) -> Column:
    """Parse the path's top-level folder name as a year, returning null if it is invalid."""
    return parse_year(top_folder(file_path))


def is_extract(file_path: Column) -> Column:
    """Check whether the path ends in lowercase ``.csv`` and is directly under a year folder."""
    return _is_top_level_csv(file_path) & folder_year(file_path).isNotNull()


def discover_extracts(tree: DataFrame) -> DataFrame:
    """Return one row per top-level folder with its validation status and its first extract in path order."""
    path = col("file_path")
    year = parse_year(col("folder"))
    csv_path = when(_is_top_level_csv(path), path)
    folders = (
        tree.filter(path.contains("/"))
        .groupBy(top_folder(path).alias("folder"))
        .agg(count(csv_path).alias("csv_count"), F.min(csv_path).alias("first_path"))
    )
    return folders.select(
        "folder",
        year.alias("year"),
        "csv_count",
        when(year.isNull(), "bad_folder")
        .when(col("csv_count") == 0, "no_csv")
        .otherwise("ok")
        .alias("status"),
        when(year.isNotNull(), col("first_path")).alias("chosen_path"),
    )


def read_extracts(tree: DataFrame) -> DataFrame:
    """Read the extracts in a tree as pieces, each starting with its file's preamble and header."""
    return read_text_pieces(tree.filter(is_extract(col("file_path"))), HEADER_LINE_NO)


def _with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expression in a generator so that Spark cannot inline it into downstream filters or loops."""
    return explode(array(expr))


def _decode_lines(content: Column) -> Column:
    return split(replace(decode(content, ENCODING), lit("\r\n"), lit("\n")), "\n")


def _header_names(lines: Column) -> Column:
    """Return the trimmed header names, or an empty array if the header is missing, empty or incorrectly quoted."""
    header = get(lines, HEADER_LINE_NO - 1)
    names = transform(split_fields(header), lambda field: strip(unquote(field)))
    return coalesce(when(header != "", names), array())


def is_usable(header: Column) -> Column:
    """Check whether the header contains all required columns."""
    return (
        size(
            array_except(
                lit([EXTRACT_HEADERS[column] for column in REQUIRED_COLUMNS]), header
            )
        )
        == 0
    )


def read_extract_headers(tree: DataFrame) -> DataFrame:
    """Return one row per extract with its ``first_line`` and ``header`` names, without decoding the records."""
    return (
        read_file_heads(tree.filter(is_extract(col("file_path"))), HEADER_LINE_NO)
        .withColumn("lines", _with_optimizer_barrier(_decode_lines(col("content"))))
        .select(
            "file_path",
            get("lines", 0).alias("first_line"),
            _header_names(col("lines")).alias("header"),
        )
    )


def _numbered_lines(pieces: DataFrame, source_columns: list[str]) -> DataFrame:
    """Explode pieces into numbered lines with the year and header layout. An unusable file yields only its header."""
    lines = col("lines")
    header = col("header")
    has_usable_header = col("is_usable")
    layout = struct(
        folder_year(col("file_path")).alias("year"),
        is_usable(header).alias("is_usable"),
        size(header).alias("header_width"),
        *(
            (array_position(header, name) - 1).alias(f"{column}_at")
            for column, name in EXTRACT_HEADERS.items()
        ),
    )
    output_lines = when(
        has_usable_header, F.slice(lines, HEADER_LINE_NO + 1, size(lines))
    ).when(col("piece_no") == 0, array(get(lines, HEADER_LINE_NO - 1)))
    line_no = (
        col("lines_skipped")
        + HEADER_LINE_NO
        + when(has_usable_header, col("offset") + 1).otherwise(0)
    )
    return (
        pieces.withColumn(
            "lines", _with_optimizer_barrier(_decode_lines(col("content")))
        )
        .withColumn("header", _header_names(lines))
        .withColumn("layout", _with_optimizer_barrier(layout))
        .select(*source_columns, "piece_no", "lines_skipped", lines, "layout.*")
        .select("*", posexplode(output_lines).alias("offset", "line"))
        .withColumn("line_no", line_no)
    )


def extract_lines(pieces: DataFrame) -> DataFrame:
    """Return one row per non-empty record of each usable file, and one for the header of each unusable file.

    Each row has the piece's source columns, ``line_no``, the raw ``line``, its ``defect`` if any,
    ``is_loaded``, the eight fields as strings (null if empty or missing), and ``year``.
    """
    source_columns = pieces.drop("piece_no", "lines_skipped", "content").columns
    fields = col("fields")
    header_width = col("header_width")
    has_usable_header = col("is_usable")
    defect = (
        when(~has_usable_header, UNUSABLE_HEADER)
        .when(fields.isNull(), "broken_quoting")
        .when(size(fields) > header_width, "surplus_fields")
        .when(size(fields) < header_width, "short_line")
    )
    return (
        _numbered_lines(pieces, source_columns)
        .filter((col("line") != "") | ~has_usable_header)
        .withColumn("fields", _with_optimizer_barrier(split_fields(col("line"))))
        .select(
            *source_columns,
            "line_no",
            "line",
            defect.alias("defect"),
            (
                has_usable_header & fields.isNotNull() & (size(fields) <= header_width)
            ).alias("is_loaded"),
            *(
                nullif(unquote(get(fields, f"{column}_at")), lit("")).alias(column)
                for column in EXTRACT_HEADERS
            ),
            "year",
        )
    )


def _typed_columns() -> list[Column | str]:
    return [
        (
            NUMBER_PARSERS[column](col(column)).alias(column)
            if column in NUMBER_PARSERS
            else column
        )
        for column in EXTRACT_HEADERS
    ]


def to_ledger_rows(lines: DataFrame, *source_columns: str) -> DataFrame:
    """Convert loadable lines to typed, classified ledger rows, with the given source columns first."""
    return classify_accounts(
        lines.filter("is_loaded").select(*source_columns, *_typed_columns(), "year")
    )


def parse_lines(lines: DataFrame, *source_columns: str) -> DataFrame:
    """Parse all lines into one table to store and then split with ``select_ledger_rows`` and ``select_rejected_rows``."""
    column_mapping = {
        "file_path": "file_path",
        "line_no": "line_no",
        "reason": "defect",
        "detail": "line",
    }
    reject_columns = [
        when(~col("is_loaded"), col(source)).alias(name)
        for name, source in column_mapping.items()
    ]
    return classify_accounts(
        lines.select(*source_columns, *reject_columns, *_typed_columns(), "year")
    )


def select_ledger_rows(parsed: DataFrame) -> DataFrame:
    """Select the classified ledger rows from parsed lines."""
    return parsed.filter(isnull("reason")).select(*CLASSIFIED_LEDGER.names)


def select_rejected_rows(parsed: DataFrame, *source_columns: str) -> DataFrame:
    """Select the rejected files and lines as quarantine rows."""
    return parsed.filter(isnotnull("reason")).select(
        *source_columns, "file_path", "line_no", "reason", "detail"
    )
