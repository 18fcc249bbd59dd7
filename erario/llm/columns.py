"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Return the named column with nulls replaced by an empty string."""
    return coalesce(col(name), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def in_fold(doc_id: Column, fold: int, num_folds: int) -> Column:
    """Check whether the id hashes to the given fold, using CRC-32 of its string form. Null ids match no fold."""
    return (crc32(doc_id.cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark inlines a named expression into the filters and lambdas that reference it, where it would be
    re-evaluated for every element. A lambda's own argument is never inlined.
    """
    return transform(array(value), body)[0]


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array, returning 0 if it is empty."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def byte_slices(text: Column, spans: Column) -> Column:
    """Extract the substrings for an array of ``(start, end)`` UTF-8 byte offsets, in linear time."""
    return let(
        text.cast("binary"),
        lambda raw: transform(
            spans,
            lambda span: raw.substr(span.start + 1, span.end - span.start).cast(
                "string"
            ),
        ),
    )
