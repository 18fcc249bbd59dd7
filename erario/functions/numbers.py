"""Parse Brazilian-format numbers, with dots as thousands separators and a comma as the decimal separator.

Each value is parsed independently. Malformed input or overflow yields null for that value only.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, replace, when

from erario.functions.text import SPACE_PATTERN
from erario.schemas import AMOUNT

# Dots are ignored regardless of position.
_DIGITS_PATTERN = r"\.*+[0-9][0-9.]*+"
_INTEGER_PATTERN = rf"\.*+[+-]?{_DIGITS_PATTERN}"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(?:,{_DIGITS_PATTERN})?"


def _clean_numeric_text(text: Column, pattern: str) -> Column:
    """Remove dots and surrounding whitespace if the text matches the pattern; otherwise return an empty string."""
    return replace(
        regexp_extract(text, rf"\A{SPACE_PATTERN}*+({pattern}){SPACE_PATTERN}*+\z", 1),
        lit("."),
    )


def parse_integer(text: Column) -> Column:
    """Parse an integer: ``1.025.360`` -> 1025360."""
    return _clean_numeric_text(text, _INTEGER_PATTERN).try_cast("bigint")


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to cents: ``1.234,565`` -> 1234.57."""
    return replace(
        _clean_numeric_text(text, _DECIMAL_PATTERN), lit(","), lit(".")
    ).try_cast(AMOUNT)


def parse_year(text: Column) -> Column:
    """Parse a year of exactly four digits; null for any other input."""
    return when(text.rlike(r"\A[0-9]{4}\z"), text.try_cast("int"))
