"""Parse the hierarchy level and codes from an account label.

A statement lists totals, functions (``10 - Saúde``), subfunctions (``10.301 - Atenção Básica``)
and remainders (``FU10 - Demais Subfunções``) in one column, so summing across levels
double-counts amounts. The four patterns are mutually exclusive and ignore surrounding whitespace.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, regexp_extract, when

from erario import vocabulary
from erario.functions.text import SPACE_PATTERN

# Values returned by ``part`` for function-level and remainder lines.
WHOLE_FUNCTION_PART = "all"
REMAINDER_PART = "rest"

# Label prefix for each level, matched after any leading whitespace.
_FUNCTION_PATTERN = rf"[0-9]{{2}}{SPACE_PATTERN}*+-"
_SUBFUNCTION_PATTERN = rf"[0-9]{{2}}\.([0-9]{{3}}){SPACE_PATTERN}*+-"
_REMAINDER_PATTERN = (
    rf"{vocabulary.REMAINDER_PREFIX}(?=(?s:.*?){vocabulary.REMAINDER_LABEL})"
)
_CODED_REMAINDER_PATTERN = rf"{_REMAINDER_PATTERN}[0-9]{{2}}"
_TOTAL_PATTERN = rf"(?:{'|'.join(vocabulary.TOTAL_LABELS)}){SPACE_PATTERN}*+\z"


def _build_prefix_regex(*patterns: str) -> str:
    return rf"\A{SPACE_PATTERN}*+(?:{'|'.join(patterns)})"


def is_total(account: Column) -> Column:
    """Check whether the label is one of a statement's two grand totals."""
    return account.rlike(_build_prefix_regex(_TOTAL_PATTERN))


def is_function(account: Column) -> Column:
    """Check whether the label is a function-level line."""
    return account.rlike(_build_prefix_regex(_FUNCTION_PATTERN))


def is_subfunction(account: Column) -> Column:
    """Check whether the label is a subfunction-level line."""
    return account.rlike(_build_prefix_regex(_SUBFUNCTION_PATTERN))


def is_remainder(account: Column) -> Column:
    """Check whether the label is a remainder, which aggregates the subfunctions not listed separately."""
    return account.rlike(_build_prefix_regex(_REMAINDER_PATTERN))


def account_kind(account: Column) -> Column:
    """Classify the label by level; never null. The most frequent levels are tested first."""
    return (
        when(is_subfunction(account), vocabulary.SUBFUNCTION)
        .when(is_function(account), vocabulary.FUNCTION)
        .when(is_remainder(account), vocabulary.REMAINDER)
        .when(is_total(account), vocabulary.TOTAL)
        .otherwise(vocabulary.OTHER)
    )


def leading_code(account: Column) -> Column:
    """Extract the function code from a label that is already known to have one."""
    return regexp_extract(account, "[0-9]{2}", 0)


def is_part(account: Column) -> Column:
    """Check whether the label is a subfunction or a remainder with a function code."""
    return account.rlike(
        _build_prefix_regex(_SUBFUNCTION_PATTERN, _CODED_REMAINDER_PATTERN)
    )


def has_function_code(account: Column) -> Column:
    """Check whether the label is a function, a subfunction or a remainder with a function code."""
    return account.rlike(
        _build_prefix_regex(
            _SUBFUNCTION_PATTERN, _FUNCTION_PATTERN, _CODED_REMAINDER_PATTERN
        )
    )


def function_code(account: Column) -> Column:
    """Extract the two-digit function code, or null if the label has none."""
    return when(has_function_code(account), leading_code(account))


def subfunction_code(account: Column) -> Column:
    """Extract the three-digit subfunction code, or null if the label has none."""
    return when(
        is_subfunction(account),
        regexp_extract(account, _build_prefix_regex(_SUBFUNCTION_PATTERN), 1),
    )


def part(account: Column) -> Column:
    """Return the label's subfunction code, ``WHOLE_FUNCTION_PART`` or ``REMAINDER_PART``; null for other levels."""
    return coalesce(
        subfunction_code(account),
        when(is_function(account), WHOLE_FUNCTION_PART).when(
            is_remainder(account), REMAINDER_PART
        ),
    )
