"""Display names, flags and number formatting for charts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    format_string,
    lit,
    replace,
    rint,
    when,
)

from erario.functions.money import normalize_negative_zero
from erario.vocabulary import NAME_PREFIXES


def short_name(entity: Column) -> Column:
    """``Prefeitura Municipal de Natal - RN`` -> ``Natal - RN``."""
    for prefix in NAME_PREFIXES:
        entity = replace(entity, lit(prefix))
    return entity


def is_focus(entity: Column, focus: str) -> Column:
    """Check whether the name contains the focus text (case- and accent-sensitive); false for a null name."""
    return coalesce(entity.contains(focus), lit(False))


def format_percent(value: Column) -> Column:
    """Format as a percentage, preserving nulls: 94.5 -> ``94.5%``."""
    return when(value.isNotNull(), format_string("%.1f%%", value))


def format_currency(value: Column) -> Column:
    """Format as whole reais, rounding half to even and preserving nulls: 1314.67 -> ``R$ 1,315``."""
    return concat(lit("R$ "), format_number(normalize_negative_zero(rint(value)), 0))
