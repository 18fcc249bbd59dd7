"""Split one line of semicolon-separated text into fields, with strict quoting.

Spark's CSV reader repairs malformed quotes, lets them consume subsequent lines and cannot report which
line was invalid. These expressions validate each line independently and support whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# A field is quoted (inner quotes doubled), unquoted or empty. Possessive quantifiers keep matching linear.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^";][^;]*+|'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:;(?:{_FIELD_PATTERN}))*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(";")), lit(f"({_FIELD_PATTERN});"), 1
    )
    return when(~line.contains('"'), split(line, ";")).when(
        line.rlike(_VALID_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_fields`` field and unescape its inner quotes."""
    content = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )
