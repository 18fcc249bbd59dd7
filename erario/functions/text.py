"""String functions that handle all Unicode whitespace, unlike Spark's ``trim``, which only removes U+0020."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, pandas_udf, regexp_replace, trim
from pyspark.sql.types import StringType

# Characters with the Unicode White_Space property, as a literal string and as a regular expression.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_padded(text: Column) -> Column:
    """Check whether the text has leading or trailing whitespace."""
    return strip(text) != text


def normalize_name(text: Column | str) -> Column:
    """Lowercase a name, strip its accents, and trim and collapse whitespace.

    Spark has no built-in Unicode decomposition, so that step uses a pandas UDF. Apply this to
    distinct names, not to ledger rows.
    """

    @pandas_udf(StringType())
    def to_lowercase_nfd(texts: pd.Series) -> pd.Series:
        return texts.astype("string").str.lower().str.normalize("NFD")

    unaccented = regexp_replace(to_lowercase_nfd(text), r"\p{M}", "")
    return trim(regexp_replace(unaccented, f"{SPACE_PATTERN}+", " "))
