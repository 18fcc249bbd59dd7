"""Helpers for building small test corpora that cover edge cases. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario.llm.tables import DOCUMENTS_SCHEMA
from erario.sources.tables import table_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size digest serial row key word count score kept rank copies target stratum document version blob_id "
    "rule start end root node wanted length group place shard message step position formatted n_bytes"
).split()


class Doc(NamedTuple):
    """A row of the corpus."""

    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


def generate_text(
    seed: int, word_count: int, syllables: str = "ka lo mi nu pe ra si tu vo ze"
) -> str:
    """Generate sentences and lines of synthetic words, where the shortest words repeat most often."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    separators = [" "] * 24 + [", ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        + rng.choice(separators)
        for _ in range(word_count)
    )
    return "".join(words)


EDGE_CASE_DOCS = [
    Doc(-5, None, None, None),
    Doc(-4, ""),
    Doc(-3, " \t\r\n\x0b\x0c"),
    Doc(-2, "One", source=""),
    Doc(-1, "12 34 !?"),
    Doc(None, "a row without an id, \0 in it"),
    Doc(2**62, "ΣΟΦΟΣ İstanbul é 😀\xa0no\x85break here \x1c 中文没有空格。\r\nLast"),
    Doc(2**62 + 1, generate_text(900, 30_000)),
    Doc(2**62 + 2, "x" * 70_000, source="😀"),
    Doc(2**62 + 3, generate_text(901, 40)),
    Doc(2**62 + 3, generate_text(901, 40)),
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return split_words((text or "").encode().lower().decode())


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, with extra columns to expose name collisions."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(table).coalesce(2).withColumns(extra_columns)


def read_docs(data_dir: str) -> list[Doc]:
    """Read the documents table from a data folder."""
    table = pq.read_table(table_path(data_dir, "documents"), columns=list(Doc._fields))
    return [Doc(**row) for row in table.to_pylist()]
