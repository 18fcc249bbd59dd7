"""Readers for the corpus tables in a data directory, and tokenizer file lookup."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from erario.sources.tables import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONVERSATIONS_SCHEMA = "conv_id long, turn long, role string, text string"

WORD_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table, which has one row per turn."""
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        table_path(data_dir, "conversations")
    )


def tokenizer_file(
    name: str = WORD_TOKENIZER, tokenizer_dir: str | None = None
) -> Path:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
