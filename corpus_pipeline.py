"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the columns of ``documents``, and
pass any others through.

The quality filter drops null and empty texts. If passed directly to a later stage, they are not treated as
duplicates, contain no secrets, have size 0 and are packed as a single end token. Long texts are not
truncated. Duplicate rows are removed in the second stage, rows with a null id are never treated as
duplicates, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from erario.llm import jaccard_join, mixing, packing, quality, secret_scan
from erario.llm.queries import SOURCE_WEIGHTS
from erario.llm.tables import read_documents, tokenizer_file
from erario.sources.scratch import RollingCheckpoint


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive, or match none of the corpus languages."""
    return quality.filter_by_quality(docs, quality.fit_references(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.JoinSettings(shingle_words=5, percent=80)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder."""
    return (
        secret_scan.SecretLedger(spark)
        .redact(docs)
        .withColumn("n_chars", length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice yields two rows with the same id."""
    return mixing.SourceMix(docs, SOURCE_WEIGHTS).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning each piece's token ids, sequence and offset in that sequence."""
    return packing.pack_pieces(packing.tokenize_pieces(docs, tokenizer_file()))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on a data folder's documents, checkpointing each result to Parquet for the next stage.

    Once a checkpoint is written, the stage's intermediate tables and the previous checkpoint are deleted,
    so the shared folder never holds more than two versions of the corpus.
    """
    docs = read_documents(spark, sf_dir)
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpoint.build(spark, partial(stage, spark, docs, sf_dir))
    return docs
