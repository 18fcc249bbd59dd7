"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from erario.llm import (
    jaccard_join,
    language_id,
    language_model,
    mixing,
    packing,
    quality,
    secret_scan,
    token_counts,
)
from erario.llm.columns import in_fold
from erario.llm.tables import read_documents, tokenizer_file

SOURCE_WEIGHTS = mixing.repeating_weights(1, 2, 3)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum in place of its token ids."""
    pieces = packing.tokenize_pieces(read_documents(spark, sf_dir), tokenizer_file())
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a 90% Jaccard similarity threshold on three-word shingles."""
    settings = jaccard_join.JoinSettings(shingle_words=3, percent=90)
    return jaccard_join.cluster_near_duplicates(read_documents(spark, sf_dir), settings)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a language model trained with one seventh of the corpus held out."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(col("doc_id"), 2, 7)
    scores = language_model.fit_language_model(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the training sequence length."""
    counts = token_counts.count_tokens(read_documents(spark, sf_dir), tokenizer_file())
    return counts.withColumn("over_limit", col("n_tokens") > packing.SEQUENCE_TOKENS)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    scanned = secret_scan.SecretLedger(spark).scan(read_documents(spark, sf_dir))
    return scanned.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using references fitted on the same corpus."""
    docs = read_documents(spark, sf_dir)
    return quality.assess_quality(docs, quality.fit_references(docs))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted with one quarter of the corpus held out."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(col("doc_id"), 2, 4)
    predictions = language_id.identify_languages(
        docs, language_id.fit_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return mixing.SourceMix(read_documents(spark, sf_dir), SOURCE_WEIGHTS).allocation()
