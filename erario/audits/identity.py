"""Entity resolution audits: name variants, missing or mistyped codes, and municipalities that did not report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    min_by,
    struct,
)

from erario.functions.text import normalize_name
from erario.operators.balance import join_summary
from erario.operators.components import find_component_roots
from erario.operators.edit_distance import find_similar_pairs
from erario.sources.scratch import materialize


def _filter_identified_rows(ledger: DataFrame) -> DataFrame:
    return ledger.filter(col("entity").isNotNull() & col("entity_code").isNotNull())


def entity_name_variants(ledger: DataFrame) -> DataFrame:
    """List the name variants of each code with multiple names, flagging the most frequent as the main name."""
    name_stats = materialize(
        _filter_identified_rows(ledger)
        .groupBy("entity_code", "entity")
        .agg(
            count("*").alias("row_count"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    code_stats = name_stats.groupBy("entity_code").agg(
        count("*").alias("variant_count"),
        min_by("entity", struct(-col("row_count"), "entity")).alias("main_name"),
    )
    variants = join_summary(
        name_stats, code_stats.filter(col("variant_count") > 1), ["entity_code"]
    )
    return variants.withColumn("is_main", col("entity") == col("main_name")).drop(
        "main_name"
    )


def entity_identity_clusters(ledger: DataFrame) -> DataFrame:
    """Cluster (name, code) pairs into connected components linked by shared names or codes.

    Each name links its codes to its smallest code, so the graph has only codes as nodes and one edge
    per mistyped code instead of one per pair of codes.
    """
    pairs = materialize(
        _filter_identified_rows(ledger).select("entity", "entity_code").distinct()
    )
    name_stats = pairs.groupBy("entity").agg(
        F.min("entity_code").alias("first_code"), count("*").alias("codes")
    )
    edges = join_summary(pairs, name_stats.filter(col("codes") > 1), ["entity"])
    roots = find_component_roots(
        edges.select("entity_code", "first_code")
    ).withColumnRenamed("node", "entity_code")
    clustered = pairs.join(roots, "entity_code", "left").select(
        "entity", "entity_code", coalesce("root", "entity_code").alias("cluster_code")
    )
    sizes = clustered.groupBy("cluster_code").agg(
        count_distinct("entity").alias("name_count"),
        count_distinct("entity_code").alias("code_count"),
    )
    return join_summary(clustered, sizes, ["cluster_code"]).select(
        *clustered.columns, "name_count", "code_count"
    )


def match_uncoded_entities(ledger: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Fuzzy-match each name without a code to a municipality in the same state, within edit distance 2.

    Case, accents and spacing are ignored. The closest match is chosen, with ties broken by the smallest
    code. Exact matches skip the fuzzy search.
    """
    match_keys = {"block": lower("state"), "text": normalize_name("entity")}
    uncoded = ledger.filter(
        col("entity_code").isNull() & col("entity").isNotNull()
    ).select("entity", "state")
    names = materialize(
        uncoded.distinct()
        .unionByName(municipalities, allowMissingColumns=True)
        .withColumns(match_keys)
    )
    uncoded_names = names.filter(col("entity_code").isNull())
    lookup = (
        names.filter(col("entity_code").isNotNull())
        .groupBy(*match_keys)
        .agg(
            F.min("entity_code").alias("matched_code"),
            min_by("entity", "entity_code").alias("matched_name"),
        )
    )
    search_names = uncoded_names.select(*match_keys).dropna().distinct()
    exact_candidates = search_names.withColumns(
        {"known_text": col("text"), "distance": lit(0)}
    )
    matches = (
        exact_candidates.unionByName(
            find_similar_pairs(
                search_names.join(lookup, [*match_keys], "left_anti"), lookup
            )
        )
        .join(lookup.withColumnRenamed("text", "known_text"), ["block", "known_text"])
        .groupBy(*match_keys)
        .agg(F.min(struct("distance", "matched_code", "matched_name")).alias("best"))
    )
    return join_summary(uncoded_names, matches, [*match_keys], "left").select(
        "entity", "state", "best.matched_code", "best.matched_name", "best.distance"
    )


def missing_reporters(
    municipalities: DataFrame, ledger: DataFrame, filings: DataFrame
) -> DataFrame:
    """List municipalities missing from a loaded year, with their last reported year and first late-filing arrival."""
    statements = ledger.select("entity_code", "year").distinct()
    loaded_years = statements.agg(collect_set("year")).scalar()
    reported_years = statements.groupBy("entity_code").agg(
        collect_list("year").alias("years")
    )
    first_arrivals = filings.groupBy("entity_code", "year").agg(
        F.min("received_at").alias("first_received_at")
    )
    last_reported_year = array_max(F.filter("years", lambda year: year < col("year")))
    return (
        municipalities.join(reported_years, "entity_code", "left")
        .withColumn(
            "missing_years", array_except(loaded_years, coalesce("years", array()))
        )
        .withColumn("year", explode("missing_years"))
        .join(first_arrivals, ["entity_code", "year"], "left")
        .withColumn("last_reported_year", last_reported_year)
        .select(
            "entity_code",
            "year",
            "entity",
            "state",
            "last_reported_year",
            "first_received_at",
        )
    )
