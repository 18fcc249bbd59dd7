"""Similarity join for texts within edit distance two, without a cross join.

Take equal-width windows from two texts at the same offset from the end. If the texts are within
two edits, the windows match after deleting two characters from each. The windows' two-deletion
variants (signatures) are therefore join keys that have no false negatives and that only similar
windows share. Candidate pairs are then verified by computing the distance on the full texts.

This holds for any window, so each known text is indexed by a low-frequency one. Substrings common
to all names therefore never become hot keys, regardless of their position in the name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    reverse,
    rpad,
    sequence,
    struct,
    xxhash64,
)

from erario.operators.balance import join_summary, repartition_full
from erario.sources.scratch import materialize

MAX_EDITS = 2

_WINDOW_WIDTH = 24
_WINDOW_STRIDE = _WINDOW_WIDTH // 2
_RARE_WINDOW_THRESHOLD = 8

# A window has 276 signatures of 16 bytes, so this many windows make a broadcast of 18 MB.
_BROADCAST_WINDOWS = 4000


def _text_id() -> Column:
    """Hash the text into a compact key for the large join. A collision only adds a candidate pair to verify."""
    return xxhash64("block", "text")


def _windows(texts: DataFrame) -> DataFrame:
    """Split each text into overlapping windows, with ``offset`` measured from the end of the text."""
    offsets = sequence(lit(0), length("text") + MAX_EDITS, lit(_WINDOW_STRIDE))
    reversed_texts = texts.select(
        _text_id().alias("id"), "block", reverse("text").alias("text")
    )
    window = rpad(
        col("text").substr(col("offset") + 1, lit(_WINDOW_WIDTH)), _WINDOW_WIDTH, " "
    )
    return reversed_texts.withColumn("offset", explode(offsets)).select(
        "id",
        "block",
        "offset",
        window.alias("window"),
        (col("offset") <= length("text")).alias("is_inside"),
    )


def _rarest_windows(texts: DataFrame) -> DataFrame:
    """Select each text's first rare window, falling back to its least frequent one."""
    keys = ["block", "offset", "window"]
    windows = _windows(texts).filter("is_inside")
    hot_keys = (
        windows.groupBy(*keys)
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > _RARE_WINDOW_THRESHOLD)
    )
    rarest = F.min(struct(coalesce("crowd", lit(0)), "offset", "window"))
    selected = (
        join_summary(windows, hot_keys, keys, "left")
        .groupBy("id", "block")
        .agg(rarest.alias("choice"))
    )
    return selected.select("id", "block", "choice.offset", "choice.window")


def _signatures(windows: DataFrame, id_col: str) -> DataFrame:
    def explode_deletions(start: Column, df: DataFrame) -> DataFrame:
        exploded = df.withColumn("at", explode(sequence(start, length("window"))))
        return exploded.withColumn("window", overlay("window", lit(""), "at", 1))

    one_deletion = explode_deletions(lit(1), repartition_full(windows, "id")).filter(
        col("at") < _WINDOW_WIDTH
    )
    two_deletions = explode_deletions(col("at"), one_deletion)
    return two_deletions.select(
        col("id").alias(id_col),
        xxhash64("block", "offset", "window").alias("signature"),
    )


def find_similar_pairs(queries: DataFrame, known: DataFrame) -> DataFrame:
    """Return ``(block, text, known_text, distance)`` for pairs in the same block that are within two edits.

    Both inputs must have non-null ``block`` and ``text`` columns. They are scanned several times.
    """
    queries, known = (
        texts.select("block", "text").distinct() for texts in (queries, known)
    )
    indexed = materialize(_rarest_windows(known))
    offsets = indexed.select("block", "offset").distinct()
    probes = materialize(
        join_summary(_windows(queries), offsets, ["block", "offset"], "left_semi")
    )
    # Spark's size estimate ignores the fan-out from explode, so choose the join strategy by row count.
    strategy = "broadcast" if probes.count() <= _BROADCAST_WINDOWS else "merge"
    candidates = (
        _signatures(probes, "sought_id")
        .hint(strategy)
        .join(_signatures(indexed, "known_id"), "signature")
    )
    return (
        candidates.select("sought_id", "known_id")
        .distinct()
        .join(queries.withColumn("sought_id", _text_id()), "sought_id")
        .join(
            known.withColumn("known_id", _text_id()).withColumnRenamed(
                "text", "known_text"
            ),
            ["block", "known_id"],
        )
        .select(
            "block",
            "text",
            "known_text",
            levenshtein("text", "known_text", MAX_EDITS).alias("distance"),
        )
        .filter(col("distance") >= 0)
    )
