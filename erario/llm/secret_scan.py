"""Incremental secret scanning over a ledger of content-addressed blobs, using only built-in Spark functions.

A blob is a text identified by its SHA-256. The ledger records which rule versions have scanned each
blob and what they found. A text is therefore scanned once regardless of how many paths and revisions
contain it, and adding or changing a rule triggers a scan for that rule only.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    array_size,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    first,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    unhex,
    when,
)

from erario.llm.columns import byte_slices, text_or_empty
from erario.operators.balance import MAX_BROADCAST_KEYS, join_summary
from erario.sources.scratch import materialize, create_scratch_folder, scratch_scope
from erario.sources.storage import Storage


@dataclass(frozen=True)
class Rule:
    """A detection rule defined by a Java regex, matched left to right without overlap.

    The secret is the capture ``group``, which must end where the match ends. A match whose secret is
    shorter than ``min_length`` characters is dropped but still consumes its text. A finding spans the
    secret, or the whole match if ``spans_match`` is set. Either way only the secret is redacted.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    spans_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Credential assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        spans_match=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Credentials identified by their published formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]++-----END \1-----",
    ),
    Rule(
        "service_token",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer\x20+([\w.~+/=-]+)", 1, 20),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES

# One row per finding, plus a marker row with null offsets for each scanned (blob, rule version) pair.
# Code point offsets locate the finding; byte offsets locate its secret.
_LEDGER_SCHEMA = (
    "blob_id binary, rule string, start long, end long, byte_start long, byte_end long"
)


def _blob_id() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("blob_id")


def _distinct_blobs(texts: DataFrame) -> DataFrame:
    return texts.groupBy("blob_id").agg(first("text").alias("text"))


def _split_by_matches(rule: Rule) -> Column:
    """Split the text into ``(gap, match, secret)`` segments, the last with only a gap; null if nothing matches."""
    text, pattern = col("text"), lit(rule.pattern)
    segments = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )
    return when(text.rlike(rule.pattern), segments)


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan ``(blob_id, text, seen)`` with the rules whose version is not in ``seen`` and return ledger rows."""
    scans = [
        when(
            ~array_contains("seen", rule.version).eqNullSafe(True),
            struct(
                lit(rule.version).alias("rule"),
                lit(rule.min_length).alias("min_length"),
                lit(rule.spans_match).alias("spans_match"),
                _split_by_matches(rule).alias("stretches"),
            ),
        )
        for rule in rules
    ]
    segments = (
        blobs.select("blob_id", inline(array(*scans)))
        .filter(isnotnull("rule"))
        .select("*", posexplode_outer("stretches").alias("place", "stretch"))
        .drop("stretches")
    )
    running_window = (
        Window.partitionBy("blob_id", "rule")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segment_text = concat("stretch.gap", "stretch.match")
    secret = col("stretch.secret")
    finding = when(col("spans_match"), col("stretch.match")).otherwise(secret)
    offsets = []
    for prefix, length_fn, span in (
        ("", length, finding),
        ("byte_", octet_length, secret),
    ):
        start = F.sum(length_fn(segment_text)).over(running_window) - length_fn(span)
        offsets += [
            start.alias(f"{prefix}start"),
            (start + length_fn(span)).alias(f"{prefix}end"),
        ]
    return (
        segments.select(
            "blob_id",
            "rule",
            (length(secret) >= col("min_length")).alias("is_long"),
            *offsets,
        )
        .filter(isnull("start") | col("is_long"))
        .drop("is_long")
    )


class SecretLedger:
    """An append-only Parquet table of scan results. Without a path, it uses scratch storage for this run only.

    The methods take a DataFrame with a ``text`` column and any other columns, such as a path and a
    revision. Every input row gets a result, including duplicates. Null text is scanned as an empty
    string, and empty input gives an empty result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        rules: Sequence[Rule] = DEFAULT_RULES,
    ) -> None:
        self._spark = spark
        self._path = path or create_scratch_folder(spark, "secrets")
        self._rules = tuple(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        """Return the ledger rows for the current rule versions."""
        ledger = self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._path)
        return ledger.filter(col("rule").isin([rule.version for rule in self._rules]))

    def _pending(self, texts: DataFrame) -> DataFrame:
        """Return ``(blob_id, text, seen)`` for blobs that at least one rule has not scanned.

        The lookup uses ids only. If few blobs are pending, as in a daily increment, only their text is shuffled.
        """
        seen = self.entries().groupBy("blob_id").agg(collect_set("rule").alias("seen"))
        is_scanned = array_size("seen").eqNullSafe(len(self._rules))
        pending = materialize(
            texts.select("blob_id")
            .distinct()
            .join(seen, "blob_id", "left")
            .filter(~is_scanned)
        )
        if pending.count() <= MAX_BROADCAST_KEYS:
            texts = texts.join(broadcast(pending.select("blob_id")), "blob_id", "semi")
        return _distinct_blobs(texts).join(pending, "blob_id")

    def update(self, docs: DataFrame) -> None:
        """Scan the (blob, rule version) pairs missing from the ledger and append the results.

        All new rows for a blob go to one file, so an interrupted update never leaves a blob partially recorded.
        """
        texts = docs.select(_blob_id(), text_or_empty().alias("text"))
        with scratch_scope():
            if Storage(self._spark).children(self._path):
                blobs = self._pending(texts)
            else:
                blobs = _distinct_blobs(texts).withColumn(
                    "seen", lit(None).cast("array<string>")
                )
            _scan(blobs, self._rules).write.mode("append").option(
                "maxRecordsPerFile", 0
            ).parquet(self._path)

    def _found(self) -> DataFrame:
        return self.entries().filter(isnotnull("start"))

    def scan(self, docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Update the ledger and return each row's ``keys`` and ``findings``.

        The findings are an array of ``(kind, start, end)`` in code points, end exclusive, sorted by
        start and then by rule order.
        """
        self.update(docs)
        rule_position = array_position(
            lit([rule.version for rule in self._rules]), col("rule")
        ).cast("int")
        kind = element_at(lit([rule.kind for rule in self._rules]), rule_position)
        sortable = struct(
            "start",
            rule_position,
            struct(kind.alias("kind"), "start", "end").alias("span"),
        )
        per_blob = (
            self._found()
            .groupBy("blob_id")
            .agg(sort_array(collect_set(sortable)).span.alias("findings"))
        )
        rows = docs.select(struct(*keys).alias("key"), _blob_id())
        joined = join_summary(rows, per_blob, ["blob_id"], "left")
        return joined.select("key.*", coalesce("findings", array()).alias("findings"))

    def redact(self, docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
        """Update the ledger and return the rows with every secret replaced by ``placeholder``.

        Overlapping or adjacent secrets share one placeholder. Null texts and texts without secrets are unchanged.
        """
        self.update(docs)
        preceding_rows = (
            Window.partitionBy("blob_id")
            .orderBy("byte_start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = struct(
            coalesce("covered", lit(0)).alias("start"), col("byte_start").alias("end")
        )
        starts_new_span = isnull("covered") | (col("covered") < col("byte_start"))
        per_blob = (
            self._found()
            .withColumn("covered", F.max("byte_end").over(preceding_rows))
            .groupBy("blob_id")
            .agg(
                sort_array(collect_list(when(starts_new_span, gap))).alias("gaps"),
                F.max("byte_end").alias("start"),
            )
        )
        text = col("version.text")
        clean_spans = array_append(
            "gaps", struct("start", octet_length(text).cast("long").alias("end"))
        )
        redacted = when(isnull("gaps"), text).otherwise(
            array_join(byte_slices(text, clean_spans), placeholder)
        )
        rows = docs.select(struct("*").alias("version"), _blob_id())
        joined = join_summary(rows, per_blob, ["blob_id"], "left")
        return joined.select(
            col("version").withField("text", redacted).alias("version")
        ).select("version.*")
