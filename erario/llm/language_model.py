"""A hierarchical Pitman-Yor bigram model, trained by Gibbs sampling and used to score texts.

In Chinese restaurant process terms, each token is a customer in the restaurant of the preceding word (its
context). Each table there is a customer in a parent restaurant shared by all contexts, whose base distribution
is uniform over the vocabulary plus one unknown word. A text's score uses predictive probabilities averaged
over several sampled seating arrangements.

The model is stored as two DataFrames that grow with the corpus. Shards are keyed by word and hold the
(context, word) pair counts. Context partitions (``districts`` in the stored model) are keyed by context and
hold each restaurant's totals. Shards are resampled in parallel against the previous sweep's totals: each
sends its table counts to the context partitions, which aggregate them and send the totals back. Shards
pre-aggregate by context, so a very frequent context does not skew its partition. Words and contexts are
identified by 64-bit hashes and shuffled as packed arrays.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    posexplode,
    sequence,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from erario.errors import MissingInputError
from erario.llm.batches import (
    Batches,
    map_batches,
    map_rows,
    lengths_to_offsets,
    run_starts,
    split_words,
    iter_text_slices,
)
from erario.llm.columns import select_id_and_text
from erario.llm.packed_columns import dictionary_encode, pack, unpack
from erario.llm.seating import sample_strength, sample_tables
from erario.operators.balance import filter_by_ids, repartition_full
from erario.sources.scratch import RollingCheckpoint, materialize
from erario.sources.storage import Storage, join_path
from erario.sources.task_io import iter_rows

# Whitespace is never a word, so its hash can serve as the end-of-text token. It is also the first word's context.
_END_TOKEN_HASH = xxhash.xxh3_64_intdigest(b" ")
_NULL_ID = np.iinfo(np.int64).min
_PARENT_STRENGTH = _FIRST_STRENGTH = 1.0
_MIN_SHARDS = 8
_SHARDS_PER_CONTEXT_PARTITION = 4
# Number of entries a task buffers before aggregating them.
_MAX_BUFFERED_ENTRIES = 500_000
_LOAD_SAMPLING = 16
# A large odd multiplier, so that evenly spaced ids still spread across all salts.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
# Target number of documents per group when aggregating partial sums.
_GROUP_DOCUMENTS = 5000

_Reducer = Callable[[list[np.ndarray]], np.ndarray]

_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int32(), "salt": pa.int32(), "entries": pa.binary()}
)
# ``tokens`` counts the tokens a block forwards to a context partition; if 0, the block holds a document group's sums.
_SCORING_OUTPUT_SCHEMA = pa.schema(
    {"shard": pa.int32(), "tokens": pa.int64(), "entries": pa.binary()}
)
_DOCUMENT_SUMS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "base_score": pa.float64(),
        "score": pa.float64(),
    }
)
_INT64_LIST_TYPE = pa.list_(pa.int64())
_SHARD_FIELDS = {
    "shard": pa.int32(),
    "pairs": pa.binary(),
    "seatings": pa.list_(pa.binary()),
    "tokens": pa.int64(),
}
_SWEPT_SHARD_SCHEMA = pa.schema(
    {
        **_SHARD_FIELDS,
        "words": pa.int64(),
        "parent_tables": pa.int64(),
        "reports": pa.list_(pa.binary()),
    }
)
_TRAINED_SHARD_SCHEMA = pa.schema({**_SHARD_FIELDS, "restaurants": pa.binary()})
_CONTEXT_PARTITION_SCHEMA = pa.schema(
    {
        "district": pa.int32(),
        "restaurants": pa.binary(),
        "shard": pa.list_(pa.int32()),
        "reply": pa.list_(pa.binary()),
        "tables": _INT64_LIST_TYPE,
        "repeats": _INT64_LIST_TYPE,
    }
)
_SUMMARY_SCHEMA = """
    settings struct<discount: double, burn_in: int, samples: int, shard_bytes: long, seed: long>,
    shards long,
    districts long,
    tokens long,
    vocabulary long,
    samples array<struct<strength: double, parent_customers: long, parent_pull: double>>
"""


@dataclass(frozen=True)
class SamplerSettings:
    """Gibbs sampler settings. The first ``burn_in`` sweeps are discarded and the next ``samples`` are kept.

    The model gets a shard for every ``shard_bytes`` of text, which bounds per-task memory.
    """

    discount: float = 0.8
    burn_in: int = 3
    samples: int = 3
    shard_bytes: int = 8 * 1024 * 1024
    seed: int = 0


class _Totals(NamedTuple):
    """Global statistics of one seating. ``parent_pull`` is the weight of a new parent table for any given word."""

    strength: float
    parent_customers: int
    parent_pull: float


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).withColumn(
        "doc_id", coalesce("doc_id", lit(_NULL_ID))
    )


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    distinct, codes = dictionary_encode(values)
    distinct, ranks = np.unique(distinct, return_inverse=True)
    return distinct, ranks[codes]


def _tokens_by_shard(
    batches: Batches, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the (word, context, ``doc_id``) entries for each text slice and shard, sorted by context and word."""
    for batch in iter_text_slices(batches):
        words = split_words(pc.ascii_lower(batch["text"]))
        hashes, ranks = np.unique(
            np.append(words.hashes(), np.uint64(_END_TOKEN_HASH)).view(np.int64),
            return_inverse=True,
        )
        codes = ranks[np.insert(words.codes, words.offsets[1:], len(ranks) - 1)]
        contexts = np.roll(codes, 1)
        shard_ids = (hashes % num_shards).astype(np.min_scalar_type(num_shards))[codes]
        order = np.argsort(contexts * len(hashes) + codes)
        order = order[np.argsort(shard_ids[order], kind="stable")]
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(words.offsets) + 1)
        for indices in np.split(order, run_starts(shard_ids[order])[1:]):
            yield int(shard_ids[indices[0]]), np.stack(
                [hashes[codes[indices]], hashes[contexts[indices]], doc_ids[indices]]
            )


def _merge_pair_counts(parts: list[np.ndarray]) -> np.ndarray:
    """Sum (word, context, count) entries by pair and return them sorted by context and word."""
    words, contexts, counts = np.concatenate(parts, axis=1)
    keys = (
        _unique_with_inverse(contexts)[1] * len(words) + _unique_with_inverse(words)[1]
    )
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return np.stack(
        [
            words[order[starts]],
            contexts[order[starts]],
            np.add.reduceat(counts[order], starts),
        ]
    )


def _merge_document_sums(parts: list[np.ndarray]) -> np.ndarray:
    """Aggregate partial sums by ``doc_id``. The sums are doubles bit-cast to int64."""
    doc_ids, *sums = np.concatenate(parts, axis=1)
    distinct, inverse = np.unique(doc_ids, return_inverse=True)
    return np.stack(
        [
            distinct,
            *(
                np.bincount(inverse, values.view(float)).view(np.int64)
                for values in sums
            ),
        ]
    )


def _batch_by_entry_count[T](
    parts: Iterable[T], count_fn: Callable[[T], int]
) -> Iterator[list[T]]:
    """Batch consecutive parts, flushing whenever the buffer exceeds ``_MAX_BUFFERED_ENTRIES`` entries."""
    buffer, num_entries = [], 0
    for part in parts:
        buffer.append(part)
        if (num_entries := num_entries + count_fn(part)) > _MAX_BUFFERED_ENTRIES:
            yield buffer
            buffer, num_entries = [], 0
    if buffer:
        yield buffer


def _count_entries(*parts: np.ndarray) -> int:
    return sum(part.shape[1] for part in parts)


def _shuffle_to_shards(blocks: DataFrame, *sort_cols: Column) -> DataFrame:
    return repartition_full(blocks, "shard", "salt").sortWithinPartitions(
        "shard", "salt", *sort_cols
    )


def _partition_by_receiver(
    df: DataFrame, receiver_col: str, num_receivers: int, sender_col: str
) -> DataFrame:
    """Repartition by receiver into at most ``num_receivers`` partitions, each sorted by receiver and sender."""
    return (
        repartition_full(df, receiver_col)
        .coalesce(num_receivers)
        .sortWithinPartitions(receiver_col, sender_col)
    )


def _merged(batches: Batches, reducer: _Reducer) -> Iterator[tuple[int, np.ndarray]]:
    """Reduce the shuffled blocks to one array per shard and salt."""
    for (shard, _), rows in groupby(iter_rows(batches), key=lambda row: row[:2]):
        partials = map(
            reducer,
            _batch_by_entry_count(
                (unpack(entries) for _, _, entries in rows), _count_entries
            ),
        )
        yield shard, reduce(lambda acc, part: reducer([acc, part]), partials)


def _merge_salted_blocks(blocks: DataFrame) -> DataFrame:
    """Aggregate pair counts by shard and salt, then reset the salt to 0."""

    def merge(batches: Batches) -> Iterator[tuple]:
        return (
            (shard, 0, pack(*pairs))
            for shard, pairs in _merged(batches, _merge_pair_counts)
        )

    return map_rows(_shuffle_to_shards(blocks), merge, _SHUFFLE_BLOCK_SCHEMA)


def _partition_entries(
    entries: np.ndarray, keys: np.ndarray, num_buckets: int
) -> Iterator[tuple[int, bytes]]:
    """Hash-partition and pack entries. Buckets depend only on the keys, so task retries are deterministic."""
    if num_buckets == 1:
        yield 0, pack(*entries)
        return
    bucket_ids = (keys * _HASH_MULTIPLIER >> 32) % num_buckets
    order = np.argsort(bucket_ids, kind="stable")
    for indices in np.split(order, run_starts(bucket_ids[order])[1:]):
        yield int(bucket_ids[indices[0]]), pack(*entries[:, indices])


def _load_factor(total_tokens: Column | int, num_shards: int) -> Column:
    """Return the ratio of a row's ``tokens`` to the mean tokens per shard, rounded down."""
    return try_divide(col("tokens") * num_shards, lit(total_tokens)).cast("int")


def _explode_salts(load_factor: Column) -> Column:
    """Replicate each row once per salt, with ``load_factor`` salts and a minimum of one."""
    return explode(sequence(lit(0), greatest(load_factor - 1, lit(0)))).alias("salt")


def _find_skewed_shards(texts: DataFrame, num_shards: int) -> dict[int, int]:
    """Estimate the load factors of shards skewed by frequent words. They only affect salting, so a sample is enough."""

    def count_tokens(batches: Batches) -> Iterator[tuple]:
        return (
            (shard, tokens.shape[1])
            for shard, tokens in _tokens_by_shard(batches, num_shards)
        )

    sample = texts.where(xxhash64("doc_id", "text") % _LOAD_SAMPLING == 0)
    token_counts = map_rows(
        sample, count_tokens, pa.schema({"shard": pa.int32(), "tokens": pa.int64()})
    )
    sizes = materialize(
        token_counts.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    )
    load_factors = sizes.select(
        "shard",
        _load_factor(sizes.agg(F.sum("tokens")).scalar(), num_shards).alias("load"),
    )
    return dict(load_factors.where(col("load") > 1).collect())


def _count_pairs(texts: DataFrame, num_shards: int) -> DataFrame:
    """Count bigrams into one row of packed ``pairs`` per shard. Skewed shards are salted and pre-aggregated."""
    load_factors = _find_skewed_shards(texts, num_shards)

    def emit_partial_counts(batches: Batches) -> Iterator[tuple]:
        for shard, (words, contexts, _) in _tokens_by_shard(batches, num_shards):
            starts = run_starts(words, contexts)
            pairs = np.stack(
                [words[starts], contexts[starts], np.diff(starts, append=len(words))]
            )
            for salt, entries in _partition_entries(
                pairs, contexts[starts], load_factors.get(shard, 1)
            ):
                yield shard, salt, entries

    merged = _merge_salted_blocks(
        map_rows(texts, emit_partial_counts, _SHUFFLE_BLOCK_SCHEMA)
    )
    if load_factors:
        merged = _merge_salted_blocks(merged)
    return merged.select(
        "shard",
        col("entries").alias("pairs"),
        array().cast("array<binary>").alias("seatings"),
    )


def _lookup_indices(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    indices = np.searchsorted(sorted_keys, queries)
    return (
        np.where(
            sorted_keys.take(indices, mode="clip") == queries, indices, len(sorted_keys)
        )
        if len(sorted_keys)
        else indices
    )


def _split_by_context_partition(
    entries: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    """Range-partition entries by context hash. The first row must hold the sorted context hashes."""
    partition_ids = ((entries[0] >> 32) + (1 << 31)) * num_partitions >> 32
    return np.split(
        entries, np.searchsorted(partition_ids, np.arange(1, num_partitions)), axis=1
    )


def _new_table_weights(
    table_counts: np.ndarray, totals: _Totals, discount: float
) -> np.ndarray:
    """Return each restaurant's weight for opening a new table, that is, for backing off to the parent."""
    return totals.strength + discount * table_counts


class _Shard:
    """One shard's vocabulary and observed (context, word) pairs."""

    def __init__(self, pairs: bytes, settings: SamplerSettings) -> None:
        self._discount = settings.discount
        words, contexts, self.customers = unpack(pairs)
        self.words, self.word_of_pair = _unique_with_inverse(words)
        self._starts = run_starts(contexts)
        self.contexts = contexts[self._starts]
        self.context_of_pair = np.repeat(
            np.arange(len(self.contexts)), np.diff(self._starts, append=len(contexts))
        )

    def per_word(self, pair_counts: np.ndarray) -> np.ndarray:
        """Sum per-pair counts by word."""
        return np.bincount(self.word_of_pair, pair_counts).astype(np.int64)

    def reports(self, counts: list[np.ndarray], num_partitions: int) -> list[bytes]:
        """Sum per-pair counts by context and pack one block per context partition."""
        entries = np.stack(
            [
                self.contexts,
                *(np.add.reduceat(pair_counts, self._starts) for pair_counts in counts),
            ]
        )
        return [
            pack(*part) for part in _split_by_context_partition(entries, num_partitions)
        ]

    def split(self, seating: bytes) -> list[np.ndarray]:
        """Unpack a seating into table counts per pair and parent table counts per word."""
        return np.split(unpack(seating)[0], [len(self.customers)])

    def parent_predictions(self, seating: bytes, totals: _Totals) -> np.ndarray:
        """Return the parent's predictive probability of each word, followed by that of the unknown word."""
        tables, parent_tables = self.split(seating)
        discounted_counts = np.append(
            self.per_word(tables) - self._discount * parent_tables, 0
        )
        return (discounted_counts + totals.parent_pull) / (
            _PARENT_STRENGTH + totals.parent_customers
        )

    def reseat(
        self,
        seating: bytes,
        context_tables: np.ndarray,
        totals: _Totals,
        rng: np.random.Generator,
    ) -> list[np.ndarray]:
        """Run one Gibbs sweep: resample the table counts of the context restaurants, then of the parent."""
        parent_probs = self.parent_predictions(seating, totals)
        weights = _new_table_weights(context_tables, totals, self._discount)
        pair_weights = weights[self.context_of_pair] * parent_probs[self.word_of_pair]
        tables = sample_tables(self.customers, pair_weights, self._discount, rng)
        parent_weights = np.full(len(self.words), totals.parent_pull)
        return [
            tables,
            sample_tables(self.per_word(tables), parent_weights, self._discount, rng),
        ]


def _with_context_totals(
    shards: DataFrame, context_partitions: DataFrame, num_shards: int
) -> DataFrame:
    """Co-locate each shard's row with its totals from the context partitions, with the shard row sorted first."""
    context_totals = context_partitions.select(
        "district", inline(arrays_zip("shard", "reply"))
    )
    combined = shards.select(*_SHARD_FIELDS).unionByName(
        context_totals, allowMissingColumns=True
    )
    return _partition_by_receiver(combined, "shard", num_shards, "district")


def _iter_shards_with_totals(
    batches: Batches,
) -> Iterator[tuple[tuple, np.ndarray | None]]:
    """Yield each shard's row with its contexts' restaurant totals, or with None if no totals follow it."""
    for _, (row, *totals_rows) in groupby(iter_rows(batches), key=lambda row: row[0]):
        yield row, (
            np.concatenate([unpack(packed) for *_, packed in totals_rows], axis=1)
            if totals_rows
            else None
        )


def _sweep(
    shard_rows: DataFrame,
    iteration: int,
    prev_totals: _Totals | None,
    num_partitions: int,
    settings: SamplerSettings,
) -> DataFrame:
    """Append a seating to every shard and emit its table counts for the context partitions.

    The initial seating gives each customer its own table. The final sweep emits everything scoring needs:
    the customer counts, then the table counts of each retained seating. The RNG is seeded by shard and
    sweep, so a retried task produces the same rows.
    """

    def sweep(batches: Batches) -> Iterator[tuple]:
        for (shard_id, pairs, seatings, *_), restaurants in _iter_shards_with_totals(
            batches
        ):
            shard = _Shard(pairs, settings)
            if prev_totals:
                rng = np.random.default_rng([settings.seed, iteration, shard_id])
                tables, parent_tables = shard.reseat(
                    seatings[-1], restaurants[-1], prev_totals, rng
                )
            else:
                tables = shard.customers
                parent_tables = np.ones_like(shard.words)
            samples, counts = [*seatings, pack(np.append(tables, parent_tables))][
                -settings.samples :
            ], [tables]
            if iteration == settings.burn_in + settings.samples:
                counts = [
                    shard.customers,
                    *(shard.split(seating)[0] for seating in samples),
                ]
            sizes = shard.customers.sum(), len(shard.words), parent_tables.sum()
            yield shard_id, pairs, samples, *sizes, shard.reports(
                counts, num_partitions
            )

    return map_rows(shard_rows, sweep, _SWEPT_SHARD_SCHEMA)


def _aggregate_context_totals(shards: DataFrame, num_partitions: int) -> DataFrame:
    """Compute each context partition's totals, the subset each shard needs, and a histogram of table counts."""

    def aggregate(batches: Batches) -> Iterator[tuple]:
        for partition_id, rows in groupby(iter_rows(batches), key=lambda row: row[0]):
            shard_ids, parts = zip(
                *((shard, unpack(packed)) for _, packed, shard in rows)
            )
            all_contexts, *counts = np.concatenate(parts, axis=1)
            contexts, inverse = _unique_with_inverse(all_contexts)
            totals = np.stack(
                [np.bincount(inverse, values) for values in counts]
            ).astype(np.int64)
            shard_totals = [
                pack(*totals[:, indices])
                for indices in np.split(
                    inverse, lengths_to_offsets([*map(_count_entries, parts)])[1:-1]
                )
            ]
            yield partition_id, pack(
                contexts, *totals
            ), shard_ids, shard_totals, *np.unique(totals[-1], return_counts=True)

    partial_counts = shards.select(
        posexplode("reports").alias("district", "report"), "shard"
    )
    return map_rows(
        _partition_by_receiver(partial_counts, "district", num_partitions, "shard"),
        aggregate,
        _CONTEXT_PARTITION_SCHEMA,
    )


def _table_count_histogram(context_partitions: DataFrame) -> dict[int, int]:
    """Collect the number of restaurants per table count. ``n`` tokens give fewer than ``sqrt(2 * n)`` entries."""
    histograms = context_partitions.select(inline(arrays_zip("tables", "repeats")))
    return dict(histograms.groupBy("tables").sum("repeats").collect())


def _trained_shards(batches: Batches) -> Iterator[tuple]:
    return (
        (*row[: len(_SHARD_FIELDS)], pack(*restaurants))
        for row, restaurants in _iter_shards_with_totals(batches)
    )


@dataclass(frozen=True)
class _Summary:
    """A trained model's settings and global statistics, stored apart from its shards and context partitions."""

    settings: SamplerSettings
    shards: int
    districts: int
    tokens: int
    vocabulary: int
    samples: list[_Totals]

    def scores(
        self,
        discounted_counts: np.ndarray,
        parent_probs: np.ndarray,
        restaurants: np.ndarray,
    ) -> np.ndarray:
        """Return the log10 probability of each token.

        ``discounted_counts`` (of the tokens' pairs) and ``parent_probs`` (of their words) have one row per
        sample. ``restaurants`` holds their contexts' customer counts, then each sample's table counts.
        """
        customers, *tables = restaurants
        predictions = [
            (
                counts
                + _new_table_weights(table_counts, totals, self.settings.discount)
                * probs
            )
            / (totals.strength + customers)
            for counts, probs, table_counts, totals in zip(
                discounted_counts, parent_probs, tables, self.samples, strict=True
            )
        ]
        return np.log10(np.mean(predictions, axis=0))


def _pack_empty(num_columns: int) -> bytes:
    return pack(*np.empty((num_columns, 0), np.int64))


def _append_zero_sentinel(rows: np.ndarray) -> np.ndarray:
    """Append a zero to each row, at the index that ``_lookup_indices`` returns for missing keys."""
    return np.pad(rows, [(0, 0), (0, 1)])


class _Predictor:
    """Scores the tokens that belong to one shard."""

    def __init__(
        self, pairs: bytes, seatings: list[bytes], restaurants: bytes, summary: _Summary
    ) -> None:
        self._summary = summary
        self._shard = shard = _Shard(pairs, summary.settings)
        self._keys = self._key(shard.context_of_pair, shard.word_of_pair)
        self._counts = np.append(shard.per_word(shard.customers), 0)
        self._restaurants = _append_zero_sentinel(unpack(restaurants))
        tables = np.stack([shard.split(seating)[0] for seating in seatings])
        self._seen = _append_zero_sentinel(
            shard.customers - summary.settings.discount * tables
        )
        self._parent = np.stack(
            [*map(shard.parent_predictions, seatings, summary.samples)]
        )

    def _key(self, context_idx: np.ndarray, word_idx: np.ndarray) -> np.ndarray:
        return context_idx * (len(self._shard.words) + 1) + word_idx

    def score(self, entries: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Score a block of tokens. Return per-document partial sums and the tokens not yet included in ``score``.

        If a context never preceded any of this shard's words in training, only its context partition can have
        its totals. Such tokens are forwarded there as context, ``doc_id`` and each sample's parent probability
        bit-cast to int64.
        """
        summary = self._summary
        words, contexts, doc_ids = unpack(entries)
        word_idx = _lookup_indices(self._shard.words, words)
        context_idx = _lookup_indices(self._shard.contexts, contexts)
        pair_idx = _lookup_indices(self._keys, self._key(context_idx, word_idx))
        counts = self._counts[word_idx]
        parent_probs = self._parent.take(word_idx, axis=1)
        scores = summary.scores(
            self._seen.take(pair_idx, axis=1),
            parent_probs,
            self._restaurants.take(context_idx, axis=1),
        )
        forwarded = np.flatnonzero(context_idx == len(self._shard.contexts))
        scores[forwarded] = 0
        unigram_probs = (counts + 1) / (summary.tokens + summary.vocabulary + 1)
        values = [np.ones(len(counts)), counts > 0, np.log10(unigram_probs), scores]
        sums = _merge_document_sums(
            [np.vstack([doc_ids, np.stack(values).view(np.int64)])]
        )
        return sums, np.vstack(
            [
                contexts[forwarded],
                doc_ids[forwarded],
                parent_probs[:, forwarded].view(np.int64),
            ]
        )


def _score_blocks(
    batches: Batches, summary: _Summary
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Score token blocks by shard. Each shard's model row precedes its tokens, unless it has no training words."""
    num_samples = len(summary.samples)
    for _, rows in groupby(iter_rows(batches), key=lambda row: row[:2]):
        predictor = _Predictor(
            _pack_empty(3),
            [_pack_empty(1)] * num_samples,
            _pack_empty(1 + num_samples),
            summary,
        )
        for _, _, entries, pairs, seatings, restaurants in rows:
            if pairs:
                predictor = _Predictor(pairs, seatings, restaurants, summary)
            else:
                yield predictor.score(entries)


def _score_forwarded_tokens(
    batches: Batches, summary: _Summary
) -> Iterator[np.ndarray]:
    """Yield partial sums for forwarded tokens. Their context totals precede them, unless the model is empty."""
    for _, rows in groupby(iter_rows(batches), key=lambda row: row[:2]):
        context_totals = _append_zero_sentinel(
            unpack(_pack_empty(2 + len(summary.samples)))
        )
        for _, _, entries, restaurants in rows:
            if restaurants:
                context_totals = _append_zero_sentinel(unpack(restaurants))
                continue
            contexts, doc_ids, *parent_probs = unpack(entries)
            parent_probs = np.stack(parent_probs).view(float)
            totals = context_totals[
                1:, _lookup_indices(context_totals[0, :-1], contexts)
            ]
            sums = np.zeros((len(_DOCUMENT_SUMS_SCHEMA), len(doc_ids)), np.int64)
            sums[0], sums[-1] = doc_ids, summary.scores(
                np.zeros_like(parent_probs), parent_probs, totals
            ).view(np.int64)
            yield _merge_document_sums([sums])


def _document_sums(batches: Batches) -> Batches:
    for _, (doc_ids, *sums) in _merged(batches, _merge_document_sums):
        yield pa.record_batch(
            [doc_ids, *(values.view(float) for values in sums)],
            names=_DOCUMENT_SUMS_SCHEMA.names,
        ).cast(_DOCUMENT_SUMS_SCHEMA)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Unless saved, it only exists in the shared scratch directory until the application ends."""

    _shards: DataFrame
    _districts: DataFrame
    _summary: _Summary

    def save(self, path: str) -> None:
        """Write the model to a path with no existing model. The summary goes last, so a partial write never loads."""
        summary = self._summary
        self._shards.write.parquet(join_path(path, "shards"))
        self._districts.write.parquet(join_path(path, "districts"))
        sizes = summary.shards, summary.districts, summary.tokens, summary.vocabulary
        row = astuple(summary.settings), *sizes, summary.samples
        summary_df = self._shards.sparkSession.createDataFrame([row], _SUMMARY_SCHEMA)
        summary_df.coalesce(1).write.parquet(join_path(path, "summary"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model. Its shards and context partitions are read lazily from ``path``."""
        summary_path = join_path(path, "summary")
        hint = "Fit and save a language model first."
        Storage(spark).require(summary_path, hint)
        row = spark.read.schema(_SUMMARY_SCHEMA).parquet(summary_path).first()
        if row is None:
            raise MissingInputError(f"{path} was not saved to the end. {hint}")
        if row.districts is None:
            raise MissingInputError(
                f"{path} has no restaurant totals for each context. {hint}"
            )
        settings, *sizes, samples = row
        summary = _Summary(
            SamplerSettings(*settings), *sizes, [_Totals(*sample) for sample in samples]
        )
        return cls(
            *(
                spark.read.parquet(join_path(path, name))
                for name in ("shards", "districts")
            ),
            summary,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity)`` for each row.

        The tokens are all of a text's words, ASCII-lowercased, followed by an end token; a null or empty
        text has only the end token. ``score`` is the text's log10 probability, and ``base_score`` is the same
        under an add-one smoothed unigram model of the training tokens. Rows with duplicate ids, including
        null, are scored independently. Other columns are ignored, and empty input gives empty output.
        """
        texts = _prepare_texts(docs)
        duplicate_ids = materialize(
            texts.groupBy("doc_id").count().where(col("count") > 1).select("doc_id")
        )
        if duplicate_ids.isEmpty():
            scores = self._score_by_id(texts)
        else:
            unique, duplicates = (
                filter_by_ids(texts, duplicate_ids, how) for how in ("anti", "semi")
            )
            scores = self._score_by_id(unique).unionByName(
                self._score_by_row(duplicates)
            )
        return scores.withColumn("doc_id", nullif("doc_id", lit(_NULL_ID)))

    def _score_by_row(self, texts: DataFrame) -> DataFrame:
        """Score texts using surrogate ids, which are materialized to keep them stable across task retries."""
        surrogate_id = monotonically_increasing_id().alias("doc_id")
        keyed_texts = materialize(
            texts.select(col("doc_id").alias("own_id"), surrogate_id, "text")
        )
        scores = self._score_by_id(keyed_texts.drop("own_id")).join(
            keyed_texts.drop("text"), "doc_id"
        )
        return scores.withColumn("doc_id", col("own_id")).drop("own_id")

    def _ask_shards(self, texts: DataFrame, num_groups: int) -> DataFrame:
        """Score tokens by shard into partial sums and forwarded tokens. Skewed shards are salted and replicated."""
        summary = self._summary
        load_factor = _load_factor(summary.tokens, summary.shards)
        load_factors = dict(
            self._shards.where(load_factor > 1).select("shard", load_factor).collect()
        )

        def emit_token_blocks(batches: Batches) -> Iterator[tuple]:
            for shard, tokens in _tokens_by_shard(batches, summary.shards):
                for salt, entries in _partition_entries(
                    tokens, tokens[-1], load_factors.get(shard, 1)
                ):
                    yield shard, salt, entries

        def predict(batches: Batches) -> Iterator[tuple]:
            for results in _batch_by_entry_count(
                _score_blocks(batches, summary), lambda result: _count_entries(*result)
            ):
                sums, forwarded = zip(*results)
                sums = _merge_document_sums(sums)
                forwarded = np.concatenate(forwarded, axis=1)
                for group, entries in _partition_entries(sums, sums[0], num_groups):
                    yield group, 0, entries
                for partition_id, part in enumerate(
                    _split_by_context_partition(
                        forwarded[:, np.argsort(forwarded[0])], summary.districts
                    )
                ):
                    if part.size:
                        yield partition_id, _count_entries(part), pack(*part)

        replicas = self._shards.select(
            "shard", _explode_salts(load_factor), "pairs", "seatings", "restaurants"
        )
        combined = map_rows(
            texts, emit_token_blocks, _SHUFFLE_BLOCK_SCHEMA
        ).unionByName(replicas, allowMissingColumns=True)
        return map_rows(
            _shuffle_to_shards(combined, isnull("pairs")),
            predict,
            _SCORING_OUTPUT_SCHEMA,
        )

    def _ask_districts(self, forwarded: DataFrame, num_groups: int) -> DataFrame:
        """Score forwarded tokens into partial sums. Skewed context partitions are salted and replicated like shards."""
        summary = self._summary
        load_factor = col("load")

        def predict(batches: Batches) -> Iterator[tuple]:
            for sums in map(
                _merge_document_sums,
                _batch_by_entry_count(
                    _score_forwarded_tokens(batches, summary), _count_entries
                ),
            ):
                for group, entries in _partition_entries(sums, sums[0], num_groups):
                    yield group, 0, entries

        sizes = forwarded.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
        raw_load_factor = _load_factor(
            forwarded.agg(F.sum("tokens")).scalar(), summary.districts
        )
        load_factors = broadcast(
            sizes.select("shard", greatest(raw_load_factor, lit(1)).alias("load"))
        )
        context_partitions = self._districts.withColumnRenamed("district", "shard")
        replicas = context_partitions.join(load_factors, "shard").select(
            "shard", _explode_salts(load_factor), "restaurants"
        )
        salt = pmod(F.hash("entries"), load_factor).alias("salt")
        tokens = forwarded.join(load_factors, "shard").select("shard", salt, "entries")
        combined = tokens.unionByName(replicas, allowMissingColumns=True)
        return map_rows(
            _shuffle_to_shards(combined, isnull("restaurants")),
            predict,
            _SHUFFLE_BLOCK_SCHEMA,
        )

    def _sums(self, texts: DataFrame) -> DataFrame:
        """Aggregate each text's partial sums from the shards and the context partitions."""
        num_groups = 1 + texts.count() // _GROUP_DOCUMENTS
        is_forwarded = col("tokens") > 0
        shard_results = materialize(self._ask_shards(texts, num_groups))
        shard_sums = shard_results.where(~is_forwarded).select(
            "shard", lit(0).alias("salt"), "entries"
        )
        partial_sums = shard_sums.unionByName(
            self._ask_districts(shard_results.where(is_forwarded), num_groups)
        )
        return map_batches(
            _partition_by_receiver(partial_sums, "shard", num_groups, "salt"),
            _document_sums,
            from_arrow_schema(_DOCUMENT_SUMS_SCHEMA),
        )

    def _score_by_id(self, texts: DataFrame) -> DataFrame:
        """Score texts with unique ids. Final sums are checkpointed so the much larger partial sums can be deleted."""
        sums = RollingCheckpoint().build(texts.sparkSession, partial(self._sums, texts))
        return sums.select(
            "doc_id",
            "n_tokens",
            "n_known",
            lit(self._summary.tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
        )


def fit_language_model(
    docs: DataFrame, settings: SamplerSettings = SamplerSettings()
) -> LanguageModel:
    """Train on the full text of every row, including duplicates. With empty input, every token scores as unknown."""
    texts = _prepare_texts(docs)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = _MIN_SHARDS + text_bytes // settings.shard_bytes
    num_partitions = num_shards // _SHARDS_PER_CONTEXT_PARTITION
    shard_checkpoint = RollingCheckpoint()
    context_checkpoint = RollingCheckpoint()
    # Checkpoint before the first sweep, because a task with two Python steps keeps two workers alive.
    shard_rows = shard_checkpoint.store(_count_pairs(texts, num_shards))
    rng = np.random.default_rng(settings.seed)
    history = []
    for iteration in range(1 + settings.burn_in + settings.samples):
        shards = shard_checkpoint.store(
            _sweep(
                shard_rows,
                iteration,
                history[-1] if history else None,
                num_partitions,
                settings,
            )
        )
        context_partitions = context_checkpoint.store(
            _aggregate_context_totals(shards, num_partitions)
        )
        shard_rows = _with_context_totals(shards, context_partitions, num_shards)
        num_tokens, vocab_size, parent_tables = (
            shards.groupBy().sum("tokens", "words", "parent_tables").fillna(0).first()
        )
        table_histogram = _table_count_histogram(context_partitions)
        if not history:
            # A strength sampled from the initial seating would be so large that customers would never share a table.
            customer_histogram = table_histogram
            strength = _FIRST_STRENGTH
        else:
            strength = sample_strength(
                customer_histogram, table_histogram, settings.discount, rng
            )
        parent_weight = (_PARENT_STRENGTH + settings.discount * parent_tables) / (
            vocab_size + 1
        )
        history.append(
            _Totals(
                strength,
                sum(size * count for size, count in table_histogram.items()),
                parent_weight,
            )
        )
    summary = _Summary(
        settings,
        num_shards,
        num_partitions,
        num_tokens,
        vocab_size,
        history[-settings.samples :],
    )
    shards = shard_checkpoint.store(
        map_rows(shard_rows, _trained_shards, _TRAINED_SHARD_SCHEMA)
    )
    return LanguageModel(
        shards,
        context_checkpoint.store(context_partitions.select("district", "restaurants")),
        summary,
    )
