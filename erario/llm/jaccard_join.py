"""Exact Jaccard similarity self-join on word shingles, using a forest of signature trees.

A single tree over the corpus would prune nothing, since the OR of thousands of unrelated signatures is
all ones. Sets are therefore routed to many small trees, such that every similar pair shares a tree:

1. Identical sets are deduplicated to one representative.
2. Prefix filtering: similar sets must share many of their smallest hashes. Each set is routed to the
   trees of the few hashes that could be the rarest shared one. Most sets are not routed to any tree.
3. The trees are traversed using signatures only. Full sets are then shuffled just for the candidates,
   and the trees are traversed again with exact verification at the leaves.
4. Large trees are split into shards, which are self-joined and resharded until a cluster of near
   duplicates has merged into one component. Only the residual members (those outside the largest
   component) that could still have a match are then joined against all shards.

Shingles are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from erario.llm.batches import (
    Batches,
    map_rows,
    run_starts,
    split_words,
    iter_text_slices,
)
from erario.llm.columns import select_id_and_text
from erario.llm.signature_tree import Member, compute_signature, find_spanning_edges
from erario.operators.balance import filter_by_ids, join_summary, repartition_full
from erario.operators.components import find_component_roots
from erario.sources.scratch import materialize
from erario.sources.task_io import iter_rows

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Run another pass over residual members if the last one cut the exhaustive join cost to this fraction or less.
_SHRINK_RATIO_THRESHOLD = 0.75

_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "min_shared": pa.int32(),
        "prefix": pa.list_(pa.int64()),
    }
)
_SHINGLE_SET_SCHEMA = pa.schema(
    {"digest": pa.binary(), "signature": pa.binary(), "tokens": pa.binary()}
)
_MEMBER_TOKENS_SCHEMA = pa.schema(
    {"tree": pa.int64(), "member": pa.int64(), "tokens": pa.list_(pa.int64())}
)
_EDGE_SCHEMA = pa.schema({"tree": pa.int64(), "one": pa.int64(), "other": pa.int64()})


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join.

    Documents match when their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. The shard sizes limit the data held by each task and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    shard_members: int = 256
    shard_shingles: int = 2_000_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be between 1 and 100 percent."
            )


def _shingle_sets(batches: Batches, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each document's id and its distinct shingle hashes in ascending order."""
    for batch in iter_text_slices(batches):
        words = split_words(pc.ascii_lower(batch["text"]))
        # Zero-pad each text so that one shorter than the shingle width still produces a single shingle.
        padded = np.insert(
            words.hashes()[words.codes], np.repeat(words.offsets[1:], width), 0
        )
        shingles = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            shingles = (
                shingles ^ shingles >> np.uint64(29)
            ) * _HASH_MULTIPLIER + padded[offset : offset + len(shingles)]
        doc_ids = batch["doc_id"].to_pylist()
        for row, (start, end) in enumerate(pairwise(words.offsets.tolist())):
            num_windows = max(end - start - width + 1, min(end - start, 1))
            doc_shingles = np.sort(
                shingles[start + row * width :][:num_windows].view(np.int64)
            )
            yield doc_ids[row], doc_shingles[run_starts(doc_shingles)]


def _build_profiles(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each row's set size, digest and ``prefix``. Any match shares at least ``min_shared`` prefix hashes.

    A matching set lacks at most ``size - min_overlap`` of a set's hashes, so their first k shared hashes
    are among the set's first ``size - min_overlap + k``. A larger k gives more rare hashes to choose from.
    """

    def get_prefix_margin(size: int) -> int:
        return min(size, size // 10 + 4)

    def compute_profiles(batches: Batches) -> Iterator[tuple]:
        for doc_id, tokens in _shingle_sets(batches, settings.shingle_words):
            size = len(tokens)
            min_overlap = -(-size * settings.percent // 100)
            prefix = tokens[: size - min_overlap + get_prefix_margin(size)].copy()
            yield doc_id, size, xxhash.xxh3_128_digest(tokens), get_prefix_margin(
                min_overlap
            ), prefix

    return map_rows(
        select_id_and_text(docs), compute_profiles, _PROFILE_SCHEMA
    ).withColumn("serial", monotonically_increasing_id())


def _find_duplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return ``(serial, doc_id, original)`` for rows whose shingle set duplicates an earlier row's."""
    first_row = F.min(struct("doc_id", "serial"))
    digest_stats = profiles.groupBy("digest").agg(
        first_row.alias("first"), F.count("*").alias("rows")
    )
    duplicate_groups = join_summary(
        profiles.select("digest", "serial", "doc_id"),
        digest_stats.filter(col("rows") > 1),
        ["digest"],
    )
    duplicates = duplicate_groups.filter(col("serial") != col("first.serial"))
    return duplicates.select("serial", "doc_id", col("first.doc_id").alias("original"))


def _route_to_trees(profiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Route each distinct set to its trees, returning ``(tree, doc_id, size, digest)``.

    Each hash is owned by the first set containing it, so the many hashes of near duplicates map to few
    trees. Trees are further partitioned by size class, and a pair is compared in its smaller set's class.
    """
    postings = profiles.select("serial", explode("prefix").alias("token"))
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("uses"), F.min("serial").alias("owner")
    )
    shared_token_owners = (
        join_summary(postings, token_stats.filter(col("uses") > 1), ["token"])
        .groupBy("serial")
        .agg(
            sort_array(collect_list(struct("uses", "token", "owner"))).owner.alias(
                "owners"
            )
        )
    )
    rare_token_owners = F.slice(
        "owners", 1, greatest(F.size("owners") - col("min_shared") + 1, lit(0))
    )
    min_match_size = ceil(col("size") * settings.percent / 100)
    size_classes = sequence(length(F.bin(min_match_size)), length(F.bin("size")))
    return (
        shared_token_owners.join(profiles.drop("prefix"), "serial")
        .select(
            "doc_id",
            "size",
            "digest",
            explode(array_distinct(rare_token_owners)).alias("owner"),
        )
        .withColumn("size_class", explode(size_classes))
        .select(
            xxhash64("owner", "size_class").alias("tree"), "doc_id", "size", "digest"
        )
    )


def _shard_count(
    num_members: Column, num_shingles: Column, settings: JoinSettings
) -> Column:
    return ceil(
        greatest(
            num_members / settings.shard_members, num_shingles / settings.shard_shingles
        )
    )


def _shard(shard_count_col: str, salt: int = 0) -> Column:
    return pmod(xxhash64(lit(salt), "tree", "digest"), col(shard_count_col))


def _get_tree_members(routes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Keep the routes to trees with more than one set, and add each tree's shard count as ``shards``."""
    tree_stats = routes.groupBy("tree").agg(
        F.count("*").alias("members"), F.sum("size").alias("shingles")
    )
    num_shards = _shard_count(col("members"), col("shingles"), settings).alias("shards")
    return join_summary(
        routes,
        tree_stats.filter(col("members") > 1).select("tree", num_shards),
        ["tree"],
    )


def _build_member_sets(
    docs: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compute the signature and all shingle hashes of each set assigned to a tree."""

    def serialize_sets(batches: Batches) -> Iterator[tuple]:
        for _, tokens in _shingle_sets(batches, settings.shingle_words):
            yield xxhash.xxh3_128_digest(tokens), compute_signature(
                tokens
            ), tokens.tobytes()

    member_docs = filter_by_ids(
        select_id_and_text(docs), members.select("doc_id").distinct(), "semi"
    )
    return map_rows(member_docs, serialize_sets, _SHINGLE_SET_SCHEMA).dropDuplicates(
        ["digest"]
    )


def _walk(cells: DataFrame, sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return the edges ``(tree, one, other)`` between groups in each cell (a single shard or a shard pair)."""

    def find_edges(batches: Batches) -> Iterator[tuple]:
        for (tree, *_), rows in groupby(iter_rows(batches), key=lambda row: row[:3]):
            shards = [
                [Member(*row[4:]) for row in shard]
                for _, shard in groupby(rows, key=lambda row: row[3])
            ]
            for edge in find_spanning_edges(shards, settings.percent):
                yield tree, *edge

    cell_keys = ["tree", "low_shard", "high_shard"]
    keyed_cells = cells.withColumns(
        {
            "low_shard": least("shard", "partner"),
            "high_shard": greatest("shard", "partner"),
        }
    )
    cell_members = keyed_cells.join(sets, "digest").select(
        *cell_keys, "shard", *Member._fields
    )
    return map_rows(
        repartition_full(cell_members, *cell_keys).sortWithinPartitions(
            *cell_keys, "shard"
        ),
        find_edges,
        _EDGE_SCHEMA,
    )


def _find_intra_shard_edges(
    members: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    cells = members.withColumns(
        {"group": col("doc_id"), "shard": _shard("shards"), "partner": _shard("shards")}
    )
    candidate_edges = _walk(
        cells, sets.withColumn("tokens", lit(None).cast("binary")), settings
    )
    candidate_groups = candidate_edges.select(
        "tree", explode(array("one", "other")).alias("group")
    )
    return _walk(
        cells.join(candidate_groups, ["tree", "group"], "semi"), sets, settings
    ).drop("tree")


def _prune_by_overlap(
    members: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Prune members of large trees by an overlap upper bound, since bitmap signatures saturate at the root.

    A set can overlap the rest of its tree only on hashes that another member also has. This filters out
    heavily edited copies, which would otherwise remain residual and be joined against every shard.
    """

    def deserialize_tokens(batches: Batches) -> Iterator[tuple]:
        return (
            (tree, member, np.frombuffer(tokens, np.int64))
            for tree, member, tokens in iter_rows(batches)
        )

    def can_meet_threshold(candidate: Column) -> Column:
        max_overlap = least("shared", candidate.shared)
        return 100 * max_overlap >= settings.percent * (
            col("size") + candidate["size"] - max_overlap
        )

    keyed_members = members.withColumn("member", xxhash64("digest"))
    unshared_counts = (
        map_rows(
            keyed_members.join(sets, "digest").select(*_MEMBER_TOKENS_SCHEMA.names),
            deserialize_tokens,
            _MEMBER_TOKENS_SCHEMA,
        )
        .select("tree", "member", explode("tokens").alias("token"))
        .groupBy("tree", "token")
        .agg(F.count("*").alias("holders"), F.min("member").alias("member"))
        .filter(col("holders") == 1)
        .groupBy("tree", "member")
        .count()
    )
    shared_count = col("size") - coalesce("count", lit(0))
    member_bounds = materialize(
        keyed_members.join(unshared_counts, ["tree", "member"], "left").withColumn(
            "shared", shared_count
        )
    )
    max_shared_by_size = member_bounds.groupBy("tree", "size").agg(
        F.max("shared").alias("shared")
    )
    tree_bounds = max_shared_by_size.groupBy("tree").agg(
        collect_list(struct("size", "shared")).alias("partners")
    )
    return (
        join_summary(member_bounds, tree_bounds, ["tree"])
        .filter(exists("partners", can_meet_threshold))
        .select(*members.columns)
    )


def _reshard_unresolved_trees(
    members: DataFrame, roots: DataFrame, settings: JoinSettings, salt: int
) -> DataFrame:
    """Reshard trees that still have multiple components, numbering residual shards before the largest component's."""
    labelled_df = materialize(
        _with_roots(members, roots).withColumnRenamed("root", "group")
    )
    group_stats = labelled_df.groupBy("tree", "group").agg(
        F.count("*").alias("members"), F.sum("size").alias("shingles")
    )
    main_group = F.max(struct("members", "shingles", "group"))
    residual_counts = (
        F.sum("members") - main_group.members,
        F.sum("shingles") - main_group.shingles,
    )
    tree_stats = group_stats.groupBy("tree").agg(
        main_group.group.alias("main"),
        _shard_count(main_group.members, main_group.shingles, settings).alias(
            "main_shards"
        ),
        _shard_count(*residual_counts, settings).alias("stray_shards"),
    )
    main_shard = col("stray_shards") + _shard("main_shards", salt)
    shard = when(col("group") == col("main"), main_shard).otherwise(
        _shard("stray_shards", salt)
    )
    return join_summary(
        labelled_df, tree_stats.filter(col("stray_shards") > 0), ["tree"]
    ).withColumn("shard", shard)


def _partner_shards(exhaustive: bool) -> Column:
    """Return the shards to join with a member's shard.

    A residual shard is joined with all shards if ``exhaustive``, otherwise with itself and one shard of
    the largest component.
    """
    shard = col("shard")
    num_residual = col("stray_shards")
    num_main = col("main_shards")
    if exhaustive:
        return sequence(
            lit(0), num_residual + when(shard < num_residual, num_main).otherwise(0) - 1
        )
    main_partners = when(
        shard - num_residual < num_residual,
        sequence(shard - num_residual, num_residual - 1, num_main),
    )
    return when(
        shard < num_residual, array(shard, num_residual + shard % num_main)
    ).otherwise(main_partners)


def _connect_shards(
    members: DataFrame, roots: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Merge residual members in linear-cost passes while cost-effective, then join the rest against all shards."""
    prev_cost = math.inf
    for salt in count(1):
        resharded_df = materialize(
            _reshard_unresolved_trees(members, roots, settings, salt)
        )
        row_count, cost = resharded_df.agg(F.count("*"), F.sum("stray_shards")).first()
        if not row_count:
            return roots
        exhaustive = cost <= 2 * row_count or cost > _SHRINK_RATIO_THRESHOLD * prev_cost
        cells = resharded_df.withColumn("partner", explode(_partner_shards(exhaustive)))
        edges = materialize(_walk(cells, sets, settings).drop("tree"))
        roots = roots if edges.isEmpty() else find_component_roots(roots.union(edges))
        prev_cost = cost
        if exhaustive:
            return roots


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    labelled_df = rows.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return labelled_df.withColumn("root", coalesce("root", "doc_id"))


def _find_connected_components(
    docs: DataFrame, profiles: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return ``(node, root)`` for each id that is not the smallest in its connected component."""
    valid_profiles = profiles.filter((col("size") > 0) & isnotnull("doc_id"))
    duplicates = materialize(_find_duplicate_sets(valid_profiles))
    routes = materialize(
        _route_to_trees(
            filter_by_ids(valid_profiles, duplicates.select("serial"), "anti"), settings
        )
    )
    members = materialize(_get_tree_members(routes, settings))
    sets = materialize(_build_member_sets(docs, members, settings))
    roots = find_component_roots(
        materialize(_find_intra_shard_edges(members, sets, settings)).union(
            duplicates.drop("serial")
        )
    )
    sharded_members = members.filter(col("shards") > 1)
    if sharded_members.isEmpty():
        return roots
    sets = materialize(
        filter_by_ids(sets, sharded_members.select("digest").distinct(), "semi")
    )
    return _connect_shards(
        materialize(_prune_by_overlap(sharded_members, sets, settings)),
        roots,
        sets,
        settings,
    )


def cluster_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` per row, labelling each connected component by its smallest id.

    A document's set holds the distinct shingles of its full text, with ASCII letters lowercased. Text
    with too few words for a shingle forms a single shingle. Rows with null text, no words or a null id
    match nothing. Rows with the same id are all returned and belong to the same component. Extra
    columns are ignored, and empty input returns an empty result.
    """
    profiles = materialize(_build_profiles(docs, settings))
    shingle_counts = profiles.select("doc_id", col("size").alias("n_shingles"))
    return _with_roots(
        shingle_counts, _find_connected_components(docs, profiles, settings)
    ).withColumnRenamed("root", "component_id")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep only the row with the smallest id in each connected component, preserving all columns.

    If several rows have that id, keep one whose text sorts first. All rows with a null id are kept.
    """
    profiles = materialize(_build_profiles(docs, settings))
    near_duplicate_ids = _find_connected_components(docs, profiles, settings).select(
        col("node").alias("doc_id")
    )
    id_counts = profiles.groupBy("doc_id").count()
    tied_ids = materialize(
        id_counts.filter(col("count") > 1)
        .join(near_duplicate_ids, "doc_id", "anti")
        .select("doc_id")
    )
    unique_df = filter_by_ids(docs, near_duplicate_ids.union(tied_ids), "anti")
    if tied_ids.isEmpty():
        return unique_df
    tied_df = filter_by_ids(docs, tied_ids, "semi").select(struct("*").alias("row"))
    deduplicated_df = tied_df.groupBy("row.doc_id").agg(
        min_by("row", struct("row.text")).alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))
