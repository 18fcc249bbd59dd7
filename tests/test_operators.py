"""Test the generic operators against brute-force references on inputs with skew, ties and long graph chains."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from erario.errors import ConvergenceError
from erario.operators import balance, kmeans
from erario.operators.components import find_component_roots
from erario.operators.edit_distance import find_similar_pairs
from erario.operators.neighbours import approximate_neighbours, exact_neighbours
from erario.operators.order_statistics import exact_quantiles, with_rank, with_position
from tests.support.brute_force import (
    edit_distance,
    compute_nearest_centroid_share,
    compute_neighbour_recall,
    roots_by_search,
)
from tests.support.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.support.tables import override_spark_conf

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(3)
    extremes = [
        0.0,
        -0.0,
        5e-324,
        -5e-324,
        1e300,
        -1e300,
        1.0,
        np.nextafter(1.0, 2).item(),
    ]
    return {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 8) for _ in range(500)]
        + extremes,
        "hot": [100.0] * 300 + [round(rng.gauss(100, 1), 1) for _ in range(600)],
        "narrow": [23 + rng.random() / 1e6 for _ in range(200)],
        "pair": [1.0, 4.0],
        "single": [7.0],
    }


def create_values_df(spark, groups):
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    return spark.createDataFrame(rows, "name string, value double")


def create_vectors_df(spark, matrix):
    return spark.createDataFrame(
        list(enumerate(matrix.tolist())), "id bigint, vector array<double>"
    )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_rank_is_one_plus_count_of_greater_values(spark, groups):
    expected = [(name, None, None, None) for name in groups] + [
        (name, value, 1 + sum(other > value for other in values), len(values))
        for name, values in groups.items()
        for value in values
    ]
    assert_same_rows(
        collect_rows(with_rank(create_values_df(spark, groups), ["name"], "value")),
        expected,
    )


def test_quantiles_match_numpy(spark, groups):
    probabilities = {"least": 0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1}
    expected = [
        (name, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(
        collect_rows(
            exact_quantiles(
                create_values_df(spark, groups), ["name"], "value", probabilities
            )
        ),
        expected,
    )


def test_positions_are_consecutive_across_range_partitions(spark):
    with override_spark_conf(spark, NO_COALESCE_CONF):
        positions_df = with_position(
            spark.range(1000), [col("id") % 3, desc("id")]
        ).orderBy("position")
    sorted_ids = sorted(range(1000), key=lambda row_id: (row_id % 3, -row_id))
    assert collect_rows(positions_df) == [
        (row_id, position) for position, row_id in enumerate(sorted_ids)
    ]


def test_connected_components_handle_long_chain_hub_self_loop_and_duplicate_edge(spark):
    rng = random.Random(4)
    chain = rng.sample(range(-(2**62), 2**62, 2**40), 600)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(4700, 5300)),
        (9, 9),
        (1, 2),
        (2, 1),
    ]
    rng.shuffle(edges)
    with override_spark_conf(spark, NO_COALESCE_CONF):
        roots_df = find_component_roots(
            spark.createDataFrame(edges, "a bigint, b bigint")
        )
    assert_same_rows(
        collect_rows(roots_df),
        [(node, root) for node, root in roots_by_search(edges).items() if node != root],
    )


@pytest.mark.parametrize("broadcast_limit", [0, 10**6], ids=["merged", "broadcast"])
def test_similar_pairs_match_brute_force_with_common_prefixes_and_suffixes(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "erario.operators.edit_distance._BROADCAST_WINDOWS", broadcast_limit
    )
    rng = random.Random(5)
    affix = "the same long wording in every name"

    def apply_random_edits(name):
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(name))
            name = (
                name[:index]
                + rng.choice(["", "a", " ", "😀"])
                + name[index + rng.randint(0, 1) :]
            )
        return name

    base_names = ["".join(rng.choices("abc", k=rng.randint(0, 7))) for _ in range(25)]
    templates = {
        "bare": "{}",
        "prefixed": affix + "{}",
        "suffixed": "{}" + affix,
        "framed": affix + "{}" + affix,
    }
    reference_rows = {
        (block, template.format(name))
        for block, template in templates.items()
        for name in base_names
    }
    query_rows = {
        (block, apply_random_edits(name)) for block, name in sorted(reference_rows)
    } | {("elsewhere", base_names[0])}

    input_dfs = (
        spark.createDataFrame(sorted(rows), "block string, text string")
        for rows in (query_rows, reference_rows)
    )
    matches_df = find_similar_pairs(*input_dfs)
    pairs = [
        (block, a, b, edit_distance(a, b))
        for block, a in query_rows
        for other_block, b in reference_rows
        if other_block == block
    ]
    assert_same_rows(collect_rows(matches_df), [pair for pair in pairs if pair[3] <= 2])


def test_exact_neighbours_match_brute_force_across_tiles_and_break_ties_by_id(spark):
    matrix = normalize_rows(
        np.random.default_rng(6).integers(1, 4, (200, 3)).astype(float)
    )
    points_df = create_vectors_df(spark, matrix)
    similarity = matrix @ matrix.T

    def rank_peers(query_id):
        return sorted(
            set(range(200)) - {query_id},
            key=lambda peer_id: (-round(similarity[query_id, peer_id], 9), peer_id),
        )

    expected = [
        (query_id, peer_id, similarity[query_id, peer_id].item(), rank)
        for query_id in range(50)
        for rank, peer_id in enumerate(rank_peers(query_id), 1)
        if rank <= 10
    ]
    assert_same_rows(
        collect_rows(
            exact_neighbours(points_df.filter("id < 50"), points_df, 10, tile_points=24)
        ),
        expected,
    )


def test_approximate_neighbours_maintain_recall_with_many_duplicate_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr("erario.operators.neighbours._REGION_POINTS", 16)
    monkeypatch.setattr("erario.operators.neighbours._SHORTLIST_FACTOR", 3)
    random_vectors = np.random.default_rng(7).lognormal(0, 1, (4000, 12))
    matrix = normalize_rows(np.vstack([random_vectors, np.ones((2000, 12))]))
    neighbours_df = approximate_neighbours(
        create_vectors_df(spark, matrix), 5, tile_points=500
    )
    assert (
        compute_neighbour_recall(
            dict(enumerate(matrix)), collect_rows(neighbours_df.drop("place")), 5
        )
        >= 0.95
    )


@pytest.mark.parametrize("size", [0, 1, 4])
def test_approximate_neighbours_return_all_other_points_when_fewer_than_k(spark, size):
    neighbours_df = approximate_neighbours(
        create_vectors_df(spark, np.eye(size)), 5
    ).select("id", "peer_id")
    assert_same_rows(
        collect_rows(neighbours_df),
        [(a, b) for a in range(size) for b in range(size) if a != b],
    )


def test_kmeans_reseeds_empty_clusters_and_converges(spark):
    rng = np.random.default_rng(8)
    matrix = np.vstack(
        [rng.normal(centre, 0.1, (100, 2)) for centre in ([0, 0], [5, 0], [0, 5])]
    )
    points_df = create_vectors_df(spark, matrix)
    model = kmeans.fit_kmeans(points_df, [np.zeros((3, 2))])
    assert model.sizes.tolist() == [100, 100, 100]
    labels = [
        label
        for (label,) in points_df.orderBy("id")
        .select(kmeans.nearest_centre(model.centres))
        .collect()
    ]
    assert compute_nearest_centroid_share(matrix, np.array(labels)) == 1
    with pytest.raises(ConvergenceError):
        kmeans.fit_kmeans(points_df, [np.zeros((3, 2))], max_passes=1)


@pytest.mark.parametrize(
    ("limit", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_ids_are_broadcast_only_up_to_max_broadcast_keys(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(balance, "MAX_BROADCAST_KEYS", limit)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unmatched_df = balance.filter_by_ids(spark.range(5), spark.range(3), "anti")
        assert join in get_physical_plan(unmatched_df) and sorted(
            collect_rows(unmatched_df)
        ) == [(3,), (4,)]
