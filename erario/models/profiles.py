"""Similarity search and clustering of entities by their share of payments per function."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    transform_values,
    when,
)

from erario.functions.labels import is_focus
from erario.functions.money import ratio, total
from erario.operators import kmeans
from erario.operators.cells import SERIES_KEYS, coded_function_rows
from erario.operators.ledger import filter_to_reference_year
from erario.operators.neighbours import approximate_neighbours, exact_neighbours
from erario.operators.order_statistics import with_position
from erario.operators.vectors import dot
from erario.settings import DEFAULTS, ReportSettings
from erario.sources.parquet import replace_parquet
from erario.sources.scratch import materialize
from erario.vocabulary import PAID


@dataclass(frozen=True)
class Profiles:
    """The spending profiles of the latest complete year.

    Attributes:
        points: One row per entity: its code as ``id``, ``is_focus``, a ``vector`` of shares that
            sum to 1, and that vector's L2 norm as ``length``.
        function_codes: The function code for each vector index.
    """

    points: DataFrame
    function_codes: list[str]

    def directions(self) -> DataFrame:
        """Return the points with L2-normalized vectors, so that a dot product equals cosine similarity."""
        unit_vector = transform("vector", lambda share: share / col("length"))
        return self.points.select("id", "is_focus", unit_vector.alias("vector"))


def spending_profiles(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS
) -> Profiles:
    """Compute payment shares per entity. Negative sums count as zero; entities with no positive sum are dropped."""
    paid = col("paid")
    cells = (
        coded_function_rows(
            filter_to_reference_year(ledger, settings.min_entities), PAID
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            total().alias("paid"),
            bool_or(is_focus(col("entity"), settings.focus)).alias("is_focus"),
        )
    )
    payment_entry = when(paid > 0, struct("function_code", paid))
    entities = cells.groupBy(col("entity_code").alias("id")).agg(
        bool_or("is_focus").alias("is_focus"),
        map_from_entries(sort_array(collect_list(payment_entry))).alias("payments"),
        total(when(paid > 0, paid)).alias("all_paid"),
    )
    shares = transform_values(
        "payments", lambda _, amount: ratio(amount, col("all_paid"))
    )
    entity_shares = materialize(
        entities.filter(col("all_paid").isNotNull())
        .select("id", "is_focus", shares.alias("shares"))
        .withColumn("length", sqrt(dot(map_values("shares"), map_values("shares"))))
    )

    # Safe to collect: function codes have two digits, so there are at most 100.
    codes = sorted(
        code
        for (code,) in entity_shares.select(explode(map_keys("shares")))
        .distinct()
        .collect()
    )
    vector = transform(
        lit(codes).cast("array<string>"),
        lambda code: coalesce(col("shares")[code], lit(0.0)),
    )
    return Profiles(
        entity_shares.select("id", "is_focus", vector.alias("vector"), "length"), codes
    )


def _neighbours_to_peers(neighbours: DataFrame) -> DataFrame:
    peers = neighbours.withColumnsRenamed({"id": "entity_code", "peer_id": "peer_code"})
    return peers.select("entity_code", "place", "peer_code", "similarity")


def focus_spending_peers(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS, count: int = 10
) -> DataFrame:
    """Find each focus entity's ``count`` exact nearest neighbours by cosine similarity of spending profiles."""
    points = spending_profiles(ledger, settings).directions()
    return _neighbours_to_peers(
        exact_neighbours(points.filter("is_focus"), points, count)
    )


def approx_spending_peers(
    ledger: DataFrame, settings: ReportSettings = DEFAULTS, count: int = 5
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours for every entity. The reported similarities are exact."""
    return _neighbours_to_peers(
        approximate_neighbours(spending_profiles(ledger, settings).directions(), count)
    ).drop("place")


def _bucket_index(position: Column, size: int, n_buckets: int) -> Column:
    """Assign a position to one of ``n_buckets`` near-equal buckets, larger ones first, like a 0-based ``ntile``."""
    bucket_size, remainder = divmod(size, n_buckets)
    return (
        sum(
            (position >= i * bucket_size + min(i, remainder)).cast("int")
            for i in range(n_buckets)
        )
        - 1
    )


def _means_by_share(profiles: Profiles, function_code: str, count: int) -> np.ndarray:
    """Compute baseline centroids: the mean profile in each quantile bucket of one function's share."""
    codes = profiles.function_codes
    sort_keys = (
        [col("vector")[codes.index(function_code)], "id"]
        if function_code in codes
        else ["id"]
    )
    bucket = _bucket_index(col("position"), profiles.points.count(), count)
    shares = with_position(profiles.points, sort_keys).select(
        bucket.alias("group"), posexplode("vector")
    )
    means = sorted(shares.groupBy("group", "pos").agg(avg("col")).collect())
    return np.resize([mean for _, _, mean in means], (count, len(codes)))


def _fit_clusters(
    profiles: Profiles, function_code: str, count: int
) -> kmeans.Clustering:
    if not profiles.function_codes:
        zero_centroids = np.zeros((count, 1))
        return kmeans.Clustering(
            zero_centroids, np.zeros(count, int), zero_centroids, moved=0
        )
    initializations = [
        kmeans.seed_centres(profiles.points, count),
        _means_by_share(profiles, function_code, count),
    ]
    return kmeans.fit_kmeans(profiles.points, initializations)


def _mean_profiles(
    clustering: kmeans.Clustering, function_codes: list[str]
) -> pa.Table:
    """Return one row per non-empty cluster with its number, size and mean ``share_<code>`` for each function."""
    shares = {
        f"share_{code}": means
        for code, means in zip(function_codes, clustering.means.T)
    }
    cluster_ids = np.arange(len(clustering.sizes), dtype=np.int32)
    return pa.table(
        {"cluster_no": cluster_ids, "entity_count": clustering.sizes, **shares}
    ).filter(clustering.sizes > 0)


def spending_profile_clusters(
    ledger: DataFrame,
    model_path: str,
    settings: ReportSettings = DEFAULTS,
    count: int = 5,
) -> DataFrame:
    """Assign entities to ``count`` clusters, and write each cluster's mean profile to ``model_path``.

    K-means is initialized from the better of k-means++ seeding and a quantile split on the breakdown
    function's share, so its within-cluster variance never exceeds that of the baseline split.
    """
    profiles = spending_profiles(ledger, settings)
    clustering = _fit_clusters(profiles, settings.breakdown_code, count)
    centroids = ledger.sparkSession.createDataFrame(
        _mean_profiles(clustering, profiles.function_codes)
    )
    replace_parquet(centroids.coalesce(1), model_path)
    distance = kmeans.distance_to(clustering.means, col("cluster_no"))
    clustered = profiles.points.withColumn(
        "cluster_no", kmeans.nearest_centre(clustering.centres)
    )
    return clustered.select(
        col("id").alias("entity_code"), "cluster_no", distance.alias("distance")
    )
