"""Cluster accounts into segments with similar posting behaviour."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from ledgerspark.functions import exprs
from ledgerspark.marts.turnover import posting_legs
from ledgerspark.models.training import cache_with_deterministic_layout
from ledgerspark.staging import materialize, materialize_and_count

_COUNT_COLUMNS = ("debet_legs", "credit_legs", "active_days", "counterparties")
_FEATURES = [f"log1p({column})" for column in _COUNT_COLUMNS]
_SEED = 101


def compute_account_features(postings: DataFrame) -> DataFrame:
    """Count the debits, credits, active days and counterparties of each active account."""
    activity = (
        posting_legs(postings)
        .groupBy("account_rk")
        .agg(
            *exprs(
                "count_if(is_debet) AS debet_legs",
                "count_if(NOT is_debet) AS credit_legs",
                "count(DISTINCT on_date) AS active_days",
            )
        )
    )
    # A second distinct count in the same aggregation would make Spark triple every row.
    counterparty_counts = (
        posting_legs(postings)
        .groupBy("account_rk")
        .agg(
            *exprs(
                "count(DISTINCT nullif(other_account_rk, account_rk)) AS counterparties"
            )
        )
    )
    return activity.join(counterparty_counts, "account_rk")


def segment_accounts(postings: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return each account's features and ``segment``, using k-means on its four log-transformed counts.

    Segments are numbered from least to most active. Accounts with equal counts are grouped into one weighted
    point. Most accounts have similar, low counts, so the training set grows much more slowly than the ledger.
    """
    features = materialize(compute_account_features(postings))
    points = features.groupBy(*_COUNT_COLUMNS).agg(
        *exprs("count(1) AS accounts", f"array({', '.join(_FEATURES)}) AS point")
    )

    def build_distance_expr(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({feature} - {value:.9f}D, 2)"
            for feature, value in zip(_FEATURES, centroid)
        )

    centroids = sorted(
        _fit_centroids(points, num_segments),
        key=lambda centroid: (sum(centroid), *centroid),
    )
    candidates = ", ".join(
        f"struct({build_distance_expr(centroid)} AS d, {i} AS segment)"
        for i, centroid in enumerate(centroids)
    )
    return features.selectExpr(
        "*",
        (
            f"array_min(array({candidates})).segment AS segment"
            if centroids
            else "0 AS segment"
        ),
    )


def _fit_centroids(points: DataFrame, num_segments: int) -> list[Sequence[float]]:
    points, point_count = materialize_and_count(points)
    if point_count <= num_segments:
        return [row.point for row in points.collect()]
    with cache_with_deterministic_layout(
        points, _COUNT_COLUMNS, point_count
    ) as training_df:
        kmeans = KMeans(
            k=num_segments, weightCol="accounts", seed=_SEED, maxIter=40, tol=0.01
        )
        return kmeans.fit(
            training_df.withColumn("features", array_to_vector("point"))
        ).clusterCenters()
