"""Traveller segmentation for travel policy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.feeds import CARD
from tripledger.functions.coding import FLIGHT_TYPE, is_ticket
from tripledger.runtime import checkpoint_reliably
from tripledger.sources.tables import typed_lines

# Clustering features: travel frequency, mode of transport and average ticket cost.
_FEATURES = ("ln(tickets)", "flight_share", "ln(mean_net)")


def compute_traveller_features(lines: DataFrame) -> DataFrame:
    """Compute each traveller's paid ticket count, share of flights and mean net amount."""
    tickets = {CARD: lines.filter(is_ticket(F.col("line_type")))}
    return (
        typed_lines(tickets, "traveller", "line_type", "net")
        .filter("traveller IS NOT NULL AND net > 0")
        .groupBy("traveller")
        .agg(
            F.expr("count(*) AS tickets"),
            F.expr(f"count_if(line_type = '{FLIGHT_TYPE}') / count(*) AS flight_share"),
            F.expr("double(sum(net) / count(*)) AS mean_net"),
        )
    )


def segment_travellers(
    lines: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster travellers with k-means on standardised features.

    Returns the output of `compute_traveller_features` with a 1-based ``segment`` column.
    """
    travellers = checkpoint_reliably(compute_traveller_features(lines))
    feature_stats = travellers.selectExpr(
        *[
            f"struct(avg({feature}) AS mean, stddev_pop({feature}) AS spread,"
            f" min({feature}) < max({feature}) AS varies)"
            for feature in _FEATURES
        ]
    ).first()
    scaled_features = [
        (F.expr(feature) - stats.mean) / stats.spread
        for feature, stats in zip(_FEATURES, feature_stats)
        if stats.varies
    ]
    if not scaled_features:
        return travellers.withColumn("segment", F.lit(1))
    feature_vectors = travellers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(feature_vectors)
    return model.transform(feature_vectors).selectExpr(
        *travellers.columns, "prediction + 1 AS segment"
    )
