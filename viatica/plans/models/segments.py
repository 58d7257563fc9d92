"""Traveller segmentation using k-means clustering."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, expr, get, isnotnull, lit

from viatica.jobs import job
from viatica.plans.dataset import TravelData
from viatica.plans.gold.spend import trip_aggregations
from viatica.plans.models.results import warn_if_unconverged
from viatica.runtime import materialize
from viatica.travel import is_urgent

# Traveller features before standardisation. Segments are numbered in order of the first feature.
_FEATURE_EXPRESSIONS = [
    "log1p(greatest(total_spend, 0))",
    "ln(trips)",
    "log1p(greatest(total_days, 0))",
    "urgent_share",
]
# Restart k-means, up to the attempt limit, if within-cluster variance exceeds this fraction of the total.
_ACCEPTABLE_VARIANCE = 0.35


def _fit_kmeans(
    features_df: DataFrame,
    segments: int,
    total_variance: float,
    attempts: int,
    max_iterations: int,
) -> KMeansModel:
    def compute_loss(model: KMeansModel) -> tuple[int, float]:
        return (
            segments - np.count_nonzero(model.summary.clusterSizes),
            model.summary.trainingCost / total_variance,
        )

    models = []
    for seed in range(attempts):
        models.append(
            KMeans(k=segments, seed=seed, maxIter=max_iterations, tol=0.02).fit(
                features_df
            )
        )
        if compute_loss(models[-1]) <= (0, _ACCEPTABLE_VARIANCE):
            break
    best_model = min(models, key=compute_loss)
    warn_if_unconverged(
        "traveller_segments", best_model.summary.numIter, max_iterations
    )
    return best_model


@job
def traveller_segments(
    spark: SparkSession,
    source: str,
    segments: int = 5,
    attempts: int = 4,
    max_iterations: int = 40,
) -> DataFrame:
    """Cluster travellers by trip count, days travelled, total spend and share of urgent trips.

    Segments are numbered from 1 in ascending order of spend.
    """
    trips = TravelData(spark, source).trips().filter(isnotnull("traveller"))
    urgent_share = avg(is_urgent().cast("int")).alias("urgent_share")
    travellers = materialize(
        trips.groupBy("traveller").agg(*trip_aggregations(), urgent_share), "travellers"
    )

    stats_exprs = [
        f"struct(avg({c}), if(min({c}) < max({c}), stddev_pop({c}), 0))"
        for c in _FEATURE_EXPRESSIONS
    ]
    count, *feature_stats = travellers.selectExpr("count(*)", *stats_exprs).first()
    scaled_features = [
        (expr(c) - mean) / stddev
        for c, (mean, stddev) in zip(_FEATURE_EXPRESSIONS, feature_stats)
        if stddev
    ]
    if not scaled_features:
        return travellers.withColumn("segment", lit(1))

    features_df = travellers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = _fit_kmeans(
        features_df, segments, count * len(scaled_features), attempts, max_iterations
    )
    segment_ids = (
        np.argsort(np.argsort([centroid[0] for centroid in model.clusterCenters()])) + 1
    )
    segment = get(lit(segment_ids.tolist()), "prediction").alias("segment")
    return model.transform(features_df).select(*travellers.columns, segment)
