"""Multivariate anomaly detection for trips."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, sqrt

from viatica.jobs import job
from viatica.operators.numbering import assign_dense_ids
from viatica.plans.dataset import TravelData
from viatica.plans.gold.facts import build_trip_facts
from viatica.runtime import materialize

# Measures used as model features. A signed log transform is applied to each.
_MEASURES = {
    "declared_cost": "valor_total",
    "duration": "coalesce(duracao_dias, 1)",
    "paid_less_declared": "net_paid - valor_total",
    "payments": "payments",
    "tickets": "tickets",
    "ticket_cost": "ticket_cost",
    "legs": "legs",
    "per_diems": "per_diems",
}
# The 99.9th percentile of the chi-squared distribution with one degree of freedom per measure.
_SQUARED_DISTANCE_THRESHOLD = 26.12
# Added to the diagonal to keep the covariance matrix invertible when measures are constant or collinear.
_MIN_VARIANCE = 0.05


def _fit_mahalanobis(train_df: DataFrame) -> tuple[Column, Column]:
    """Fit mean and covariance in one pass. Return the squared Mahalanobis distance and its top contributor's name."""
    names = list(_MEASURES)
    upper_indices = np.triu_indices(len(names))
    moments = train_df.selectExpr(
        *(f"coalesce(avg({name}), 0)" for name in names),
        *(f"coalesce(avg({names[i]} * {names[j]}), 0)" for i, j in zip(*upper_indices)),
    ).first()
    means = np.array(moments[: len(names)])
    second_moments = np.zeros((len(names), len(names)))
    second_moments[upper_indices] = second_moments.T[upper_indices] = moments[
        len(names) :
    ]
    precision = np.linalg.inv(
        second_moments - np.outer(means, means) + _MIN_VARIANCE * np.eye(len(names))
    )

    centred = [f"({name} - {mean}D)" for name, mean in zip(names, means)]
    terms = [
        f"{x_i} * ({' + '.join(f'{weight}D * {x_j}' for weight, x_j in zip(weights, centred))})"
        for x_i, weights in zip(centred, precision)
    ]
    term_structs = ", ".join(
        f"struct({term} AS size, '{name}' AS name)" for term, name in zip(terms, names)
    )
    return F.expr(f"greatest({' + '.join(terms)}, 0)"), F.expr(
        f"greatest({term_structs}).name"
    )


@job
def trip_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Rank all trips by a multivariate anomaly score over their costs, payments, tickets and legs.

    The score is the Mahalanobis distance from the mean, so cost is evaluated relative to the trip's duration and
    tickets. The model is refitted without the outliers found by the first fit, to prevent outlier masking.
    ``main_factor`` is the measure that contributes most to the score.
    """
    output_cols = ["id_viagem", "agency", "valor_total"]
    feature_exprs = [
        f"signum({expr}) * log1p(abs({expr})) AS {name}"
        for name, expr in _MEASURES.items()
    ]
    trips = materialize(
        build_trip_facts(TravelData(spark, source)).selectExpr(
            *output_cols, *feature_exprs
        ),
        "measures",
    )

    squared_distance, _ = _fit_mahalanobis(trips)
    squared_distance, main_factor = _fit_mahalanobis(
        trips.filter(squared_distance <= _SQUARED_DISTANCE_THRESHOLD)
    )
    scored = trips.select(
        *output_cols,
        sqrt(squared_distance).alias("anomaly_score"),
        main_factor.alias("main_factor"),
    )
    return assign_dense_ids(
        scored, "anomaly_rank", order=[desc("anomaly_score"), "id_viagem"]
    )
