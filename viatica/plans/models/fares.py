"""Ticket fare prediction."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    datediff,
    exp,
    floor,
    greatest,
    least,
    lit,
    ln,
    sqrt,
    when,
)

from viatica.jobs import job
from viatica.plans.dataset import TravelData
from viatica.plans.models.results import publish_predictions, warn_if_unconverged
from viatica.runtime import materialize
from viatica.sinks.warehouse import Warehouse
from viatica.travel import ROUTE_COLUMNS, TICKETS

FARE_PREDICTIONS = "fare_predictions"

# Feature hashing keeps the model size fixed regardless of the number of routes.
_NUM_FEATURES = 2**17
# L2 regularisation strength, expressed as a pseudo-count of tickets with zero effect.
_PRIOR_TICKETS = 1.0
_LOWEST_FARE, _HIGHEST_FARE = 0.01, 1e8


def _fare_features() -> dict[str, Column]:
    """Return the categorical fare features, from coarse to fine. None is derived from a monetary amount."""

    def concat_key(*cols: Column | str) -> Column:
        return concat_ws("|", *cols)

    def undirected_route_key(origin: Column, destination: Column) -> Column:
        return concat_key(least(origin, destination), greatest(origin, destination))

    origin, destination = (
        coalesce(f"uf_{endpoint}_ida", f"pais_{endpoint}_ida")
        for endpoint in ("origem", "destino")
    )
    is_international = col("pais_origem_ida") != col("pais_destino_ida")
    route_scope = (
        when(is_international, "abroad")
        .when(origin == destination, "in state")
        .otherwise("across states")
    )
    lead_days = datediff("data_inicio", "data_emissao")
    return {
        "mode": concat_key("meio_transporte"),
        "reach": route_scope,
        "mode_and_reach": concat_key("meio_transporte", route_scope),
        "mode_and_lead": concat_key(
            "meio_transporte",
            when(lead_days >= 0, least(floor(sqrt(lead_days)), lit(7))),
        ),
        "regions": undirected_route_key(origin, destination),
        "cities": undirected_route_key(
            concat_key(origin, "cidade_origem_ida"),
            concat_key(destination, "cidade_destino_ida"),
        ),
    }


@job
def fare_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    train_before: str = "2025-05-01",
    max_iterations: int = 60,
) -> DataFrame:
    """Train on tickets issued before ``train_before`` and predict fares for those issued on or after it.

    A ridge regression models log fare from transport mode, route scope, booking lead time and route. Rare or
    unseen routes fall back on region-level features. ``fare_predictions_metrics`` holds the mean absolute log
    error for the model and a geometric mean baseline.
    """
    output_cols = ["id_viagem", *ROUTE_COLUMNS, "data_emissao", "valor_passagem"]
    features = _fare_features()
    tickets = (
        TravelData(spark, source)
        .details(TICKETS, "data_inicio")
        .filter("data_emissao IS NOT NULL AND valor_passagem > 0")
        .withColumns(features | {"label": ln("valor_passagem")})
    )
    tickets = materialize(tickets.select(*output_cols, *features, "label"), "tickets")
    is_training = col("data_emissao") < train_before
    train_df = tickets.filter(is_training)
    test_df = tickets.filter(~is_training)

    train_count, label_mean, has_variance = train_df.selectExpr(
        "count(*)", "coalesce(avg(label), 0)", "min(label) < max(label)"
    ).first()
    if has_variance:
        hasher = FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=_NUM_FEATURES
        )
        ridge = LinearRegression(
            regParam=_PRIOR_TICKETS / train_count, standardization=False, tol=1e-4
        )
        model = Pipeline(stages=[hasher, ridge.setMaxIter(max_iterations)]).fit(
            train_df
        )
        warn_if_unconverged(
            "fare_model", model.stages[-1].summary.totalIterations, max_iterations
        )
        test_df = model.transform(test_df)
    else:
        test_df = test_df.withColumn("prediction", lit(label_mean))
    log_fare = least(
        greatest("prediction", lit(math.log(_LOWEST_FARE))),
        lit(math.log(_HIGHEST_FARE)),
    )

    def evaluate(predictions_df: DataFrame) -> DataFrame:
        actual = ln("valor_passagem")
        return predictions_df.agg(
            lit(train_count).alias("training_rows"),
            avg(F.abs(ln("predicted_fare") - actual)).alias("model_error"),
            avg(F.abs(label_mean - actual)).alias("baseline_error"),
        )

    predictions = test_df.select(*output_cols, exp(log_fare).alias("predicted_fare"))
    return publish_predictions(
        Warehouse(spark, target), FARE_PREDICTIONS, predictions, evaluate
    )
