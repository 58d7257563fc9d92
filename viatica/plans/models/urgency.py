"""Trip urgency classification."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
)

from viatica.functions.measures import ratio
from viatica.jobs import job
from viatica.operators.windows import with_window_columns, running_sum
from viatica.plans.dataset import TravelData
from viatica.plans.models.results import publish_predictions, warn_if_unconverged
from viatica.runtime import materialize
from viatica.sinks.warehouse import Warehouse
from viatica.travel import NOT_URGENT, URGENT, is_urgent, purpose_terms

URGENCY_SCORES = "urgency_scores"

_FEATURES = 2**16
_REG_PARAM = 0.02


def area_under_curve(scored: DataFrame) -> DataFrame:
    """Return one row with the exact ROC ``auc``. Urgent trips are the positive class, and ties count as 0.5."""
    class_counts = scored.groupBy("probability").agg(
        count_if("urgent").alias("urgent"), count_if(~col("urgent")).alias("ordinary")
    )
    cumulative_counts = with_window_columns(
        class_counts, [], ["probability"], ordinary_so_far=running_sum("ordinary")
    )
    u_statistic = expr("sum(urgent * (ordinary_so_far - ordinary / 2))")
    return cumulative_counts.agg(
        ratio(u_statistic, F.sum("urgent").cast("double") * F.sum("ordinary")).alias(
            "auc"
        )
    )


@job
def urgency_classifier(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    train_before: str = "2025-06-01",
    max_iterations: int = 60,
) -> DataFrame:
    """Train on trips starting before ``train_before`` and predict the probability that each later trip is urgent.

    The model is a logistic regression on purpose terms, agency and job title. Urgent trips with a low predicted
    probability are candidates for review. ``urgency_scores_metrics`` holds the area under the ROC curve.
    """
    categorical_tokens = array(
        *(concat_ws("=", lit(name), name) for name in ("agency", "cargo"))
    )
    tokens = coalesce(concat(purpose_terms(), categorical_tokens), categorical_tokens)
    trips = (
        TravelData(spark, source)
        .trips()
        .filter(
            isnotnull("data_inicio") & col("viagem_urgente").isin(URGENT, NOT_URGENT)
        )
        .select(
            "id_viagem",
            "data_inicio",
            is_urgent().alias("urgent"),
            tokens.alias("tokens"),
        )
    )
    trips = materialize(trips, "trips")
    is_training = col("data_inicio") < train_before
    train_df = trips.filter(is_training)
    test_df = trips.filter(~is_training)

    train_count, urgent_count = train_df.agg(count("*"), count_if("urgent")).first()
    if 0 < urgent_count < train_count:
        hasher = HashingTF(
            inputCol="tokens", outputCol="features", numFeatures=_FEATURES, binary=True
        )
        pipeline = Pipeline(
            stages=[
                hasher,
                LogisticRegression(
                    regParam=_REG_PARAM, maxIter=max_iterations, tol=1e-4
                ),
            ]
        )
        model = pipeline.fit(train_df.withColumn("label", col("urgent").cast("double")))
        warn_if_unconverged(
            "urgency_classifier",
            model.stages[-1].summary.totalIterations,
            max_iterations,
        )
        test_df = model.transform(test_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((urgent_count + 1) / (train_count + 2))
    scored = test_df.select("id_viagem", "urgent", probability.alias("probability"))
    return publish_predictions(
        Warehouse(spark, target), URGENCY_SCORES, scored, area_under_curve
    )
