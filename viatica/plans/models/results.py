"""Helpers for publishing model predictions and evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from viatica.sinks.warehouse import Warehouse

_log = logging.getLogger(__name__)


def metrics_table_name(table_name: str) -> str:
    return f"{table_name}_metrics"


def warn_if_unconverged(model_name: str, iterations: int, max_iterations: int) -> None:
    if iterations >= max_iterations:
        _log.warning(
            "%s stopped after max_iterations = %d without having converged",
            model_name,
            max_iterations,
        )


def publish_predictions(
    warehouse: Warehouse,
    table_name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Publish the predictions to ``table_name`` and the single-row result of ``evaluate`` to ``<table_name>_metrics``."""
    warehouse.replace(table_name, predictions)
    metrics = warehouse.publish(
        metrics_table_name(table_name), evaluate(warehouse.read(table_name))
    )
    if _log.isEnabledFor(logging.INFO):
        _log.info("%s: %s", table_name, metrics.first().asDict())
    return warehouse.read(table_name)
