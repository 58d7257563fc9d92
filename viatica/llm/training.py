"""Size-limited sampling and L-BFGS optimization for training classifiers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, pmod, xxhash64

from viatica.runtime import create_local_df, materialize

_SAMPLE_HASH_RANGE = 2**53
_LBFGS_HISTORY_SIZE = 10


def balanced_sample(
    df: DataFrame, key_column: str, value: Column, max_rows: int
) -> DataFrame:
    """Materialize a class-balanced sample of at most ``max_rows`` rows with a non-null ``label``.

    Rows are sampled by a hash of ``key_column``, so the sample is deduplicated and independent of partitioning.
    The result includes ``label``, ``value`` and ``weight``, the number of input rows each sampled row represents.
    """
    counts_df = (
        df.filter(isnotnull("label"))
        .groupBy("label")
        .agg(F.count("*").cast("double").alias("weight"))
    )
    label_counts = counts_df.take(max_rows + 1)
    if len(label_counts) > max_rows:
        raise ValueError(f"a sample of {max_rows} rows cannot hold every label")
    weights = [
        (label, max(1.0, count * len(label_counts) / max_rows))
        for label, count in label_counts
    ]
    sample_df = (
        df.join(
            broadcast(create_local_df(df.sparkSession, weights, counts_df.schema)),
            "label",
        )
        .withColumn(
            "draw", pmod(xxhash64(key_column), lit(_SAMPLE_HASH_RANGE)) * col("weight")
        )
        .filter(col("draw") < _SAMPLE_HASH_RANGE)
        .dropDuplicates(["draw", "label"])
        .select("draw", "label", "weight", value.alias("value"))
    )
    return materialize(sample_df.orderBy("draw", "label").limit(max_rows), "sample")


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` returns a loss (possibly infinite) and its gradient."""
    params = initial_params
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        step = -_inverse_hessian_times(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
            if np.abs(step).max() < 1e-12:
                return params
        if (grad_diff := trial[1] - gradient) @ step > 1e-12:
            history.append((step, grad_diff))
        converged = loss - trial[0] <= 1e-7 * abs(loss)
        params, (loss, gradient) = params + step, trial
        if converged:
            break
    return params


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result


def logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
