"""Helpers for reading runtime metrics from an executed query plan."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _nodes(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        children = [node.plan()]
    else:
        children = [node.children().apply(i) for i in range(node.children().size())]
    for child in children:
        yield from _nodes(child)


def collect_plan_metric(df: DataFrame, node_name: str, metric: str) -> list[int]:
    """Execute ``df`` and return the value of ``metric`` for each plan node named ``node_name``."""
    df.collect()
    nodes = _nodes(df._jdf.queryExecution().executedPlan())
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == node_name
    ]
