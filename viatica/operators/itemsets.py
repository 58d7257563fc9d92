"""Mine frequent pairs and triples with the level-wise Apriori algorithm (Agrawal and Srikant, VLDB 1994).

Spark's FP-growth has no limit on itemset size, so a large recurring basket makes it enumerate an exponential
number of subsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    posexplode,
    sort_array,
)

from viatica.operators.joins import salted_join
from viatica.runtime import materialize


def _extend_itemsets(baskets: DataFrame) -> DataFrame:
    """Extend each row's sorted ``items`` with every pair of its sorted ``candidates``, which all sort after them."""
    return (
        baskets.select("*", posexplode("candidates").alias("position", "second_last"))
        .withColumn(
            "last",
            explode(F.slice("candidates", col("position") + 2, F.size("candidates"))),
        )
        .select(
            "basket",
            "weight",
            concat("items", array("second_last", "last")).alias("items"),
        )
    )


def frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int
) -> list[DataFrame]:
    """Return the ``items`` whose ``support`` is at least ``min_support``, as one DataFrame per size starting at 1.

    ``baskets`` has a unique ``basket``, its distinct ``items`` and a ``weight`` (its occurrence count). A candidate
    k-itemset is only generated from two frequent (k-1)-itemsets in the same basket that differ in their last item.
    """
    occurrences = baskets.select(
        "basket", "weight", explode("items").alias("item")
    ).selectExpr("basket", "weight", "array(item) AS items")
    itemsets_by_size = []
    for size in range(1, max_size + 1):
        support = occurrences.groupBy("items").agg(F.sum("weight").alias("support"))
        itemsets_by_size.append(
            materialize(support.filter(col("support") >= min_support), "itemsets")
        )
        if size < max_size:
            prefix_groups = (
                salted_join(
                    occurrences,
                    itemsets_by_size[-1].select("items"),
                    ["items"],
                    "left_semi",
                )
                .groupBy(
                    "basket", "weight", F.slice("items", 1, size - 1).alias("items")
                )
                .agg(
                    sort_array(collect_list(element_at("items", size))).alias(
                        "candidates"
                    )
                )
                .filter(F.size("candidates") > 1)
            )
            occurrences = _extend_itemsets(materialize(prefix_groups, "baskets"))
    return itemsets_by_size
