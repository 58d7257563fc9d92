"""An exact similarity join for strings within edit distance 2 that avoids comparing all pairs.

Each string is split into segments. Two edits affect at most two segments, so a similar string must contain all the
others (the partition filter of Li, Deng, Wang and Feng, PVLDB 2011). Each string is therefore indexed by signatures
that omit two segments, and probes for the signatures that a similar string of equal or shorter length could have.
Only strings that already match in most of their characters are compared.

Many strings can still share a signature, such as all names with the same surname. The omitted parts of two similar
strings are also similar, so deleting at most two characters from each makes them equal. A hot signature is
therefore split by these deletion variants, without losing any matching pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    when,
    xxhash64,
)

from viatica.operators.joins import salted_join
from viatica.runtime import materialize

MAX_EDITS = 2
_SEGMENTS = 6

# A mask holds the indices of the two omitted segments, then the change in each one's length caused by the edits.
_Mask = tuple[int, int, int, int]


def _lookup_masks() -> list[_Mask]:
    adjacent_deltas = [(delta, 0) for delta in range(MAX_EDITS + 1)]
    non_adjacent_deltas = [
        deltas for deltas in product((-1, 0, 1), repeat=2) if sum(deltas) >= 0
    ]
    return [
        (first, second, *deltas)
        for first, second in combinations(range(_SEGMENTS), 2)
        for deltas in (adjacent_deltas if second == first + 1 else non_adjacent_deltas)
    ]


def _signatures(
    df: DataFrame, keys: Sequence[str], text_col: str, masks: Sequence[_Mask]
) -> DataFrame:
    """Emit each row once per mask, with its omitted text and a hash of its keys and remaining segments."""

    def offset(segment: str) -> str:
        return f"int(_length * ({segment}) DIV {_SEGMENTS})"

    def substring(start: str, end: str, shift: str, delta: str = "0") -> str:
        return f"substr({text_col}, greatest({offset(start)} + {shift}, 0) + 1, {offset(end)} - {offset(start)} + {delta})"

    retained = [
        substring("0", "_first", "0"),
        substring("_first + 1", "_second", "_first_growth"),
        substring("_second + 1", str(_SEGMENTS), "_first_growth + _second_growth"),
    ]
    omitted = [substring("_first", "_first + 1", "0", "_first_growth")]
    omitted.append(
        substring("_second", "_second + 1", "_first_growth", "_second_growth")
    )
    masks_expr = f"inline(array({', '.join(f'struct{mask}' for mask in masks)}))"
    return (
        df.selectExpr(
            "*", f"{masks_expr} AS (_first, _second, _first_growth, _second_growth)"
        )
        .withColumn(
            "_length", expr(f"length({text_col}) - _first_growth - _second_growth")
        )
        .filter("_length >= 0")
        .withColumn(
            "signature",
            xxhash64(*keys, "_length", "_first", "_second", *map(expr, retained)),
        )
        .selectExpr(
            *keys, text_col, "signature", f"concat({', '.join(omitted)}) AS _left_out"
        )
    )


def _split_hot_signatures(
    signatures: DataFrame, hot_signatures: DataFrame
) -> DataFrame:
    """Split each hot signature into one signature per way of deleting up to two characters from the omitted text."""
    flagged = salted_join(
        signatures,
        hot_signatures.withColumn("_is_crowded", lit(True)),
        ["signature"],
        "left",
    )
    # Deleting at the position just past the end is a no-op.
    deletions = """flatten(transform(sequence(1, length(_left_out) + 1), i ->
        transform(sequence(i + 1, length(_left_out) + 2), j ->
            concat(left(_left_out, i - 1), substr(_left_out, i + 1, j - i - 1), substr(_left_out, j + 1)))))"""
    variant = explode(
        when(col("_is_crowded"), array_distinct(expr(deletions))).otherwise(lit([""]))
    )
    refined = flagged.withColumn("_remainder", variant).withColumn(
        "signature", xxhash64("signature", "_remainder")
    )
    return refined.drop("_left_out", "_is_crowded", "_remainder")


def find_candidate_pairs(
    df: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return candidate pairs as ``keys``, ``shorter`` and ``longer``, with one row per shared signature."""
    df = materialize(df.select(*keys, text_col).distinct(), "texts")
    index = _signatures(
        df,
        keys,
        text_col,
        [(*segments, 0, 0) for segments in combinations(range(_SEGMENTS), 2)],
    )
    probes = _signatures(df, keys, text_col, _lookup_masks())
    # Splitting is worthwhile once a string has more candidates to compare than it has deletion variants.
    num_variants = F.pow(F.max(length("_left_out")) + 2, 2) / 2
    signature_flags = index.groupBy("signature").agg(
        (count("*") > num_variants).alias("is_crowded")
    )
    hot_signatures = materialize(
        signature_flags.filter("is_crowded").select("signature"), "crowds"
    )
    index = _split_hot_signatures(index, hot_signatures)
    probes = _split_hot_signatures(probes, hot_signatures)
    # Spark's size estimate ignores the row explosion from the masks, so it would broadcast a far too large side.
    return (
        index.withColumnRenamed(text_col, "shorter")
        .hint("merge")
        .join(probes.withColumnRenamed(text_col, "longer"), ["signature", *keys])
        .filter("shorter != longer")
        .drop("signature")
    )


def find_similar_pairs(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Return distinct string pairs 1-2 edits apart with equal non-null keys, as ``keys``, ``source`` and ``target``."""
    return (
        find_candidate_pairs(df, keys, text_col)
        .filter(levenshtein("shorter", "longer", MAX_EDITS) >= 0)
        .selectExpr(
            *keys,
            "least(shorter, longer) AS source",
            "greatest(shorter, longer) AS target",
        )
        .distinct()
    )
