"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.comparing import assert_same_rows
from viatica.llm.encoding import tokenizer_file
from viatica.runtime import create_local_df
from viatica.statements import load_job_sql

BYTE_BPE, WORD_BPE, PIECES = map(
    tokenizer_file, ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "x",
    "1234 5678 !!!",
    "\x00 nul\x00 \x1c\x1f \x7f",
    "no break em　wide\u0085next    \n end \n",
    "İstanbul ΣΟΦΟΣ Straße ÀÉÎ é ́a",
    "日本語のテキスト 한국어 😀😀 \U0010fffd",
    "a  <|endoftext|> b<|startoftext|>  <s> </s> <unk> <0x41>",
    "it's  we'll\n\n\n  they'd\r\n;\r\r▁▁ ▁x ",
    "ab" * 400,
    " " * 700 + "x",
]
# Extra input columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "size",
    "start",
    "words",
    "label",
    "score",
    "found",
    "kept",
    "new_text",
    "_slice",
    "a.b",
]


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 10**6
) -> list[str]:
    return [f"w{rng.randrange(vocabulary):x}" for _ in range(num_words)]


def make_edge_case_rows(
    rng: random.Random, long_text_words: int = 30_000
) -> list[tuple[int | None, str | None]]:
    """Build rows covering edge-case texts, a very long text, a duplicate row, a null ID and the min and max IDs."""
    duplicate_row = (9001, " ".join(random_words(rng, 40)))
    return [
        *enumerate(EDGE_CASE_TEXTS, 8000),
        (9000, " ".join(random_words(rng, long_text_words))),
        duplicate_row,
        duplicate_row,
        (None, duplicate_row[1]),
        (-(2**63), "lowest id"),
        (2**63 - 1, "highest id"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("theirs").alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return with_conflicting_columns(create_local_df(spark, rows, schema))


def sort_by_id(rows: Iterable[Sequence]) -> list[Sequence]:
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))


def assert_matches_sql(
    spark: SparkSession, query: Callable[..., DataFrame], source: str
) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.register(name, pq.read_table(Path(source) / f"{name}.parquet"))
        assert_same_rows(
            query(spark, source), connection.sql(load_job_sql(query)).to_arrow_table()
        )
