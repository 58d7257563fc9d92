"""Turn raw documents into packed training sequences: ``run(spark, sf_dir)``, or ``python corpus_pipeline.py run``.

``sf_dir`` is a directory containing the Parquet tables ``documents`` and ``benchmark``. Each stage consumes the full
output of the previous one, and every stage except the last preserves its input columns, including any extra ones.
Empty input produces empty output, and there is no limit on text length.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viatica.cli import build_parser, run_command
from viatica.llm.decontamination import drop_contaminated
from viatica.llm.encoding import tokenizer_file
from viatica.llm.jaccard_join import drop_near_duplicates
from viatica.llm.language_id import fit_languages, filter_by_language
from viatica.llm.packing import pack_documents
from viatica.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_LENGTH,
    read_table,
)
from viatica.llm.substring_dedup import remove_repeats
from viatica.runtime import freeing_shuffles, scratch_scope
from viatica.sinks.warehouse import Warehouse


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, contains no letters, or matches none of the languages labelled in ``lang``.

    Rows with a null ``lang`` are classified like any other. If no row is labelled, all rows are dropped.
    """
    return filter_by_language(docs, fit_languages(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ``doc_id`` (nulls last) in each group.

    Null and blank texts are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each passage of 20 or more words, and drop rows that become empty.

    ``n_chars`` is updated to match. Null, empty and shorter texts are left unchanged, even in duplicate rows.
    """
    return remove_repeats(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain ten consecutive words of a benchmark item, or the whole of a shorter item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, treating null text as empty. Return the sequence pieces with their token IDs."""
    return pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_LENGTH
    )


STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, target: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the stages in order and return the pieces of the packed sequences.

    Each stage's output is published as a Parquet table named after the stage, in the ``target`` warehouse (shared
    scratch space by default), and read back by the next stage. The stage's intermediate tables are then deleted.
    With ``resume``, an interrupted run continues after its last completed stage; this requires the same input
    directory, with unchanged tables.
    """
    warehouse = Warehouse(spark, target)
    docs = read_table(spark, sf_dir, "documents")
    previous_sf_dir = warehouse.properties.get("corpus") if resume else None
    if previous_sf_dir is None:
        for name, _ in STAGES:
            warehouse.drop(name)
        warehouse.commit(corpus=str(sf_dir))
    elif previous_sf_dir != str(sf_dir):
        raise ValueError(
            f"cannot resume on {sf_dir} a run that was started on {previous_sf_dir}"
        )

    for name, stage in STAGES:
        if name not in warehouse:
            with freeing_shuffles(spark), scratch_scope(spark):
                warehouse.publish(name, stage(spark, docs, sf_dir))
        docs = warehouse.read(name)
    return docs


def main(argv: Sequence[str] | None = None) -> int:
    return run_command(
        build_parser(
            "corpus_pipeline.py", "Prepare a training corpus.", {"run": run}
        ).parse_args(argv)
    )


if __name__ == "__main__":
    sys.exit(main())
