"""Queries that run each corpus operator on a full table in a Parquet directory and return compact, auditable results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from viatica.llm.decontamination import find_contamination
from viatica.llm.embedding_dedup import find_near_duplicate_vectors
from viatica.llm.encoding import tokenizer_file
from viatica.llm.jaccard_join import find_near_duplicates
from viatica.llm.language_id import fit_languages, identify_languages
from viatica.llm.packing import pack_documents
from viatica.llm.substring_dedup import find_repeats
from viatica.llm.token_counts import count_tokens
from viatica.llm.token_files import read_token_files, write_token_files
from viatica.llm.toxicity import fit_toxicity, score_toxicity
from viatica.llm.warc import (
    PAGE_ID_HEADER,
    REFERS_TO_PAGE_ID_HEADER,
    read_warc,
    write_warc,
)
from viatica.runtime import scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SEQUENCE_LENGTH = 2048
CONTEXT_LIMIT = 4096


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a toxicity model on the severity ratings in ``labels`` and score every document."""
    docs = read_table(spark, source, "documents")
    return score_toxicity(
        docs, fit_toxicity(docs, read_table(spark, source, "labels"))
    ).drop("probabilities")


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and the CRC-32 of its token IDs."""
    docs = read_table(spark, source, "documents")
    pieces = pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_LENGTH
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_file_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents to scratch token files and return the rows read back, with a CRC-32 of the token IDs."""
    output_dir = scratch_path(spark, "token-files")
    write_token_files(
        read_table(spark, source, "documents"),
        output_dir,
        tokenizer_file("byte_bpe_50k.json"),
        end_id=0,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's overlap with ``benchmark``: matched word and item counts, and a digest of the item IDs."""
    contamination = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def embedding_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9, keeping one representative per group."""
    return find_near_duplicate_vectors(read_table(spark, source, "embeddings"))


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language with a model trained on a 75% split. The rest are flagged ``held_out``."""
    docs = read_table(spark, source, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return find_near_duplicates(read_table(spark, source, "documents"))


def repeat_removal_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the words removed per document in duplicate spans of 20+ words, with a digest of the remaining text."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\t-\r][ \t-\r]*+| [ \t-\r]++", " ")
    )
    deduplicated = find_repeats(read_table(spark, source, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write all pages to scratch WARC files, using revisit records for duplicate payloads, and read them back."""
    output_dir = scratch_path(spark, "warc")
    write_warc(read_table(spark, source, "pages"), output_dir)
    page_id, refers_to = (
        col("headers")[name.lower()].cast("bigint")
        for name in (PAGE_ID_HEADER, REFERS_TO_PAGE_ID_HEADER)
    )
    return read_warc(spark, output_dir).select(
        page_id.alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context limit."""
    counts = count_tokens(
        read_table(spark, source, "documents"), tokenizer_file("piece_bpe_32k.model")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)
