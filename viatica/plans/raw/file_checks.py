"""Jobs that run individual validation checks on landed files, to give senders detailed error reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    count_if,
    equal_null,
    forall,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zip_with,
)

from viatica.functions import cp1252, delimited
from viatica.jobs import job
from viatica.plans.dataset import TravelData
from viatica.runtime import repartition_small_input
from viatica.sources.blocks import join_blocks_to_owners, read_file_blocks, stage_blocks
from viatica.sources.deliveries import (
    block_fault,
    extract_data_records,
    file_names,
    value_by_file_name,
)
from viatica.sources.files import file_size
from viatica.sources.verdicts import BAD_ENCODING, MALFORMED
from viatica.travel import TABLES


def _read_required_blocks(spark: SparkSession, source: str) -> DataFrame:
    required_names = file_names(TABLES)
    files = (
        TravelData(spark, source)
        .landed_files()
        .filter(col("file_name").isin(required_names))
    )
    return read_file_blocks(files, ["file_id"], required_names)


def _get_valid_file_records(blocks: DataFrame, reject_condition: Column) -> DataFrame:
    """Return the data records of files in which no block's ``fault`` matches ``reject_condition``."""
    checked_blocks = stage_blocks(blocks).withColumn("fault", block_fault(TABLES))
    file_stats = checked_blocks.groupBy("file_id").agg(
        F.max("first_record").alias("last_record"),
        count_if(reject_condition).alias("faults"),
    )
    valid_files = file_stats.filter("faults = 0").drop("faults")
    records = extract_data_records(
        join_blocks_to_owners(checked_blocks, valid_files, "file_id"),
        ["file_id", "file_name"],
    )
    return records.withColumns(
        {
            "table_name": value_by_file_name(TABLES, lambda spec: spec.raw_table),
            "width": value_by_file_name(TABLES, lambda spec: len(spec.fields)),
            "fields": delimited.fields(col("record")),
        }
    )


@job
def manifest_check(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each required file in each folder is ``ok``, ``empty`` or ``missing``.

    Files must be at the top level of the folder and match the name exactly. Extra files are ignored.
    """
    files = TravelData(spark, source).landed_files()
    required_names = file_names(TABLES)

    def build_manifest_entry(file_name: str) -> Column:
        size = F.max(when(col("file_name") == file_name, file_size(files)))
        status = when(size.isNull(), "missing").when(size == 0, "empty").otherwise("ok")
        return struct(
            lit(file_name).alias("file_name"),
            status.alias("status"),
            size.alias("size_bytes"),
        )

    folders = files.groupBy("folder_id").agg(
        array(*map(build_manifest_entry, required_names)).alias("entries")
    )
    is_complete = forall("entries", lambda entry: entry.status == "ok")
    return folders.select(
        "folder_id", inline("entries"), is_complete.alias("folder_complete")
    )


@job
def cp1252_decode(spark: SparkSession, source: str) -> DataFrame:
    """Decode each landed file as cp1252, or report the count and first offset of its undefined bytes."""
    return repartition_small_input(
        TravelData(spark, source).landed_files().select("file_id", "payload")
    ).select(
        "file_id",
        cp1252.undefined_byte_count("payload").alias("undefined_bytes"),
        cp1252.first_undefined_offset("payload").alias("first_bad_offset"),
        cp1252.decode("payload").alias("decoded"),
    )


@job
def header_check(spark: SparkSession, source: str) -> DataFrame:
    """Compare each decodable required file's header with the expected header and report the differences.

    The comparison is sensitive to order, case, accents and spaces.
    """
    # Yields the header for the first block, an empty array for later blocks, and null if decoding failed.
    first_block_text = when(col("first_record") == 0, col("text"))
    actual_header = when(
        ~col("fault").eqNullSafe(BAD_ENCODING), delimited.header(first_block_text)
    )
    headers = (
        _read_required_blocks(spark, source)
        .select("file_id", "file_name", actual_header.alias("found"))
        .groupBy("file_id", "file_name")
        .agg(
            F.max("found").alias("found"),
            count_if(isnull("found")).alias("undecodable"),
        )
        .filter("undecodable = 0")
        .withColumn("expected", value_by_file_name(TABLES, lambda spec: spec.headers))
    )
    mismatch_position = array_position(zip_with("found", "expected", equal_null), False)
    return headers.select(
        "file_id",
        "file_name",
        "found",
        (mismatch_position == 0).alias("ok"),
        when(mismatch_position > 0, mismatch_position.cast("int")).alias(
            "first_difference"
        ),
        array_except("expected", "found").alias("missing"),
        array_except("found", "expected").alias("unexpected"),
    )


@job
def csv_raw_scan(spark: SparkSession, source: str) -> DataFrame:
    """Read each valid required file as raw strings, returning one row per data record.

    Values are not trimmed or converted to null. Short records are padded with empty strings.
    """
    records = _get_valid_file_records(
        _read_required_blocks(spark, source), isnotnull("fault")
    )
    padded_fields = delimited.pad_fields(col("fields"), col("width"))
    return records.select(
        "file_id", "table_name", "record_number", padded_fields.alias("fields")
    )


@job
def malformed_records(spark: SparkSession, source: str) -> DataFrame:
    """List the malformed records in files that have a valid encoding and header.

    Too many fields or an unclosed quote is ``fatal`` to a load. Too few fields is not.
    """
    records = _get_valid_file_records(
        _read_required_blocks(spark, source), col("fault") != MALFORMED
    )
    has_unclosed_quote = delimited.has_unclosed_quote(col("record"))
    field_count = F.size("fields")
    expected_count = col("width")
    reason = (
        when(has_unclosed_quote, "unclosed_quote")
        .when(field_count > expected_count, "too_many_fields")
        .otherwise("too_few_fields")
    )
    return records.filter(has_unclosed_quote | (field_count != expected_count)).select(
        "file_id",
        "table_name",
        "record_number",
        field_count.alias("field_count"),
        reason.alias("reason"),
        (has_unclosed_quote | (field_count > expected_count)).alias("fatal"),
    )
