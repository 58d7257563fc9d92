"""Jobs that inspect and validate ZIP deliveries without ingesting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from viatica.jobs import job
from viatica.plans.dataset import TravelData
from viatica.plans.raw.layer import archive_refusals, archive_verdicts
from viatica.runtime import materialize
from viatica.sinks.warehouse import Warehouse
from viatica.sources.archives import list_archive_entries, unpack_archives
from viatica.sources.deliveries import get_latest_valid_deliveries, file_names
from viatica.travel import TABLES

UNPACKED_FILES = "unpacked_files"
REJECTED_ARCHIVES = "refused_archives"


@job
def zip_audit(spark: SparkSession, source: str) -> DataFrame:
    """List every archive's entries, flagging paths that would escape the extraction directory (Zip Slip).

    A payload without a readable ZIP directory produces a single ``not_zip`` row at position 0.
    """
    return list_archive_entries(TravelData(spark, source).archives())


@job
def zip_expand(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Extract each intact archive to its own directory and list the required files with their SHA-256 checksums.

    ``unpacked_files`` holds every extracted file's path, and ``refused_archives`` holds the rejection reasons.
    Directories are content-addressed, so reruns only add missing files and a modified archive has no stale files.
    If an archive is removed from the source, its directory is dropped from the listing but not deleted.
    """
    warehouse = Warehouse(spark, target)
    extract_dir = warehouse.root.child("unpacked")
    results = materialize(
        unpack_archives(TravelData(spark, source).archives(), extract_dir), "unpacked"
    )
    is_rejected = isnotnull("fault")
    warehouse.replace_all(
        {
            UNPACKED_FILES: results.filter(~is_rejected).drop("fault"),
            REJECTED_ARCHIVES: results.filter(is_rejected).select(
                "delivery_id", col("fault").alias("verdict")
            ),
        }
    )
    warehouse.commit()
    required_files = warehouse.read(UNPACKED_FILES).filter(
        col("file_name").isin(file_names(TABLES))
    )
    return required_files.select("delivery_id", "file_name", "size_bytes", "sha256")


@job
def delivery_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each archive's validation result (``ok`` or the first failed check) and flag the current deliveries."""
    validation_results = materialize(
        archive_verdicts(TravelData(spark, source).archives()), "verdicts"
    )
    current_deliveries = get_latest_valid_deliveries(validation_results).select(
        "delivery_id", lit(True).alias("is_current")
    )
    return validation_results.join(current_deliveries, "delivery_id", "left").select(
        "delivery_id",
        "sender",
        "verdict",
        "file_name",
        isnotnull("is_current").alias("is_current"),
    )


@job
def refusal_notices(spark: SparkSession, source: str) -> DataFrame:
    """Report the file, table and details of the first error in each rejected archive, so its sender can fix it.

    The details are the unsafe entry name, the expected and actual headers, the offset of an undecodable byte, or the
    record number of a malformed record. Details that do not apply to the failed check are null.
    """
    return archive_refusals(TravelData(spark, source).archives())
