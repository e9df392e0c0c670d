"""Data quality checks that run on delivered log files before ingestion."""

from pyspark.sql import DataFrame, SparkSession

from ripplecast.queries.tables import Tables
from ripplecast.sources.log_files import (
    ParsedLines,
    check_delivery,
    deduplicate_log_lines,
)
from ripplecast.sources.versions import VersionedFolder


def validate_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write lines that are invalid for training to a quarantine table, and list them with their rejection reason."""
    lines = deduplicate_log_lines(Tables(spark, folder).read("log_lines"))
    with VersionedFolder.scratch(spark, "quarantine").new_version() as version:
        version.write("quarantine", ParsedLines(lines).bad)
    return version.read("quarantine").drop("line")


def find_missing_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each part file is present, still compressed or missing, with its duplicate line count."""
    return check_delivery(Tables(spark, folder).read("log_lines"))
