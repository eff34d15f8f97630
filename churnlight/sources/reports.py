"""Read and write reports as human-readable CSV, or as Parquet for downstream processing."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from churnlight.session import run_concurrently

REPORT_FORMATS = ("csv", "parquet")
LINES_PER_FILE = 1_000_000
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_report(
    report: DataFrame, folder: str, name: str, file_format: str = "csv"
) -> None:
    """Write a report to ``<folder>/<name>.<format>``, preserving sort order across part files."""
    writer = report.write.format(file_format)
    if file_format == "csv":
        writer = writer.options(**CSV_OPTIONS, maxRecordsPerFile=LINES_PER_FILE)
    writer.save(f"{folder}/{name}.{file_format}")


def write_reports(
    spark: SparkSession, reports: Mapping[str, DataFrame], folder: str, file_format: str
) -> None:
    """Write independent reports concurrently."""
    run_concurrently(
        spark,
        [
            partial(write_report, df, folder, name, file_format)
            for name, df in reports.items()
        ],
    )


def read_report(
    spark: SparkSession, folder: str, name: str, file_format: str = "csv"
) -> DataFrame:
    """Read a saved report. CSV columns are read as strings."""
    reader = spark.read.format(file_format)
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS, multiLine=True)
    return reader.load(f"{folder}/{name}.{file_format}")
