"""Streaming ingestion of CSV deliveries into an extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from churnlight.sources import deliveries
from churnlight.streaming.base import StreamJob


class StreamingExtract(StreamJob):
    """Validates and parses a stream of lines (``file_name``, ``is_header``, ``line_text``).

    All lines are written to a single file sink partitioned by status, so the valid records,
    quarantined lines and line counts are committed atomically and stay consistent.
    """

    def __init__(self, lines: DataFrame, schema: StructType, folder: str):
        super().__init__(deliveries.parse_lines(lines, schema), folder)
        self._path = f"{folder}/lines"

    def writer(self) -> DataStreamWriter:
        sink = self.stream.writeStream.format("parquet").option("path", self._path)
        return sink.partitionBy("status")

    def rows(self) -> DataFrame:
        """Return the valid typed records ingested so far."""
        return deliveries.get_valid_records(self._lines())

    def quarantine(self) -> DataFrame:
        """Return the lines quarantined so far, with their source file names."""
        return deliveries.get_quarantined_lines(self._lines())

    def tally(self, **conditions: Column) -> DataFrame:
        """Count each file's ingested lines by status, plus valid lines matching each condition."""
        return deliveries.line_tally(self._lines(), **conditions)

    def _lines(self) -> DataFrame:
        return self.spark.read.schema(self.stream.schema).parquet(self._path)
