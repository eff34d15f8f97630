"""Read and write Parquet tables by path, or read tables from the session catalog."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlight.session import run_concurrently
from churnlight.sources.files import HadoopFileSystem


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    folder: str | None,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, or the catalog table ``name`` if ``folder`` is None.

    Passing ``schema`` avoids a schema inference job.
    """
    if folder is None:
        return spark.table(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(folder, name))


def write_table(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a new Parquet table to a folder and read it back."""
    frame.write.parquet(table_path(folder, name))
    return read_table(frame.sparkSession, folder, name, frame.schema)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write independent tables concurrently and read them back."""
    writes = [partial(write_table, df, folder, name) for name, df in tables.items()]
    return dict(zip(tables, run_concurrently(spark, writes)))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a Parquet table as a stream that processes each existing or new file once."""
    path = table_path(folder, name)
    if HadoopFileSystem(spark).is_file(path):
        # The streaming file source needs a folder or a glob, so express a single file as a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def row_position(name: str) -> Column:
    """Build a (file hash, row index) key that distinguishes even duplicate rows in table ``name``.

    The key requires no shuffle and is independent of input splits and the table's location.
    """
    relative_path = F.substring_index("_metadata.file_path", table_path("", name), -1)
    return F.struct(
        F.xxhash64(relative_path).alias("file"), F.col("_metadata.row_index")
    )


def has_row_positions(df: DataFrame) -> bool:
    """Check for ``_metadata.row_index``, exposed by Parquet scans but not views or connectors."""
    attrs = df._jdf.queryExecution().analyzed().metadataOutput()
    return any(
        "row_index" in attrs.apply(i).dataType().sql() for i in range(attrs.size())
    )
