"""Create and refresh catalog tables from SQL queries."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from churnlight.errors import ConfigError
from churnlight.functions.expressions import quoted
from churnlight.sources.tables import read_table, table_path, write_table
from churnlight.sources.versions import VersionedFolder

TABLE_PLACEHOLDER = re.compile(r"\{([A-Za-z_]\w*)\}")
OWNERSHIP_COMMENT = "Filled by churnlight"


def run_query_file(
    spark: SparkSession, query_file: str, table_dir: str | None
) -> DataFrame:
    """Run the SQL query in a text file and return the result.

    A ``{name}`` placeholder refers to the input table of that name. Other table names are resolved
    against the session catalog as usual.
    """
    query = Path(query_file).read_text(encoding="utf-8")
    tables = {
        name: read_table(spark, table_dir, name)
        for name in TABLE_PLACEHOLDER.findall(query)
    }
    return spark.sql(query, **tables)


def refresh_table(
    table_name: str, df: DataFrame, storage: VersionedFolder
) -> DataFrame:
    """Create a catalog table from ``df``, or fully refresh it if it exists.

    The data is written before the table location is updated, so the table is never empty during
    a refresh and keeps its previous contents if the query fails.
    """
    spark = df.sparkSession
    identifier = ".".join(map(quoted, table_name.split(".")))
    exists = spark.catalog.tableExists(identifier)
    if exists:
        _check_refreshable(identifier, df)
    with storage.publish() as folder:
        saved = write_table(df, folder, "rows")
    location = table_path(folder, "rows")
    if exists:
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {identifier} SET LOCATION '{escaped_location}'")
    else:
        spark.catalog.createTable(
            identifier, location, "parquet", saved.schema, OWNERSHIP_COMMENT
        )
    return spark.table(identifier)


def _check_refreshable(identifier: str, df: DataFrame) -> None:
    spark = df.sparkSession
    if spark.catalog.getTable(identifier).description != OWNERSHIP_COMMENT:
        raise ConfigError(
            f"{identifier} was not created by churnlight; choose another name"
        )
    columns = spark.table(identifier).dtypes
    if columns != df.dtypes:
        raise ConfigError(
            f"{identifier} has the columns {columns}, the query gives {df.dtypes}"
        )
