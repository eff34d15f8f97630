"""Read the manually maintained data dictionary CSV stored alongside the configuration."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession

from churnlight.errors import ConfigError
from churnlight.sources.small import create_local_dataframe

DICTIONARY_SCHEMA = (
    "entry_no bigint, raw_var string, var_def_en string, var_def_de string"
)
FIELDS = ("raw_var", "var_def_en", "var_def_de")


def read_dictionary_file(spark: SparkSession, path: str) -> DataFrame:
    """Read entries numbered in file order. The header must include ``FIELDS``, ignoring case."""
    with open(path, encoding="utf-8-sig", newline="") as file:
        reader = csv.DictReader(file)
        reader.fieldnames = [name.strip().lower() for name in reader.fieldnames or []]
        if missing := [name for name in FIELDS if name not in reader.fieldnames]:
            raise ConfigError(
                f"The dictionary {path} lacks these columns: {', '.join(missing)}"
            )
        entries = [
            (entry_no, *map(entry.get, FIELDS))
            for entry_no, entry in enumerate(reader, 1)
        ]
    return create_local_dataframe(spark, entries, DICTIONARY_SCHEMA)
