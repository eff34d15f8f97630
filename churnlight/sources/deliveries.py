"""Parse CSV deliveries into typed records and quarantine malformed lines.

Spark's CSV reader silently repairs stray quotes and drops blank lines, so it cannot account for
every input line. This module reads the files as text and validates each line strictly: fields are
comma-separated and may be double-quoted, with embedded quotes escaped by doubling.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlight.functions.expressions import isolate_codegen
from churnlight.functions.parsing import parse_as
from churnlight.session import get_task_slots

KEPT = "kept"
SKIPPED = "skipped"
QUARANTINED = "quarantined"
# Columns that identify a file: the name of its delivery and its own path.
FILE = ("file_name", "file_path")

# Field values that are parsed as null.
NULL_MARKS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
MIN_PART_LINES, MAX_PART_LINES = 50_000, 1_000_000


def read_delivered_lines(
    spark: SparkSession, path: str, line_break: str | None = None
) -> DataFrame:
    """Read all files at ``path`` into the ``FILE`` columns, ``is_header`` and ``line_text``.

    A delivery is a single file, or a ``file_name=<name>`` partition whose part files each start
    with the header. If ``line_break`` is not set, lines are split on LF, CR or CRLF.
    """
    lines = spark.read.text(path, lineSep=line_break)
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    if "file_name" in lines.columns:
        lines = spark.read.schema("value string, file_name string").text(
            path, lineSep=line_break
        )
        file_name = F.col("file_name")
    offset = F.col("_metadata.file_block_start")
    is_block_start = F.arrow_udf(_mark_block_starts, "boolean").asNondeterministic()
    is_header = is_block_start(F.xxhash64("_metadata.file_path", offset)) & (
        offset == 0
    )
    return lines.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_path"),
        is_header.alias("is_header"),
        F.col("value").alias("line_text"),
    )


def _mark_block_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag the first row of each file block, avoiding the full shuffle of a window function."""
    previous_id = None
    for batch in batches:
        ids = batch.to_numpy()
        yield pa.array(np.concatenate([[ids[0] != previous_id], ids[1:] != ids[:-1]]))
        previous_id = ids[-1]


def parse_landing_table(table: DataFrame) -> DataFrame:
    """Select a landing table's lines, flagging line 1 of each ``file_name`` as the header."""
    return table.select(
        "file_name", (F.col("line_no") == 1).alias("is_header"), "line_text"
    )


def restore_files(table: DataFrame, header: str, path: str) -> None:
    """Write a landing table back out as CSV deliveries with LF line endings.

    Large deliveries are split into part files so that no single task writes an entire one. Each
    part starts with ``header``, which replaces the original header. Duplicate header rows are
    written as empty lines so that they are counted as skipped.
    """
    target_lines = table.count() // (4 * get_task_slots(table.sparkSession))
    lines_per_part = min(max(target_lines, MIN_PART_LINES), MAX_PART_LINES)
    part = F.floor(F.col("line_no") / lines_per_part).alias("part")
    is_header = F.col("line_no").eqNullSafe(1)
    lines = table.select("file_name", part, "line_no", "line_text")
    parts = lines.groupBy("file_name", "part").agg(
        F.count_if(is_header).alias("n_headers")
    )
    header_text = F.concat(F.lit(header), F.repeat(F.lit("\n"), F.col("n_headers") - 1))
    headers = parts.select("file_name", "part", F.lit(1).alias("line_no"), header_text)
    (
        lines.filter(~is_header)
        .union(headers)
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", ~is_header, "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .text(path, lineSep="\n")
    )


def parse_headers(lines: DataFrame, schema: StructType) -> DataFrame:
    """Match each file's header against the schema.

    Returns one row per ``FILE`` with the field count (``n_fields``), the index of each schema
    column (``positions``) and the missing columns (``lacks``). Names must match exactly, and a
    name that is duplicated in the header counts as missing.
    """
    names = F.col("names")
    expected = F.lit(schema.names)

    def is_missing(name: Column) -> Column:
        return F.size(F.array_remove(names, name)) != F.size(names) - 1

    headers = lines.filter("is_header").withColumn(
        "names", _split_fields(F.col("line_text"))
    )
    return headers.select(
        *FILE,
        F.size(names).alias("n_fields"),
        F.transform(expected, lambda name: F.array_position(names, name) - 1).alias(
            "positions"
        ),
        F.filter(expected, is_missing).alias("lacks"),
    )


def refused_deliveries(headers: DataFrame) -> DataFrame:
    """Return the ``file_name`` and missing columns (``lacks``) of each rejected delivery."""
    return headers.filter(F.size("lacks") > 0).select("file_name", "lacks").distinct()


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate and parse each line into ``file_name``, ``status``, ``record`` and ``line_text``.

    Headers and empty lines are skipped. Lines with a stray or unclosed quote or the wrong field
    count are quarantined with their raw text. All others are parsed into a ``record`` matching
    ``schema``, with unparseable values set to null. Also supports streaming DataFrames.

    If the lines include the :func:`parse_headers` columns, fields are mapped by header position,
    and all data lines of a file with a missing column are quarantined. Otherwise, fields are
    assumed to be in schema order.
    """
    text, positions = F.col("line_text"), range(len(schema))
    matches_layout = F.size("fields") == len(schema)
    if "positions" in lines.columns:
        matches_layout = (F.size("fields") == F.col("n_fields")) & (
            F.size("lacks") == 0
        )
        positions = [F.col("positions")[i].cast("int") for i in positions]
    status = (
        F.when(F.col("is_header") | (text == ""), SKIPPED)
        .when(
            matches_layout & text.rlike(rf"\A(?:{FIELD_PATTERN},)*+{FIELD_PATTERN}\z"),
            KEPT,
        )
        .otherwise(QUARANTINED)
    )
    validated_df = lines.withColumn("fields", _split_fields(text)).withColumn(
        "status", status
    )
    values = []
    for position, field in zip(positions, schema):
        raw_value = F.get("fields", position)
        parsed_value = F.when(
            ~raw_value.isin(*NULL_MARKS), parse_as(raw_value, field.dataType)
        )
        values.append(parsed_value.alias(field.name))
    return validated_df.select(
        "file_name",
        "status",
        isolate_codegen(F.when(F.col("status") == KEPT, F.struct(*values))).alias(
            "record"
        ),
        F.when(F.col("status") == QUARANTINED, text).alias("line_text"),
    )


def _split_fields(text: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),")
    )
    return F.when(text.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(text, ",")
    )


def get_valid_records(
    parsed_df: DataFrame, name_column: str | None = None
) -> DataFrame:
    """Return the valid typed records, with the delivery name in ``name_column`` if given."""
    source_cols = [F.col("file_name").alias(name_column)] if name_column else []
    return parsed_df.filter(F.col("status") == KEPT).select("record.*", *source_cols)


def get_quarantined_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their source file names."""
    return parsed_df.filter(F.col("status") == QUARANTINED).select(
        "file_name", "line_text"
    )


def line_tally(parsed_df: DataFrame, **conditions: Column) -> DataFrame:
    """Count each file's lines by status, plus the valid lines matching each named condition."""
    status = F.col("status")
    return parsed_df.groupBy("file_name").agg(
        *[
            F.count_if(status == name).alias(f"n_{name}")
            for name in (SKIPPED, QUARANTINED, KEPT)
        ],
        *[
            F.count_if((status == KEPT) & cond).alias(name)
            for name, cond in conditions.items()
        ],
    )
