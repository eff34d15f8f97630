"""Read and write score files in the warehouse load format: UTF-8, pipe-delimited, no header."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlight.errors import MissingOutputError
from churnlight.sources.files import HadoopFileSystem
from churnlight.sources.reports import LINES_PER_FILE

# Score record schema, in field order, and the score file name prefix.
SCORE_SCHEMA = (
    "full_dt date, seg_scr_model string, seg_scr_level_cd string, seg_scr_level_id {id_type}, "
    "seg_scr_probability double"
)
N_FIELDS = 5
FILE_PREFIX = "seg_scr_model_"
DECIMALS = 4

RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+")++'


def build_score_columns(
    date: Column, score_name: Column, level: str, entity_id: Column, probability: Column
) -> list[Column]:
    """Build the five score columns. The probability is rounded half to even."""
    return [
        date.cast("date").alias("full_dt"),
        score_name.alias("seg_scr_model"),
        F.lit(level).alias("seg_scr_level_cd"),
        entity_id.alias("seg_scr_level_id"),
        F.bround(probability, DECIMALS).alias("seg_scr_probability"),
    ]


def write_score_file(scores: DataFrame, folder: str, run_time: datetime) -> str:
    """Write a score file with the run timestamp in its name and return the path."""
    fields = [
        F.col("full_dt").cast("string"),
        _quote_if_needed(F.col("seg_scr_model")),
        _quote_if_needed(F.col("seg_scr_level_cd")),
        _quote_if_needed(F.col("seg_scr_level_id").cast("string")),
        # Avoid scientific notation: a plain cast would write 0.0001 as 1.0E-4.
        F.expr(f"format_number(seg_scr_probability, '0.0{'#' * (DECIMALS - 1)}')"),
    ]
    path = f"{folder}/{FILE_PREFIX}{run_time:%Y%m%d_%H%M}"
    lines = scores.select(_format_line(fields))
    lines.write.option("maxRecordsPerFile", LINES_PER_FILE).text(path, lineSep="\n")
    return path


def _format_line(fields: list[Column]) -> Column:
    return F.array_join(F.array(*fields), "|", null_replacement="").alias("line_text")


def _quote_if_needed(text: Column) -> Column:
    quoted_text = F.concat(
        F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(text.rlike(r'[|"\r\n]'), quoted_text).otherwise(text)


def find_score_file(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest score file in a current or archived scoring folder."""
    paths = HadoopFileSystem(spark).glob(f"{folder}/{FILE_PREFIX}*")
    if not paths:
        raise MissingOutputError(f"There is no score file in {folder}")
    return paths[-1]


def read_score_file(
    spark: SparkSession, path: str, id_type: str = "bigint"
) -> DataFrame:
    """Read a score file as typed records, failing on malformed lines."""
    return _read_records(spark, path, SCORE_SCHEMA.format(id_type=id_type))


def _read_records(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.csv(
        path, schema, sep="|", escape='"', multiLine=True, lineSep="\n", mode="FAILFAST"
    )


def read_score_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a score file as raw text, with one ``line_text`` row per score."""
    lines = spark.read.text(path, lineSep="\n").toDF("line_text")
    text = F.col("line_text")
    if lines.filter(
        text.contains('"') & ~text.rlike(rf"\A{RECORD_PATTERN}\z")
    ).isEmpty():
        return lines
    # A quoted field contains a line break, so fall back to the multiline CSV reader.
    df = _read_records(
        spark, path, ", ".join(f"field{i} string" for i in range(N_FIELDS))
    )
    return df.select(
        _format_line([_quote_if_needed(F.col(name)) for name in df.columns])
    )
