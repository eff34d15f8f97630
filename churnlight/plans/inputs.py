"""Input loaders and settings shared across queries."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlight.config import Config, PopulationSource
from churnlight.configs import load_packaged_config
from churnlight.functions.target import Target
from churnlight.jobs.extract import feature_view_name
from churnlight.jobs.project import Project
from churnlight.models import storage
from churnlight.operators.features import (
    Features,
    classify_features,
    infer_features,
    parse_numeric_columns,
)
from churnlight.operators.joins import equal_on, join_tables
from churnlight.operators.sampling import with_draw
from churnlight.operators.splits import is_on_or_after
from churnlight.sources.dictionary_file import DICTIONARY_SCHEMA
from churnlight.sources.scratch import scratch_folder
from churnlight.sources.tables import read_table, row_position

CHURN = Target("churn", positive="Yes", negative="No")

# Default experiment settings. CHURNER_WEIGHT is the ratio of churners to non-churners before class
# balancing, so using it as a class weight restores the original distribution.
SEED = 1
FIRST_TEST_DATE = date(2018, 1, 31)
ROWS_PER_CLASS = 300_000
CHURNER_WEIGHT = 0.04864

STATE_KEY = ("contract_id", "full_dt")
BASE_IDENTIFIERS = ("contract_id", "full_dt", "bpartner_id")

# Tables with a fixed schema. The wide feature tables gain columns over time, so their schema is
# inferred from their files.
FIXED_SCHEMAS = storage.SCHEMAS | {
    "population_train": "contract_id bigint, full_dt date, bpartner_id bigint, churn string",
    "population_score": "contract_id bigint, full_dt date, bpartner_id bigint",
    "partner_slices": (
        "bpartner_id bigint, validfrom_dt date, validto_dt date, service_segment string, "
        "optin_email string"
    ),
    "subscriber_lines": "line_id bigint, file_name string, line_no int, line_text string",
    "backtest": "contract_id bigint, full_dt date, score_name string, score double, churn string",
    "variable_dictionary": DICTIONARY_SCHEMA,
}


class FeatureTable(NamedTuple):
    """A DataFrame and its feature columns."""

    rows: DataFrame
    features: Features


def load_table(spark: SparkSession, table_dir: str, table_name: str) -> DataFrame:
    """Load a standard input table, applying its fixed schema if it has one."""
    return read_table(spark, table_dir, table_name, FIXED_SCHEMAS.get(table_name))


def is_test_month() -> Column:
    return is_on_or_after(F.col("full_dt"), FIRST_TEST_DATE)


def contract_base(spark: SparkSession, table_dir: str) -> FeatureTable:
    """Load the wide base table and infer its numeric and categorical features."""
    base_df = load_table(spark, table_dir, "contract_base")
    return FeatureTable(base_df, infer_features(base_df, BASE_IDENTIFIERS))


def join_contract_state(
    population_df: DataFrame, base_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join contract snapshot columns to a population on contract ID and date."""
    return join_tables(population_df, base_df, equal_on(*STATE_KEY), columns)


def load_population(
    spark: SparkSession, table_dir: str, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Load a population table and join the given base table columns."""
    base_df = load_table(spark, table_dir, "contract_base")
    return join_contract_state(
        load_table(spark, table_dir, table_name), base_df, columns
    )


def load_test_population(
    spark: SparkSession, table_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Load the test months of the training population and join the given base table columns."""
    dfs = [
        load_table(spark, table_dir, name)
        for name in ("population_train", "contract_base")
    ]
    return join_contract_state(*[df.filter(is_test_month()) for df in dfs], columns)


def load_table_with_hash(
    spark: SparkSession, table_dir: str, table_name: str
) -> DataFrame:
    """Load a table that has no unique key and add a sampling hash based on row position."""
    indexed_df = load_table(spark, table_dir, table_name).withColumn(
        "_position", row_position(table_name)
    )
    return with_draw(indexed_df, SEED, ["_position"]).drop("_position")


def load_subscribers_with_hash(spark: SparkSession, table_dir: str) -> DataFrame:
    """Load the raw subscriber export and add a sampling hash based on subscriber ID."""
    return with_draw(
        load_table(spark, table_dir, "subscribers"), SEED, ["subscriber_id"]
    )


def subscribers(spark: SparkSession, table_dir: str) -> FeatureTable:
    """Load subscribers with sampling hashes and configured features, parsing numeric strings."""
    config = load_packaged_config("subscribers")
    df = load_subscribers_with_hash(spark, table_dir)
    df = parse_numeric_columns(df, config.train_source.text_numbers)
    return FeatureTable(df, classify_features(df, config.features, CHURN.name))


@contextmanager
def scratch_project(
    spark: SparkSession, config: Config, model_dir: str | None = None
) -> Iterator[Project]:
    """Yield a project in a scratch directory; drop its uniquely named tables and views on exit."""
    suffix, population_sources = uuid.uuid4().hex, []
    for section in ("train_source", "score_source"):
        if isinstance(source := getattr(config, section), PopulationSource):
            config = config.changed(section, table=f"{source.table}_{suffix}")
            population_sources.append(getattr(config, section))
    try:
        yield Project(spark, config, scratch_folder(spark), model_dir)
    finally:
        for source in population_sources:
            spark.catalog.dropTempView(feature_view_name(source))
            spark.sql(f"DROP TABLE IF EXISTS {source.table}")
