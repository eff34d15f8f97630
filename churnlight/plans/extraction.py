"""Extraction queries that ingest CSV deliveries and join populations with features."""

from __future__ import annotations

import tomllib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlight.config import parse_conditions
from churnlight.configs import CONFIG_DIR, load_packaged_config
from churnlight.functions.parsing import parse_number, is_parse_failure
from churnlight.jobs.extract import QUARANTINE_TABLE, extract_scoring, extract_training
from churnlight.jobs.train import split_extract
from churnlight.operators.joins import compute_join_coverage, join_tables
from churnlight.operators.sampling import DRAW
from churnlight.plans.inputs import (
    FIRST_TEST_DATE,
    ROWS_PER_CLASS,
    STATE_KEY,
    load_table,
    scratch_project,
)
from churnlight.sources.catalog import refresh_table, run_query_file
from churnlight.sources.tables import read_table


def extract_file_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ingest the CSV deliveries and return the stored, typed training extract.

    Malformed lines are quarantined. Unparseable numbers and dates become null; their rows are kept.
    """
    with scratch_project(
        spark, load_packaged_config("deliveries", table_dir)
    ) as project:
        return extract_training(project)


def delivery_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return quarantined malformed lines with their source file, for reporting to the supplier."""
    with scratch_project(
        spark, load_packaged_config("deliveries", table_dir)
    ) as project:
        extract_training(project)
        return read_table(spark, project.train_extract.current(), QUARANTINE_TABLE)


def extract_train_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Extract the training population with model features and a random order within each class."""
    with scratch_project(
        spark, load_packaged_config("contracts", table_dir)
    ) as project:
        return extract_training(project)


def capped_training_extract(spark: SparkSession, table_dir: str) -> DataFrame:
    """Split the full training extract by date and flag the rows sampled for fitting.

    ``for_fit`` is true for up to 300,000 training rows per class, taken in random order.
    """
    config = load_packaged_config("contracts", table_dir).changed(
        "training", first_test_date=FIRST_TEST_DATE, rows_per_class=ROWS_PER_CLASS
    )
    with scratch_project(spark, config) as project:
        extract_training(project)
    split_df, _ = split_extract(project.train_extract.read_with_draws(), config)
    return split_df.drop(DRAW)


def extract_score_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Extract the scoring population with model features, null for unmatched contracts."""
    with scratch_project(
        spark, load_packaged_config("contracts", table_dir)
    ) as project:
        return extract_scoring(project)


def population_table_refresh(spark: SparkSession, table_dir: str) -> DataFrame:
    """Create a population table from one query, then refresh it twice from another.

    Each refresh is a full overwrite, so the result is a single copy of the rows with valid labels.
    """
    with scratch_project(
        spark, load_packaged_config("contracts", table_dir)
    ) as project:
        table_name = project.config.train_source.table
        for query_name in (
            "early_population",
            "labelled_population",
            "labelled_population",
        ):
            source_df = run_query_file(
                spark, str(CONFIG_DIR / f"{query_name}.sql"), table_dir
            )
            refreshed_df = refresh_table(
                table_name, source_df, project.population(table_name)
            )
        return refreshed_df


def population_join_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count matched and unmatched population and base table rows by join type and date."""
    population_df = load_table(spark, table_dir, "population_train")
    base_df = load_table(spark, table_dir, "contract_base")
    return compute_join_coverage(population_df, base_df, STATE_KEY, "full_dt").filter(
        "n_rows > 0"
    )


def _run_configured_join(
    join_name: str, population: DataFrame, right_df: DataFrame
) -> DataFrame:
    join_config = tomllib.loads(
        (CONFIG_DIR / "joins.toml").read_text(encoding="utf-8")
    )[join_name]
    conditions = parse_conditions(join_config["conditions"])
    return join_tables(
        population,
        right_df,
        conditions,
        join_config["columns"],
        join_config["join_type"],
    )


def population_range_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """Range join each training row to all partner attribute records valid on its date."""
    population_df = load_table(spark, table_dir, "population_train")
    partner_history_df = load_table(spark, table_dir, "partner_slices")
    return _run_configured_join("partner_attributes", population_df, partner_history_df)


def population_history_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """Join each contract in the scoring population to its strictly earlier monthly snapshots."""
    population_df = load_table(spark, table_dir, "population_score").select(*STATE_KEY)
    snapshots_df = load_table(spark, table_dir, "contract_base").withColumnRenamed(
        "full_dt", "state_dt"
    )
    return _run_configured_join("earlier_states", population_df, snapshots_df)


def partner_population_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """Join each distinct partner and date in the training population to its contract snapshots."""
    population_df = load_table(spark, table_dir, "population_train")
    partners_df = population_df.select("bpartner_id", "full_dt").dropna().distinct()
    snapshots_df = load_table(spark, table_dir, "contract_base")
    return _run_configured_join("partner_contracts", partners_df, snapshots_df)


def coerce_total_charges(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse each subscriber's total charges as a number and flag parse failures."""
    raw_charges = F.col("total_charges")
    return (
        load_table(spark, table_dir, "subscribers")
        .withColumn("amount", parse_number(raw_charges))
        .select(
            "subscriber_id",
            "amount",
            is_parse_failure(raw_charges, F.col("amount")).alias("lost"),
        )
    )
