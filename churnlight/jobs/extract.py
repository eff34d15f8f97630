"""Extraction stage: build and store a single input table for training or scoring."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlight.config import (
    Config,
    FileSource,
    RawLinesSource,
    PopulationSource,
    Source,
    TableSource,
)
from churnlight.errors import ConfigError, FeatureError
from churnlight.jobs.project import ROWS_TABLE, Project, StageTable
from churnlight.operators.features import (
    require_columns,
    nullify_non_finite,
    parse_numeric_columns,
)
from churnlight.operators.joins import join_group_stats, join_tables
from churnlight.operators.sampling import DRAW, with_draw, with_random_order
from churnlight.sources import deliveries
from churnlight.sources.catalog import refresh_table, run_query_file
from churnlight.sources.scratch import Workspace
from churnlight.sources.small import create_local_dataframe
from churnlight.sources.tables import has_row_positions, row_position, write_tables

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine"
TALLY_TABLE = "line_tally"
REFUSED_TABLE = "refused_deliveries"
MAX_LOGGED_REJECTIONS = 20


def extract_training(project: Project) -> DataFrame:
    """Rebuild the training extract and return the stored table."""
    return _extract(
        project, project.config.train_source, project.train_extract, for_training=True
    )


def extract_scoring(project: Project) -> DataFrame:
    """Rebuild the scoring extract and return the stored table."""
    return _extract(
        project, project.config.score_source, project.score_extract, for_training=False
    )


def feature_view_name(source: PopulationSource) -> str:
    """Return the name of the temp view that joins a population to its features."""
    return f"{source.table.rpartition('.')[2]}_features"


def _extract(
    project: Project, source: Source | None, extract: StageTable, for_training: bool
) -> DataFrame:
    log.info("Building the %s", extract.content)
    features = project.config.features
    match source:
        case PopulationSource():
            return extract.replace(_refresh_feature_view(project, source, for_training))
        case TableSource():
            df = parse_numeric_columns(
                project.input_table(source.table), source.text_numbers
            )
            require_columns(df, features, f"table {source.table}")
            return extract.replace(nullify_non_finite(df, features))
        case FileSource():
            return _extract_files(source, features, extract)
        case RawLinesSource():
            return _extract_files(
                _restore_csv_files(project, source), features, extract
            )
    raise ConfigError(f"No source is configured for the {extract.content}")


def _refresh_feature_view(
    project: Project, source: PopulationSource, for_training: bool
) -> DataFrame:
    """Refresh the population table and the temp view that joins it to the configured features.

    For training, ``random_sort`` numbers the rows within each target value in random order, so
    ``random_sort <= n`` selects a random sample of n rows per class. The result retains the random
    key column ``DRAW`` so that training doesn't have to recompute it.
    """
    spark, config = project.spark, project.config
    base_df = project.input_table(source.base_table)
    require_columns(base_df, config.features, f"base table {source.base_table}")
    query_df = run_query_file(spark, source.query_file, config.table_dir)
    if duplicates := [name for name in config.features if name in query_df.columns]:
        raise FeatureError(
            f"Columns of the population are listed as features: {', '.join(duplicates)}"
        )
    if for_training:
        require_columns(query_df, [config.target.name], "training population")
    population_df = refresh_table(
        source.table, query_df, project.population(source.table)
    )

    if for_training:
        keyed_df = _join_with_random_key(population_df, base_df, source, config)
        df = with_random_order(keyed_df, [config.target.name])
    else:
        df = join_tables(
            population_df, base_df, source.conditions, config.features, source.join_type
        )
    df = nullify_non_finite(df, config.features)
    df.drop(DRAW).createOrReplaceTempView(feature_view_name(source))
    return df


def _join_with_random_key(
    population_df: DataFrame,
    base_df: DataFrame,
    source: PopulationSource,
    config: Config,
) -> DataFrame:
    """Join and add a random key, using source row positions where available to avoid a shuffle."""
    target = config.target.name
    join = partial(join_tables, how=source.join_type)
    if not has_row_positions(base_df):
        joined_df = join(population_df, base_df, source.conditions, config.features)
        return with_draw(joined_df, config.seed, blind_to=[target])
    # Population file names change on every refresh, so key on its column values instead.
    position_columns = ["_population_row", "_base_position"]
    joined_df = join(
        population_df.withColumn(position_columns[0], F.col("_metadata.row_index")),
        base_df.withColumn(position_columns[1], row_position(source.base_table)),
        source.conditions,
        [*config.features, position_columns[1]],
    )
    key_columns = [name for name in population_df.columns if name != target]
    return with_draw(joined_df, config.seed, [*key_columns, *position_columns]).drop(
        *position_columns
    )


def _restore_csv_files(project: Project, source: RawLinesSource) -> FileSource:
    header = ",".join(StructType.fromDDL(source.schema).names)
    with project.deliveries.publish() as output_dir:
        deliveries.restore_files(project.input_table(source.table), header, output_dir)
    return FileSource(output_dir, source.schema, line_break="\n")


def _extract_files(
    source: FileSource, features: Sequence[str], extract: StageTable
) -> DataFrame:
    """Parse CSVs and write the valid records, quarantined lines, line counts and rejected files."""
    spark = extract.spark
    schema = StructType.fromDDL(source.schema)
    require_columns(
        create_local_dataframe(spark, [], source.schema),
        features,
        "schema of the deliveries",
    )
    lines = deliveries.read_delivered_lines(spark, source.path, source.line_break)
    with Workspace(spark) as workspace, extract.publish() as output_dir:
        headers = workspace.store(deliveries.parse_headers(lines, schema))
        parsed = deliveries.parse_lines(
            join_group_stats(lines, headers, deliveries.FILE), schema
        )
        parsed = workspace.store(parsed)
        tables = {
            ROWS_TABLE: deliveries.get_valid_records(parsed, source.name_column),
            QUARANTINE_TABLE: deliveries.get_quarantined_lines(parsed),
            TALLY_TABLE: deliveries.line_tally(parsed),
            REFUSED_TABLE: deliveries.refused_deliveries(headers),
        }
        stored_tables = write_tables(spark, tables, output_dir)
    for name, missing_columns in stored_tables[REFUSED_TABLE].take(
        MAX_LOGGED_REJECTIONS
    ):
        log.warning(
            "The delivery %s was refused; it lacks: %s",
            name,
            ", ".join(missing_columns),
        )
    return stored_tables[ROWS_TABLE]
