"""Archive a run's outputs so that later runs cannot modify its results."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlight.jobs import train
from churnlight.jobs.project import Project
from churnlight.models import storage
from churnlight.sources.archive import Archive
from churnlight.sources.files import HadoopFileSystem, base_name
from churnlight.sources.tables import table_path
from churnlight.sources.versions import VersionedFolder

MODEL_TABLES = (
    storage.COLUMNS_TABLE,
    storage.NODES_TABLE,
    train.STATS_TABLE,
    train.SEARCH_TABLE,
    train.SELECTION_TABLE,
    train.CATALOGUE_TABLE,
)
MODEL_FILES = (
    storage.DESCRIPTION_FILE,
    train.BEST_PARAMETERS_FILE,
    train.TEST_RESULT_FILE,
)
SCORES_TABLE = "scoring/rows.parquet"


def archive_run(project: Project, run_time: datetime) -> str:
    """Archive the outputs of the enabled stages and the model they trained or used."""
    fs = HadoopFileSystem(project.spark)
    config = project.config
    stages = project.config.stages
    output_flags = {
        "exploration": stages.explore,
        "evaluation": stages.evaluate,
        "explanation": stages.evaluate and config.explanation.enabled,
        "scoring": stages.score,
    }
    outputs = {
        name: fs.glob(f"{project.output(name).current()}/[a-z]*")
        for name, enabled in output_flags.items()
        if enabled
    }
    if stages.train or stages.evaluate or stages.score:
        # An externally supplied model may share its directory with unrelated tables.
        model_dir = project.model_folder()
        model_paths = [table_path(model_dir, name) for name in MODEL_TABLES]
        model_paths += [f"{model_dir}/{name}" for name in MODEL_FILES]
        outputs["model"] = [path for path in model_paths if fs.exists(path)]
    artifacts = {
        f"{name}/{base_name(path)}": path for name in outputs for path in outputs[name]
    }
    return project.archive.store(config.score_name, run_time, artifacts, asdict(config))


def write_and_archive_scores(
    scores_df: DataFrame, output: VersionedFolder, archive: Archive, run_time: datetime
) -> None:
    """Overwrite an output shared by several scores and archive each ``score_name``'s partition.

    The number of Spark jobs is independent of the number of scores. Nothing is written if any
    score already has an archive for this run time.
    """
    key_col = F.sha2("score_name", 256).alias("score_key")
    keys = dict(
        scores_df.select("score_name").distinct().select("*", key_col).collect()
    )
    archive.free_folders(keys, run_time)
    with output.publish() as output_dir:
        rebalanced_df = scores_df.select("*", key_col).hint("rebalance", "score_key")
        rebalanced_df.write.partitionBy("score_key").parquet(output_dir)
    artifacts = {
        name: {SCORES_TABLE: f"{output_dir}/score_key={keys[name]}"} for name in keys
    }
    archive.store_all(artifacts, run_time)
