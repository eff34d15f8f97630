"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from churnlight.errors import ConfigError
from churnlight.operators.sizing import estimate_input_bytes
from churnlight.session import get_shuffle_partitions, get_task_slots
from churnlight.sources.files import HadoopFileSystem
from churnlight.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COALESCING_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
TINY_FILE_BYTES = 1 << 20

_SCRATCH_FOLDERS: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, making it the checkpoint directory if unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ConfigError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="churnlight-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted when the enclosing scratch scope or application exits."""
    folder = HadoopFileSystem(spark).new_temporary_folder(
        get_shared_folder(spark), "churnlight"
    )
    if (scoped_folders := _SCRATCH_FOLDERS.get()) is not None:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Results must be saved elsewhere."""
    scoped_folders: list[str] = []
    token = _SCRATCH_FOLDERS.set(scoped_folders)
    try:
        yield
    finally:
        _SCRATCH_FOLDERS.reset(token)
        for folder in scoped_folders:
            HadoopFileSystem(spark).remove_temporary_folder(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once.

    Later reads benefit from column pruning, and Spark can use the table's actual size to choose
    a join strategy.
    """
    return write_table(
        _coalesce_small_output(df), scratch_folder(df.sparkSession), "rows"
    )


def _coalesce_small_output(df: DataFrame) -> DataFrame:
    """Repartition a small result to avoid writing one small file per shuffle partition.

    Only needed when AQE partition coalescing is disabled; otherwise Spark handles this itself.
    """
    spark = df.sparkSession
    if all(
        spark.conf.get(setting).lower() == "true" for setting in COALESCING_SETTINGS
    ):
        return df
    n_files = max(get_task_slots(spark), estimate_input_bytes(df) // TINY_FILE_BYTES)
    return (
        df.repartition(n_files) if 2 * n_files < get_shuffle_partitions(spark) else df
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitions and their row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


class Workspace:
    """Context manager that holds a job's intermediate tables and deletes them on exit.

    Pass the job's results through ``materialize`` so that they no longer depend on these tables.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a workspace table and read it back."""
        folder = scratch_folder(self._spark)
        stored_df = write_table(_coalesce_small_output(df), folder, "rows")
        self._folders[stored_df] = folder
        return stored_df

    def release(self, *stored_dfs: DataFrame) -> None:
        """Delete tables returned by ``store``. Call only when nothing depends on them anymore."""
        for df in stored_dfs:
            HadoopFileSystem(self._spark).remove_temporary_folder(self._folders.pop(df))
