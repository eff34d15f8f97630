"""Archive of completed runs, laid out as ``<results>/<score name>/<run id>/<stage>/``."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnlight.errors import ArchiveExistsError
from churnlight.session import run_concurrently
from churnlight.sources.copying import copy_all
from churnlight.sources.files import HadoopFileSystem, sanitize_folder_name

RUN_ID_FORMAT = "%Y.%m.%d_%H.%M"
COMPLETE_MARKER = "_ARCHIVED"


class Archive:
    """Write-once storage for copies of run outputs."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self.root = root.rstrip("/")

    def free_folder(self, score_name: str, run_time: datetime) -> str:
        """Return the archive folder for a run, raising ``ArchiveExistsError`` if it exists."""
        folder = f"{self.root}/{sanitize_folder_name(score_name)}/{run_time.strftime(RUN_ID_FORMAT)}"
        if self._files.exists(folder):
            raise ArchiveExistsError(f"A run is archived at {folder} already")
        return folder

    def free_folders(
        self, score_names: Collection[str], run_time: datetime
    ) -> dict[str, str]:
        """Call ``free_folder`` for each score and return the folders keyed by score name."""
        checks = [partial(self.free_folder, name, run_time) for name in score_names]
        return dict(zip(score_names, run_concurrently(self._spark, checks)))

    def store(
        self,
        score_name: str,
        run_time: datetime,
        outputs: Mapping[str, str],
        settings: Mapping | None = None,
    ) -> str:
        """Archive a run with its settings and return the archive folder.

        ``outputs`` maps each target path, relative to that folder, to its source file or table.
        """
        return self.store_all({score_name: outputs}, run_time, settings)[score_name]

    def store_all(
        self,
        outputs: Mapping[str, Mapping[str, str]],
        run_time: datetime,
        settings: Mapping | None = None,
    ) -> dict[str, str]:
        """Archive outputs keyed by score name in at most one Spark job and return their folders."""
        folders = self.free_folders(outputs, run_time)
        metadata = {"run_time": run_time, "settings": settings}

        def write_metadata(name: str) -> None:
            self._files.write_json(
                f"{folders[name]}/run.json", {"score_name": name} | metadata
            )

        def mark_complete(name: str) -> None:
            self._files.write_text(f"{folders[name]}/{COMPLETE_MARKER}", "")

        sources = {
            f"{folders[name]}/{relative_path}": source_path
            for name, score_outputs in outputs.items()
            for relative_path, source_path in score_outputs.items()
        }
        run_concurrently(
            self._spark, [partial(write_metadata, name) for name in folders]
        )
        copy_all(self._spark, sources)
        run_concurrently(
            self._spark, [partial(mark_complete, name) for name in folders]
        )
        return folders

    def runs(self) -> list[str]:
        """List the folders of all fully archived runs."""
        markers = self._files.glob(f"{self.root}/*/*/{COMPLETE_MARKER}")
        return [marker.removesuffix(f"/{COMPLETE_MARKER}") for marker in markers]

    def history(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table (e.g. ``model/numeric_stats.parquet``) across runs, adding ``run_id``."""
        paths = [
            path for run in self.runs() for path in self._files.glob(f"{run}/{table}")
        ]
        df = self._spark.read.schema(schema).parquet(*paths)
        levels_up = len(table.split("/")) + 2
        return df.selectExpr(
            "*", f"split_part(_metadata.file_path, '/', -{levels_up}) AS run_id"
        )
