"""Project context: a score's configuration and the directories used by its pipeline stages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnlight.config import Config
from churnlight.operators.sampling import DRAW
from churnlight.sources.archive import Archive
from churnlight.sources.dictionary_file import DICTIONARY_SCHEMA, read_dictionary_file
from churnlight.sources.files import sanitize_folder_name
from churnlight.sources.small import create_local_dataframe
from churnlight.sources.tables import read_table, write_table
from churnlight.sources.versions import VersionedFolder

ROWS_TABLE = "rows"


class StageTable(VersionedFolder):
    """A table passed between stages. The random key ``DRAW`` is stored but hidden by default."""

    def replace(self, rows: DataFrame) -> DataFrame:
        """Publish ``rows`` as the current version and return the stored table."""
        with self.publish() as output_dir:
            return write_table(rows, output_dir, ROWS_TABLE).drop(DRAW)

    def read(self) -> DataFrame:
        return self.read_with_draws().drop(DRAW)

    def read_with_draws(self) -> DataFrame:
        """Read the current version, including the ``DRAW`` column if present."""
        return read_table(self.spark, self.current(), ROWS_TABLE)


@dataclass(frozen=True)
class Project:
    """A score's directory layout under ``data_dir``.

    ``data/<score>/`` holds populations, extracts and the test set, ``work/<score>/`` the current
    model, reports and scores, and ``results/<score>/<run id>/`` the archive. ``model_dir``
    overrides the model location, for example to score with an archived model.
    """

    spark: SparkSession
    config: Config
    data_dir: str
    model_dir: str | None = None

    @property
    def train_extract(self) -> StageTable:
        return StageTable(
            self.spark, self._path("data", "train_extract"), "training extract"
        )

    @property
    def score_extract(self) -> StageTable:
        return StageTable(
            self.spark, self._path("data", "score_extract"), "scoring extract"
        )

    @property
    def test_set(self) -> StageTable:
        return StageTable(self.spark, self._path("data", "test_set"), "test set")

    @property
    def deliveries(self) -> VersionedFolder:
        return VersionedFolder(self.spark, self._path("data", "deliveries"), "delivery")

    @property
    def model(self) -> VersionedFolder:
        return VersionedFolder(
            self.spark, self.model_dir or self._path("work", "model"), "model"
        )

    @property
    def archive(self) -> Archive:
        return Archive(self.spark, f"{self.data_dir}/results")

    def population(self, table: str) -> VersionedFolder:
        """Return the versioned directory that stores a population table."""
        return VersionedFolder(
            self.spark, self._path("data", f"populations/{sanitize_folder_name(table)}")
        )

    def output(self, stage: str) -> VersionedFolder:
        """Return the ``exploration``, ``evaluation``, ``explanation`` or ``scoring`` directory."""
        return VersionedFolder(self.spark, self._path("work", stage), f"{stage} output")

    def model_folder(self) -> str:
        """Return the current model version's directory, or the model root if it is unversioned."""
        return self.model.current() if self.model.versions() else self.model.root

    def input_table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.config.table_dir, name)

    def dictionary(self) -> DataFrame:
        """Load the data dictionary. If none is set, it is empty and features use their names."""
        if self.config.dictionary_file:
            return read_dictionary_file(self.spark, self.config.dictionary_file)
        if self.config.dictionary_table:
            return self.input_table(self.config.dictionary_table)
        return create_local_dataframe(self.spark, [], DICTIONARY_SCHEMA)

    def _path(self, subdir: str, name: str) -> str:
        return f"{self.data_dir}/{subdir}/{sanitize_folder_name(self.config.score_name)}/{name}"
