"""Streaming scoring of incoming requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from churnlight.config import Config
from churnlight.jobs.score import score_rows
from churnlight.models.classifiers import Classifier
from churnlight.operators.joins import equal_on, join_tables
from churnlight.sources.score_file import SCORE_SCHEMA
from churnlight.sources.versions import VersionedFolder
from churnlight.streaming.base import BatchStore, StreamJob


class StreamingScorer(StreamJob):
    """Joins each request to the base table on entity and date, and appends its scores.

    A request with no match in the base table is scored with all features missing.
    """

    def __init__(
        self,
        requests_df: DataFrame,
        base_df: DataFrame,
        model: Classifier,
        config: Config,
        output_dir: str,
    ):
        self._keys = [config.entity_column, config.date_column]
        super().__init__(requests_df.select(*self._keys), output_dir)
        self._base = base_df
        self._model = model
        self._config = config
        self._store = BatchStore(
            VersionedFolder(self.spark, f"{output_dir}/scores"), self._score_batch
        )

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.foreachBatch(self._store)

    def scores(self) -> DataFrame:
        """Read all scores written so far, using the score schema."""
        id_type = self.stream.schema[self._config.entity_column].dataType.simpleString()
        reader = self.spark.read.schema(SCORE_SCHEMA.format(id_type=id_type))
        return reader.parquet(*self._store.paths().values())

    def _score_batch(self, requests_df: DataFrame, batch_id: int) -> DataFrame:
        # Unlike a stream-static join, a batch join shuffles only the requested base rows.
        feature_names = self._model.encoding.features.names
        features_df = join_tables(
            requests_df, self._base, equal_on(*self._keys), feature_names
        )
        return score_rows(features_df, self._model, self._config)
