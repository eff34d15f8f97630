"""Base classes for streaming jobs: startup, checkpoint recovery and exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from churnlight.functions.expressions import column
from churnlight.sources.scratch import scratch_scope
from churnlight.sources.tables import table_path
from churnlight.sources.versions import VersionedFolder

BATCH = "_batch"
BATCHES_PER_SNAPSHOT = 100


class StreamJob(ABC):
    """Base class for a job that processes ``stream`` and writes to ``folder``."""

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = stream.sparkSession
        self.stream = stream
        self.folder = folder

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query with a trigger ``interval`` such as ``5 minutes``.

        Without an interval, the query processes all available data and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer().option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()


class BatchStore:
    """An idempotent ``foreachBatch`` sink that writes each micro-batch once, even on replay."""

    def __init__(
        self, storage: VersionedFolder, transform: Callable[[DataFrame, int], DataFrame]
    ):
        self._storage = storage
        self._transform = transform

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._storage.has(batch_id):
            # A replayed batch must still be consumed so that aggregations commit their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(batch_df.sparkSession), self._storage.publish(
            batch_id
        ) as folder:
            output_df = self._transform(batch_df, batch_id)
            output_df.write.parquet(table_path(folder, "rows"))

    def paths(self) -> dict[int, str]:
        """Map each committed batch ID to its table path, oldest first."""
        versions = self._storage.versions()
        return {
            batch_id: table_path(folder, "rows")
            for batch_id, folder in versions.items()
        }


class RunningAggregate(StreamJob):
    """A stateful streaming aggregation with one row per combination of ``keys``.

    Each micro-batch writes only the groups it updated. A full snapshot is written periodically,
    so readers only need the latest snapshot and the batches after it.
    """

    def __init__(self, aggregate_df: DataFrame, keys: Sequence[str], folder: str):
        super().__init__(aggregate_df, folder)
        self._keys = keys
        self._store = BatchStore(
            VersionedFolder(self.spark, f"{folder}/aggregate"), self._to_store
        )

    def writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(self._store)

    def stored(self) -> DataFrame:
        """Read the aggregate as of the last committed batch."""
        updates, n_batches = self._since_snapshot()
        return (self._latest(updates) if n_batches > 1 else updates).drop(BATCH)

    def _to_store(self, updates: DataFrame, batch_id: int) -> DataFrame:
        updates = updates.withColumn(BATCH, F.lit(batch_id).cast("long"))
        if batch_id == 0 or batch_id % BATCHES_PER_SNAPSHOT:
            return updates
        return self._latest(updates.union(self._since_snapshot()[0]))

    def _since_snapshot(self) -> tuple[DataFrame, int]:
        paths = self._store.paths()
        snapshot_id = (
            max(paths, default=0) // BATCHES_PER_SNAPSHOT * BATCHES_PER_SNAPSHOT
        )
        paths_to_read = [
            path for batch_id, path in paths.items() if batch_id >= snapshot_id
        ]
        schema = StructType([*self.stream.schema, StructField(BATCH, LongType())])
        return self.spark.read.schema(schema).parquet(*paths_to_read), len(
            paths_to_read
        )

    def _latest(self, updates: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*map(column, updates.columns)), BATCH).alias(
            "_newest"
        )
        return (
            updates.groupBy(*map(column, self._keys))
            .agg(latest_row)
            .select("_newest.*")
        )
