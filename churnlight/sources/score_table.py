"""Table of the latest score per entity and date, with upserts for late and corrected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlight.sources.files import HadoopFileSystem, base_name
from churnlight.sources.score_file import SCORE_SCHEMA
from churnlight.sources.versions import VersionedFolder

MERGE_KEY = ("seg_scr_level_id", "full_dt", "seg_scr_model", "seg_scr_level_cd")


class ScoreTable:
    """Scores partitioned by date. A merge rewrites only the affected partitions."""

    def __init__(self, spark: SparkSession, root: str, id_type: str = "bigint"):
        self._spark = spark
        self._storage = VersionedFolder(spark, root, "score table")
        self._schema = SCORE_SCHEMA.format(id_type=id_type) + ", load_ts timestamp"

    def read(self) -> DataFrame:
        """Read the current scores with the ``SCORE_SCHEMA`` columns."""
        return self._read_days(list(self._day_folders().values())).drop("load_ts")

    def merge(self, updates: DataFrame) -> None:
        """Upsert rows that have the score columns and the ``load_ts`` of their source data.

        For each merge key, the row with the latest ``load_ts`` is kept, with ties broken by the
        highest probability. Merges are therefore idempotent and order-independent.
        """
        day = F.coalesce(F.col("full_dt").cast("string"), F.lit("undated")).alias("day")
        df = updates
        if existing := self._day_folders():
            affected = (
                updates.select(day)
                .filter(F.col("day").isin(*existing))
                .distinct()
                .collect()
            )
            df = df.unionByName(
                self._read_days([existing[row.day] for row in affected])
            )
        latest = F.max(F.struct("load_ts", "seg_scr_probability")).alias("winner")
        merged_df = (
            df.groupBy(*MERGE_KEY).agg(latest).select(*MERGE_KEY, "winner.*", day)
        )
        with self._storage.publish() as folder:
            merged_df.hint("rebalance", "day").write.partitionBy("day").parquet(folder)

    def _day_folders(self) -> dict[str, str]:
        """Map each date to its partition folder in the latest version that contains it."""
        files = HadoopFileSystem(self._spark)
        return {
            base_name(folder).removeprefix("day="): folder
            for version in self._storage.versions().values()
            for folder in files.glob(f"{version}/day=*")
        }

    def _read_days(self, folders: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*folders)
