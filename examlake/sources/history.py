"""The stored history of ranks and accuracy histograms, one partition per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators.maintenance import Snapshots
from examlake.operators.rollups import BANDS
from examlake.sources.published import new_folder, publish, published

KINDS = ("sitting_rank", "pool_rank", "sitting_week", "pool_week")
SCHEMA = f"id STRING, ranking BIGINT, total BIGINT, {', '.join(f'{band} BIGINT' for band in BANDS)}, run BIGINT, kind STRING"


class SnapshotHistory:
    """Snapshots under ``folder/run=<epoch seconds>/kind=<kind>/``.

    A run's four tables are published together.  A run that is there already is left
    as it is, so a repeated or restarted job adds nothing twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def runs(self) -> list[int]:
        return [int(name.removeprefix("run=")) for name in published(self.spark, self.folder)]

    def append(self, snapshots: Snapshots) -> None:
        """Store the snapshots of one run or of several (told apart by calculated_at)."""
        measures = ["ranking", "total", *BANDS]
        rows = None
        for kind in KINDS:
            table = getattr(snapshots, kind)
            part = table.select(
                F.col("sitting_id" if kind.startswith("sitting") else "pool_id").cast("string").alias("id"),
                *[F.col(c) if c in table.columns else F.lit(None).cast("bigint").alias(c) for c in measures],
                F.unix_seconds("calculated_at").alias("run"), F.lit(kind).alias("kind"))
            rows = part if rows is None else rows.unionByName(part)
        made = new_folder(self.folder)
        rows.repartition("run", "kind").write.partitionBy("run", "kind").parquet(made)
        for run in published(self.spark, made):
            publish(self.spark, f"{made}/{run}", f"{self.folder}/{run}")

    def rows(self) -> DataFrame:
        """All stored rows: kind, id, the measures of that kind, and calculated_at."""
        if not self.runs():
            stored = self.spark.createDataFrame([], SCHEMA)
        else:
            stored = self.spark.read.schema(SCHEMA).parquet(self.folder)
        return stored.withColumn("calculated_at", F.timestamp_seconds("run"))

    def read(self) -> Snapshots:
        def table(kind: str) -> DataFrame:
            key = F.col("id").cast("bigint").alias("sitting_id") if kind.startswith("sitting") else F.col("id").alias("pool_id")
            measures = ["ranking"] if kind.endswith("rank") else ["total", *BANDS]
            return self.rows().where(F.col("kind") == kind).select(key, *measures, "calculated_at")
        return Snapshots(*(table(kind) for kind in KINDS))
