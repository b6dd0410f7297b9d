"""Incremental archive and rollup refresh as a Structured Streaming job.

Answer rows arrive as files.  Each micro-batch (``foreachBatch``):

1. keeps the rows of live sittings waiting - one open session holds back its whole
   sitting, exactly like the scheduled archive run;
2. adds the other rows, and waiting rows whose sitting has ended, to the archive: the
   arriving row wins, so a late row replaces the archived one and is never dropped;
3. adds to the counts of marks what the changed marks change.

Nothing is overwritten.  A batch writes only its own rows, as a new part of each table,
then publishes a numbered version: the list of the parts that count.  Readers merge the
parts.  Until that last step readers and restarts see the state before the batch, so a
crash at any point loses no row, and a batch that is sent again after it was published
is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.joins import broadcast_if_small
from examlake.operators.maintenance import MARK_COLUMNS, MARK_KEY, latest_per_key, live_sittings
from examlake.operators.rollups import changed_counts, mark_counts, rollup_of_counts, sitting_rollup, summed_counts
from examlake.session import checkpoint_dir
from examlake.sources.published import new_folder, publish, published
from examlake.sources.tables import SCHEMAS, empty_table, stream_table

TABLES = {"pending": "answers", "results": "results", "pool_counts": "pool_counts"}
# How the rows of several parts become one table.
MERGED = {"pending": latest_per_key, "results": lambda rows: latest_per_key(rows, priority="part"),
          "pool_counts": summed_counts}
PARTS = "name STRING, part STRING"
MOST_PARTS = 100         # a table with more parts is written anew as one


class RollupState:
    """The waiting rows, the archive and the counts of its marks.

    ``folder/versions/<number>_<batch>`` lists the parts of ``folder/parts/<table>``
    that make up a version.
    """

    def __init__(self, folder: str, user_sessions: DataFrame, pools: DataFrame, sittings: DataFrame, as_of: int):
        self.folder, self.spark = folder, user_sessions.sparkSession
        self.user_sessions, self.pools, self.sittings, self.as_of = user_sessions, pools, sittings, as_of

    def version(self) -> tuple[int, int]:
        """Number of the present version and the last batch in it (-1 before the first)."""
        names = published(self.spark, f"{self.folder}/versions")
        return tuple(map(int, names[-1].split("_"))) if names else (-1, -1)

    def _parts(self) -> dict[str, list[str]]:
        """The parts of each table in the present version."""
        names = published(self.spark, f"{self.folder}/versions")
        listed = self.spark.read.schema(PARTS).parquet(f"{self.folder}/versions/{names[-1]}").collect() if names else []
        return {name: [row.part for row in listed if row.name == name] for name in TABLES}

    def _rows(self, name: str) -> DataFrame:
        """The rows of all parts of a table; ``part`` is higher in newer ones."""
        parts, base = self._parts()[name], f"{self.folder}/parts/{name}"
        if not parts:
            return empty_table(self.spark, TABLES[name]).withColumn("part", F.lit(""))
        return (self.spark.read.schema(f"{SCHEMAS[TABLES[name]]}, part STRING").option("basePath", base)
                .parquet(*[f"{base}/part={part}" for part in parts]))

    def stored(self, name: str) -> DataFrame:
        """'pending', 'results' or 'pool_counts' as they stand."""
        return MERGED[name](self._rows(name))

    def _write(self, tables: dict[str, DataFrame], batch: int, anew: tuple = ()) -> None:
        """Add a part to each table, then publish; the tables in ``anew`` lose their older parts."""
        number, parts = self.version()[0] + 1, self._parts()
        part = f"v{number:08d}-{uuid.uuid4().hex}"
        for name, rows in tables.items():
            if name not in anew and len(parts[name]) >= MOST_PARTS:
                rows, anew = MERGED[name](self._rows(name).unionByName(rows.withColumn("part", F.lit(part)))), (*anew, name)
            # In this order a reader of a few sittings skips most pages of a file.
            rows.sortWithinPartitions("sitting_id").write.parquet(f"{self.folder}/parts/{name}/part={part}")
            parts[name] = [part] if name in anew else [*parts[name], part]
        made = new_folder(self.folder)
        listed = [(name, part) for name, held in parts.items() for part in held]
        self.spark.createDataFrame(listed, PARTS).coalesce(1).write.parquet(made)
        if not publish(self.spark, made, f"{self.folder}/versions/{number:08d}_{batch}"):
            raise RuntimeError("another job has changed this state at the same time")

    def bootstrap(self, results: DataFrame) -> None:
        """Start from an existing archive; does nothing once there is a version."""
        if self.version()[0] >= 0:
            return
        checkpoint_dir(self.spark)
        archive = latest_per_key(results.select(*MARK_COLUMNS)).checkpoint()
        self._write({"results": archive, "pool_counts": mark_counts(archive)}, -1)

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """Take in one micro-batch; one that is in the state already is skipped."""
        if epoch_id > self.version()[1]:
            self._advance(batch.select(*MARK_COLUMNS), epoch_id)

    def settle(self, as_of: int) -> None:
        """Archive the waiting rows of sittings that have ended by ``as_of``, without new rows."""
        self.as_of = as_of
        live = live_sittings(self.user_sessions, as_of)
        if not self._rows("pending").join(live, "sitting_id", "left_anti").isEmpty():
            self._advance(empty_table(self.spark, "answers").select(*MARK_COLUMNS), self.version()[1])

    def _replaced(self, ready: DataFrame) -> DataFrame:
        """The archived marks whose place the ``ready`` ones take."""
        low, high = ready.agg(F.min("sitting_id"), F.max("sitting_id")).first()
        archive = self._rows("results").where(F.col("sitting_id").between(F.lit(low), F.lit(high))).alias("old")
        keys = broadcast_if_small(ready.select(*MARK_KEY), 500_000).alias("new")
        same = [F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}")) for column in MARK_KEY]
        return MERGED["results"](archive.join(keys, same, "left_semi"))

    def _advance(self, arriving: DataFrame, batch: int) -> None:
        checkpoint_dir(self.spark)
        live = live_sittings(self.user_sessions, self.as_of)
        waiting = self._rows("pending").select(*MARK_COLUMNS)
        ended = waiting.join(live, "sitting_id", "left_anti").select(*MARK_COLUMNS)
        ready = latest_per_key(arriving.join(live, "sitting_id", "left_anti").select(*MARK_COLUMNS).unionByName(ended)).checkpoint()
        hold, anew = arriving, ()
        if not ended.isEmpty():
            hold, anew = waiting.unionByName(arriving), ("pending",)
        changes = changed_counts(empty_table(self.spark, "pool_counts"), ready, self._replaced(ready))
        self._write({"results": ready, "pool_counts": changes,
                     "pending": hold.join(live, "sitting_id", "left_semi").select(*MARK_COLUMNS)}, batch, anew)

    def table(self, name: str) -> DataFrame:
        """'pending', 'results', 'pool_counts', or a rollup: 'pool_analytical', 'sitting_analytical'.

        The rollups leave out pools and sittings that are gone.
        """
        if name in TABLES:
            return self.stored(name)
        rollup = (rollup_of_counts(self.stored("pool_counts"))
                  .join(self.pools.select(F.col("id").alias("pool_id")), "pool_id", "left_semi")
                  .join(self.sittings.select(F.col("id").alias("sitting_id")), "sitting_id", "left_semi"))
        return rollup if name == "pool_analytical" else sitting_rollup(rollup)


def stream_rollups(spark: SparkSession, data_dir: str, state: RollupState, checkpoint_location: str,
                   files_per_trigger: int = 1) -> None:
    """Take in all answer files of ``data_dir`` that are new, then archive what has ended."""
    query = (stream_table(spark, data_dir, "answers", files_per_trigger).writeStream.foreachBatch(state.process)
             .option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start())
    query.awaitTermination()
    state.settle(state.as_of)
