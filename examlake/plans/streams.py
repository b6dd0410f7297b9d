"""Streaming jobs run to completion over the files present (availableNow)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.plans.results import AS_OF
from examlake.session import scratch_path
from examlake.sources.tables import load_tables, stream_table
from examlake.streaming import rollups as stream_rollups
from examlake.streaming import sessions as stream_sessions


def stream_sessions_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the start requests of ``base_dir`` into sessions; returns the
    final session of every candidate (the last update per key)."""
    t = load_tables(spark, base_dir)
    work = out_dir or scratch_path(spark, f"session-stream-{uuid.uuid4().hex}")
    attempts = stream_table(spark, base_dir, "start_attempts")
    plan = stream_sessions.session_updates(attempts, t.tests, t.sittings, t.rosters, t.test_pools)
    updates = os.path.join(work, "updates")

    def append(df, epoch_id):
        df.withColumn("epoch", F.lit(epoch_id)).write.mode("append").parquet(updates)
    q = (plan.writeStream.outputMode("update").foreachBatch(append)
         .option("checkpointLocation", os.path.join(work, "checkpoint")).trigger(availableNow=True).start())
    q.awaitTermination()
    out = spark.read.parquet(updates)
    latest = Window.partitionBy("sitting_id", "email").orderBy(F.col("epoch").desc())
    return out.withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n", "epoch")


def stream_rollups_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       as_of: int = AS_OF) -> DataFrame:
    """Start from the archive of ``base_dir``, stream its live answer rows
    through the incremental refresh and return the per-pool rollup."""
    t = load_tables(spark, base_dir)
    work = out_dir or scratch_path(spark, f"rollup-stream-{uuid.uuid4().hex}")
    state = stream_rollups.RollupState(os.path.join(work, "state"), t.user_sessions, t.pools, t.sittings, as_of)
    state.bootstrap(t.results)
    stream_rollups.stream_rollups(spark, base_dir, state, os.path.join(work, "checkpoint"), files_per_trigger=64)
    return state.table("pool_analytical")
