"""Table maintenance: purge orphans, backfill sessions, archive answers,
refresh rollups and append snapshots.

Parquet has no MERGE, so every step computes the next state of a table as a
DataFrame (anti join + union, or one keyed aggregate that picks the winning
row); writers persist it to a new location or overwrite only the touched
``sitting_id`` partitions.  Each step is idempotent: running it twice on its
own output changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.operators.rankings import pool_rank, sitting_rank
from examlake.operators.rollups import pool_histogram, pool_rollup, pool_rollup_at, sitting_histogram, sitting_rollup
from examlake.session import checkpoint_dir

MARK_KEY = ["email", "sitting_id", "pool_id", "ques_index"]
MARK_COLUMNS = ["email", "sitting_id", "pool_id", "ques_id", "marked_id", "answer_id", "ques_index",
                "created_at", "updated_at"]


@dataclass
class Purged:
    sittings: DataFrame
    rosters: DataFrame
    user_sessions: DataFrame
    answers: DataFrame
    results: DataFrame


def purge_orphans(tests: DataFrame, sittings: DataFrame, rosters: DataFrame, user_sessions: DataFrame,
                  answers: DataFrame, results: DataFrame) -> Purged:
    """Drop sittings whose test is gone, then roster, session, live and
    archived rows whose sitting is gone."""
    kept = sittings.join(tests.select(F.col("id").alias("test_id")), on="test_id", how="left_semi")
    ids = kept.select(F.col("id").alias("sitting_id"))

    def semi(df):
        return df.join(ids, on="sitting_id", how="left_semi")
    return Purged(kept, semi(rosters), semi(user_sessions), semi(answers), semi(results))


def backfill_sessions(user_sessions: DataFrame, sittings: DataFrame, tests: DataFrame) -> DataFrame:
    """Fill a zero ``start`` with expire - duration and a zero
    ``time_taken`` with the duration (both in seconds).  Sessions whose
    sitting or test is gone are left as they are."""
    durations = (sittings.select(F.col("id").alias("sitting_id"), "test_id")
                 .join(tests.select(F.col("id").alias("test_id"), "duration"), on="test_id")
                 .select("sitting_id", "duration"))
    s = user_sessions.join(durations, on="sitting_id", how="left")
    known = F.col("duration").isNotNull()
    return s.select(
        "email", "sitting_id", "expire",
        F.when(known & (F.col("start") == 0), F.col("expire") - F.col("duration")).otherwise(F.col("start"))
        .alias("start"),
        F.when(known & (F.col("time_taken") == 0), F.col("duration")).otherwise(F.col("time_taken"))
        .alias("time_taken"),
        "browser", "restart")


def live_sittings(user_sessions: DataFrame, as_of: int) -> DataFrame:
    """Sittings with a session expiring after ``as_of``."""
    return user_sessions.where(F.col("expire") > as_of).select("sitting_id").distinct()


def latest_per_key(marks: DataFrame, priority: str | None = None) -> DataFrame:
    """One row per mark key: the highest ``priority`` (if given), then the
    latest update (untouched rows last), then the latest creation.

    Rows are hash-partitioned by (sitting_id, email, pool_id) first: that
    satisfies this aggregate and every later per-candidate or per-pool
    aggregate of the archive, so the rollup that follows needs no second
    shuffle."""
    order = ([priority] if priority else []) + ["updated_at", "created_at", "marked_id", "ques_id",
                                                  "answer_id"]
    rest = [c for c in MARK_COLUMNS if c not in MARK_KEY]
    best = F.max(F.struct(*order, *[c for c in rest if c not in order]))
    return marks.repartition("sitting_id", "email", "pool_id").groupBy(*MARK_KEY).agg(best.alias("b")).select(*MARK_KEY, *[F.col(f"b.{c}").alias(c) for c in rest]) \
        .select(*MARK_COLUMNS)


@dataclass
class Archived:
    answers: DataFrame
    results: DataFrame


def archive_answers(answers: DataFrame, results: DataFrame, user_sessions: DataFrame, as_of: int) -> Archived:
    """Move every answer of a sitting that is not live into the archive.

    One open session holds back the whole sitting.  On a key clash the
    incoming row wins over the archived one; repeated rows of one key
    collapse to the most recently updated.
    """
    live = live_sittings(user_sessions, as_of)
    incoming = answers.join(live, on="sitting_id", how="left_anti")
    staying = answers.join(live, on="sitting_id", how="left_semi")
    merged = (results.select(*MARK_COLUMNS).withColumn("_incoming", F.lit(0))
              .unionByName(incoming.select(*MARK_COLUMNS).withColumn("_incoming", F.lit(1))))
    return Archived(answers=staying, results=latest_per_key(merged, priority="_incoming"))


def current_marks(answers: DataFrame, results: DataFrame, user_sessions: DataFrame, as_of: int) -> Archived:
    """Both stores as they stand after the archive run, one row per mark key.

    Scores are read from these: late rows of a finished sitting have then joined
    its archived marks instead of hiding them.
    """
    moved = archive_answers(answers, results, user_sessions, as_of)
    return Archived(latest_per_key(moved.answers), moved.results)


@dataclass
class Rollups:
    pool_analytical: DataFrame
    sitting_analytical: DataFrame


def refresh_rollups(results: DataFrame, pools: DataFrame, sittings: DataFrame,
                    pool_analytical: DataFrame | None = None,
                    sitting_analytical: DataFrame | None = None) -> Rollups:
    """Upsert the per-pool rollup from the archive, drop its rows for pools
    and sittings that are gone, then upsert the per-sitting rollup from it and
    drop rows for sittings that are gone.  Stored rows without source rows
    survive."""
    pkey = ["sitting_id", "email", "pool_id"]
    fresh = pool_rollup(results)
    pa = fresh if pool_analytical is None else fresh.unionByName(
        pool_analytical.join(fresh.select(*pkey), on=pkey, how="left_anti"))
    pa = (pa.join(pools.select(F.col("id").alias("pool_id")), on="pool_id", how="left_semi")
          .join(sittings.select(F.col("id").alias("sitting_id")), on="sitting_id", how="left_semi"))
    dkey = ["sitting_id", "email"]
    dfresh = sitting_rollup(pa)
    da = dfresh if sitting_analytical is None else dfresh.unionByName(
        sitting_analytical.join(dfresh.select(*dkey), on=dkey, how="left_anti"))
    da = da.join(sittings.select(F.col("id").alias("sitting_id")), on="sitting_id", how="left_semi")
    return Rollups(pa, da)


@dataclass
class Snapshots:
    sitting_rank: DataFrame
    pool_rank: DataFrame
    sitting_week: DataFrame
    pool_week: DataFrame


def _stamp(as_of: int):
    return F.lit(dt.datetime.fromtimestamp(as_of, tz=dt.timezone.utc)).cast("timestamp")


def take_snapshots(rollups: Rollups, as_of: int) -> Snapshots:
    """Sitting and pool ranks and accuracy histograms stamped with ``as_of``."""
    ts = _stamp(as_of)
    return Snapshots(sitting_rank(rollups.pool_analytical).withColumn("calculated_at", ts),
                     pool_rank(rollups.pool_analytical).withColumn("calculated_at", ts),
                     sitting_histogram(rollups.sitting_analytical).withColumn("calculated_at", ts),
                     pool_histogram(rollups.pool_analytical).withColumn("calculated_at", ts))


def snapshot_history(results: DataFrame, pools: DataFrame, sittings: DataFrame,
                     cut_offs: list[int]) -> Snapshots:
    """Rebuild the snapshot history as it would have been taken at each
    cut-off (epoch seconds): the archive is restricted to rows created by
    then, rolled up, pruned of missing pools and sittings and snapshotted.

    The archive is read once for all cut-offs.
    """
    by = ("cut",)
    pa = (pool_rollup_at(results, cut_offs)
          .join(pools.select(F.col("id").alias("pool_id")), on="pool_id", how="left_semi")
          .join(sittings.select(F.col("id").alias("sitting_id")), on="sitting_id", how="left_semi"))
    checkpoint_dir(results.sparkSession)
    pa = pa.checkpoint()                # read by all four snapshots
    da = sitting_rollup(pa, by)
    ts = F.timestamp_seconds("cut").alias("calculated_at")

    def finish(df):
        return df.select(*[c for c in df.columns if c != "cut"], ts)
    return Snapshots(finish(sitting_rank(pa, by)), finish(pool_rank(pa, by)),
                     finish(sitting_histogram(da, by)), finish(pool_histogram(pa, by)))
