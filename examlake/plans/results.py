"""Result, rollup, ranking and sitting jobs over one data folder.

``AS_OF`` is the clock of a run; every job takes it as an
argument so that reruns are reproducible.  Dashboards read the rollup that
the scheduled refresh produces (purge, backfill, archive, roll up), built
here as one lazy plan.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators import sittings as st
from examlake.operators import maintenance as mt
from examlake.operators import rankings as rk
from examlake.operators import rollups as ro
from examlake.operators import scoring as sc
from examlake.session import checkpoint_dir, scratch_path
from examlake.sources.candidate_sets import CandidateSets, sizes, united
from examlake.sources.history import SnapshotHistory
from examlake.sources.tables import Tables, load_tables

AS_OF = 1719792000  # 2024-07-01 00:00 UTC
WEEK = 7 * 86400


def snapshot_cut_offs(as_of: int = AS_OF) -> list[int]:
    """Three weekly snapshot times ending at ``as_of``."""
    return [as_of - 2 * WEEK, as_of - WEEK, as_of]


@dataclass
class Refreshed:
    tables: Tables
    sittings: DataFrame
    rosters: DataFrame
    user_sessions: DataFrame
    answers: DataFrame
    results: DataFrame
    pool_analytical: DataFrame
    sitting_analytical: DataFrame


def refreshed(spark: SparkSession, base_dir: str, as_of: int = AS_OF) -> Refreshed:
    """The scheduled refresh as one plan: purge orphans, backfill sessions,
    archive the answers of sittings that are not live and roll up."""
    t = load_tables(spark, base_dir)
    p = mt.purge_orphans(t.tests, t.sittings, t.rosters, t.user_sessions, t.answers, t.results)
    sessions = mt.backfill_sessions(p.user_sessions, p.sittings, t.tests)
    arch = mt.archive_answers(p.answers, p.results, sessions, as_of)
    roll = mt.refresh_rollups(arch.results, t.pools, p.sittings)
    return Refreshed(t, p.sittings, p.rosters, sessions, arch.answers, arch.results,
                     roll.pool_analytical, roll.sitting_analytical)


# -- scores and scorecards -------------------------------------------------

def _marks(t: Tables, as_of: int) -> mt.Archived:
    return mt.current_marks(t.answers, t.results, t.user_sessions, as_of)


def candidate_scores(spark: SparkSession, base_dir: str, as_of: int = AS_OF) -> DataFrame:
    m = _marks(load_tables(spark, base_dir), as_of)
    return sc.prefer_live(sc.candidate_scores(m.answers), sc.candidate_scores(m.results), sc.CANDIDATE)


def candidate_pool_scores(spark: SparkSession, base_dir: str, as_of: int = AS_OF) -> DataFrame:
    m = _marks(load_tables(spark, base_dir), as_of)
    return sc.prefer_live(sc.candidate_pool_scores(m.answers), sc.candidate_pool_scores(m.results),
                          sc.CANDIDATE + ["pool_id"])


def sitting_result_gate(spark: SparkSession, base_dir: str, as_of: int = AS_OF) -> DataFrame:
    t = load_tables(spark, base_dir)
    return sc.sitting_result_gate(t.sittings, t.user_sessions, as_of)


def roster_status(spark: SparkSession, base_dir: str, as_of: int = AS_OF, page: int = 0) -> DataFrame:
    t = load_tables(spark, base_dir)
    return sc.roster_status(t.rosters, t.user_sessions, as_of, page)


def sitting_scorecard(spark: SparkSession, base_dir: str, as_of: int = AS_OF) -> DataFrame:
    t = load_tables(spark, base_dir)
    m = _marks(t, as_of)
    return sc.sitting_scorecard(t.sittings, t.rosters, t.user_sessions, m.answers, m.results, as_of)


def candidate_pool_breakdown(spark: SparkSession, base_dir: str, as_of: int = AS_OF,
                             archived: bool = False) -> DataFrame:
    t = load_tables(spark, base_dir)
    m = _marks(t, as_of)
    return sc.candidate_pool_breakdown(t.sittings, t.test_pools, t.pools, t.user_sessions, m.answers,
                                       m.results, as_of, archived)


# -- rollups and dashboards ------------------------------------------------

def pool_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return refreshed(spark, base_dir).pool_analytical


def sitting_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return refreshed(spark, base_dir).sitting_analytical


def sitting_avg_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return ro.sitting_avg_time(refreshed(spark, base_dir).user_sessions)


def sitting_answer_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return rk.sitting_answer_mix(refreshed(spark, base_dir).pool_analytical)


def pool_answer_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return rk.pool_answer_mix(refreshed(spark, base_dir).pool_analytical)


def sitting_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return ro.sitting_histogram(refreshed(spark, base_dir).sitting_analytical)


def pool_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return ro.pool_histogram(refreshed(spark, base_dir).pool_analytical)


def sitting_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return rk.sitting_rank(refreshed(spark, base_dir).pool_analytical)


def pool_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    return rk.pool_rank(refreshed(spark, base_dir).pool_analytical)


def _history(spark: SparkSession, base_dir: str, history_dir: str | None, as_of: int = AS_OF) -> mt.Snapshots:
    """The stored snapshots.  Runs that are missing at the three latest weekly times are
    made up for from the archive, in one pass; without a folder a new history is begun."""
    history = SnapshotHistory(spark, history_dir or scratch_path(spark, f"history-{uuid.uuid4().hex}"))
    missing = sorted(set(snapshot_cut_offs(as_of)) - set(history.runs()))
    if missing:
        r = refreshed(spark, base_dir, as_of)
        history.append(mt.snapshot_history(r.results, r.tables.pools, r.sittings, missing))
    return history.read()


def sitting_rank_trend(spark: SparkSession, base_dir: str, history_dir: str | None = None) -> DataFrame:
    return rk.rank_trend(_history(spark, base_dir, history_dir).sitting_rank, "sitting_id")


def pool_rank_trend(spark: SparkSession, base_dir: str, history_dir: str | None = None) -> DataFrame:
    return rk.rank_trend(_history(spark, base_dir, history_dir).pool_rank, "pool_id")


def sitting_histogram_compare(spark: SparkSession, base_dir: str, history_dir: str | None = None) -> DataFrame:
    return rk.histogram_compare(_history(spark, base_dir, history_dir).sitting_week, "sitting_id")


def pool_histogram_compare(spark: SparkSession, base_dir: str, history_dir: str | None = None) -> DataFrame:
    return rk.histogram_compare(_history(spark, base_dir, history_dir).pool_week, "pool_id")


def sitting_leaderboard(spark: SparkSession, base_dir: str, history_dir: str | None = None) -> DataFrame:
    r = refreshed(spark, base_dir)
    hist = _history(spark, base_dir, history_dir)
    return rk.sitting_leaderboard(r.pool_analytical, r.sittings, hist.sitting_rank, ro.sitting_avg_time(r.user_sessions))


def pool_leaderboard(spark: SparkSession, base_dir: str, history_dir: str | None = None) -> DataFrame:
    r = refreshed(spark, base_dir)
    hist = _history(spark, base_dir, history_dir)
    return rk.pool_leaderboard(r.pool_analytical, r.tables.pools, hist.pool_rank)


def pool_reach(spark: SparkSession, base_dir: str, sets_dir: str | None = None) -> DataFrame:
    """Distinct candidates of each pool by the year in which the sitting began; year null is all
    years, year 0 those of sittings that are not stored.

    ``sets_dir`` holds candidate sets that earlier runs have stored; only they are read
    then, and no marks.  Without it they are first made from the archive.
    """
    sets = CandidateSets(spark, sets_dir or scratch_path(spark, f"candidate-sets-{uuid.uuid4().hex}"))
    if sets_dir is None:
        sets.add(refreshed(spark, base_dir).pool_analytical)
    began = F.year(F.timestamp_seconds("start_time")).alias("year")
    years = load_tables(spark, base_dir).sittings.select(F.col("id").alias("sitting_id"), began)
    yearly = united(sets.read().join(years, "sitting_id", "left").withColumn("year", F.coalesce("year", F.lit(0))), "pool_id", "year")
    every = sizes(yearly, "pool_id").withColumn("year", F.lit(None).cast("int"))
    return sizes(yearly, "pool_id", "year").unionByName(every).select("pool_id", "year", "candidates")


def sitting_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    return rk.sitting_top10(refreshed(spark, base_dir).pool_analytical)


def sitting_pool_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    r = refreshed(spark, base_dir)
    return rk.sitting_pool_top10(r.pool_analytical, r.sittings, r.tables.test_pools, r.tables.pools)


def sitting_candidates_page(spark: SparkSession, base_dir: str, page: int = 0) -> DataFrame:
    r = refreshed(spark, base_dir)
    return rk.sitting_candidates_page(r.pool_analytical, r.user_sessions, page)


def pool_candidates_page(spark: SparkSession, base_dir: str, page: int = 0) -> DataFrame:
    return rk.pool_candidates_page(refreshed(spark, base_dir).pool_analytical, page)


def pool_top5_live(spark: SparkSession, base_dir: str) -> DataFrame:
    return rk.pool_top5_live(_marks(load_tables(spark, base_dir), AS_OF).answers)


def pool_top5_archived(spark: SparkSession, base_dir: str) -> DataFrame:
    return rk.pool_top5_archived(_marks(load_tables(spark, base_dir), AS_OF).results)


# -- maintenance -----------------------------------------------------------

def purge_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts per table after the purge (the purged tables themselves
    come from operators.maintenance.purge_orphans)."""
    t = load_tables(spark, base_dir)
    p = mt.purge_orphans(t.tests, t.sittings, t.rosters, t.user_sessions, t.answers, t.results)
    parts = [df.select(F.lit(name).alias("table"), F.col("sitting_id")) for name, df in
             (("rosters", p.rosters), ("user_sessions", p.user_sessions), ("answers", p.answers),
              ("results", p.results))]
    parts.append(p.sittings.select(F.lit("sittings").alias("table"), F.col("id").alias("sitting_id")))
    out = parts[0]
    for df in parts[1:]:
        out = out.unionByName(df)
    return out.groupBy("table", "sitting_id").agg(F.count(F.lit(1)).alias("rows"))


def backfill_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return mt.backfill_sessions(t.user_sessions, t.sittings, t.tests)


def archive_answers(spark: SparkSession, base_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Both stores after the archive run, tagged by ``store``."""
    t = load_tables(spark, base_dir)
    a = mt.archive_answers(t.answers, t.results, t.user_sessions, as_of)
    return (a.answers.select(*mt.MARK_COLUMNS).withColumn("store", F.lit("answers"))
            .unionByName(a.results.withColumn("store", F.lit("results"))))


def append_snapshots(spark: SparkSession, base_dir: str, as_of: int = AS_OF, history_dir: str | None = None) -> DataFrame:
    """Add the ranks and accuracy histograms of ``as_of`` to the stored history, unless they
    are there, and return the rows of that run."""
    history = SnapshotHistory(spark, history_dir or scratch_path(spark, f"history-{uuid.uuid4().hex}"))
    if as_of not in history.runs():
        r = refreshed(spark, base_dir, as_of)
        checkpoint_dir(spark)
        pools = r.pool_analytical.checkpoint()      # read by all four snapshots
        history.append(mt.take_snapshots(mt.Rollups(pools, ro.sitting_rollup(pools)), as_of))
    return history.rows().where(F.col("run") == as_of).drop("run")


def refresh_rollups(spark: SparkSession, base_dir: str, as_of: int = AS_OF) -> DataFrame:
    """The per-pool rollup after a scheduled run that counts only what has changed.

    The stored counts are those of the archive before the run; the marks that leave the
    live store are added, and those they replace are taken off.
    """
    t = load_tables(spark, base_dir)
    archive = mt.latest_per_key(t.results)
    incoming = mt.latest_per_key(t.answers.join(mt.live_sittings(t.user_sessions, as_of), "sitting_id", "left_anti"))
    replaced = archive.join(incoming.select(*mt.MARK_KEY), mt.MARK_KEY, "left_semi")
    counts = ro.changed_counts(ro.mark_counts(archive), incoming, replaced)
    return (ro.rollup_of_counts(counts).join(t.pools.select(F.col("id").alias("pool_id")), "pool_id", "left_semi")
            .join(t.sittings.select(F.col("id").alias("sitting_id")), "sitting_id", "left_semi"))


# -- sittings ----------------------------------------------------------------

def sitting_details(spark: SparkSession, base_dir: str, as_of: int = AS_OF) -> DataFrame:
    t = load_tables(spark, base_dir)
    return st.sitting_details(t.sittings, t.colleges, as_of)


def sitting_list(spark: SparkSession, base_dir: str, as_of: int = AS_OF) -> DataFrame:
    t = load_tables(spark, base_dir)
    return st.sitting_list(t.sittings, t.rosters, as_of)


def sitting_summary(spark: SparkSession, base_dir: str, as_of: int = AS_OF) -> DataFrame:
    t = load_tables(spark, base_dir)
    return ro.sitting_summary(t.sittings, t.colleges, t.rosters, t.user_sessions, as_of)


def pending_sittings(spark: SparkSession, base_dir: str, as_of: int = AS_OF) -> DataFrame:
    t = load_tables(spark, base_dir)
    return st.pending_sittings(t.sittings, t.colleges, t.rosters, t.user_sessions, as_of)


def completed_tests(spark: SparkSession, base_dir: str, as_of: int = AS_OF) -> DataFrame:
    t = load_tables(spark, base_dir)
    return st.completed_tests(t.sittings, t.tests, t.user_sessions, as_of)


def build_invitations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return st.build_invitations(t.sittings, t.colleges, t.rosters)


# -- sittings --------------------------------------------------------------

def check_eligibility(spark: SparkSession, base_dir: str) -> DataFrame:
    from examlake.operators import sessions as ss
    t = load_tables(spark, base_dir)
    return ss.check_eligibility(ss.distinct_attempts(t.start_attempts), t.tests, t.sittings, t.rosters,
                                t.test_pools, t.user_sessions)


def _replayed_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The request log checked against an empty session store: the first
    eligible request of each candidate becomes a 'start'."""
    from examlake.operators import sessions as ss
    from examlake.sources.tables import empty_table
    t = load_tables(spark, base_dir)
    return ss.check_eligibility(ss.distinct_attempts(t.start_attempts), t.tests, t.sittings, t.rosters,
                                t.test_pools, empty_table(spark, "user_sessions"))


def assign_questions(spark: SparkSession, base_dir: str, seed: str = "0") -> DataFrame:
    """Replay dealing: every candidate whose request starts a sitting is
    dealt questions as if no answers were stored yet."""
    from examlake.operators import sessions as ss
    from examlake.sources.tables import empty_table
    t = load_tables(spark, base_dir)
    starts = _replayed_attempts(spark, base_dir).where(F.col("outcome") == "start")
    return ss.assign_questions(starts, t.sittings, t.test_pools, t.questions, empty_table(spark, "answers"), seed)


def open_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the request log from an empty session store: the sessions it
    opens, with their restarts."""
    from examlake.operators import sessions as ss
    from examlake.sources.tables import empty_table
    return ss.open_sessions(_replayed_attempts(spark, base_dir), empty_table(spark, "user_sessions"))


def resume_position(spark: SparkSession, base_dir: str, as_of: int = AS_OF) -> DataFrame:
    from examlake.operators import sessions as ss
    t = load_tables(spark, base_dir)
    return ss.resume_position(mt.latest_per_key(t.answers), t.user_sessions, as_of)
