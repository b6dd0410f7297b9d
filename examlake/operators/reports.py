"""Report exports: the results sheet and the pool toppers sheet per sitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions.metrics import float32_percent_text, session_status
from examlake.operators.rankings import pool_top5_archived, pool_top5_live
from examlake.operators.scoring import (CANDIDATE, candidate_scores, sitting_result_gate, one_session,
                                        prefer_live, roster)
from examlake.sources.csv_files import RESULT_HEADER, TOPPER_HEADER, WRITE_OPTIONS


def results_sheet(sittings: DataFrame, rosters: DataFrame, user_sessions: DataFrame, answers: DataFrame,
                  results: DataFrame, as_of: int) -> DataFrame:
    """Every enrolled candidate of every sitting that is not live: status,
    totals, percentage and accuracy as two-decimal text (single-precision
    arithmetic, ties to even), whole minutes taken, restarts and browser
    switches.  A sitting without sessions exports with zeros."""
    gate = sitting_result_gate(sittings, user_sessions, as_of).where(F.col("gate") != "ongoing")
    r = roster(rosters).join(gate.select("sitting_id"), on="sitting_id", how="left_semi")
    scores = prefer_live(candidate_scores(answers), candidate_scores(results), CANDIDATE)
    s = one_session(user_sessions)
    out = r.join(scores, on=CANDIDATE, how="left").join(s, on=CANDIDATE, how="left")
    zero = F.lit(0).cast("bigint")
    total, att, cor = (F.coalesce(F.col(c), zero) for c in ("total", "attempted", "correct"))
    return out.select(
        "sitting_id", F.col("email").alias("CANDIDATE EMAIL"),
        session_status(F.col("expire"), as_of).alias("TEST STATUS"),
        total.alias("TOTAL QUESTIONS"), att.alias("ATTEMPTED"), cor.alias("CORRECT"),
        (att - cor).alias("WRONG"), float32_percent_text(cor, total).alias("PERCENTAGE"),
        float32_percent_text(cor, att).alias("ACCURACY"),
        F.expr("coalesce(time_taken, 0) div 60").alias("TIME TAKEN"),
        F.coalesce("restart", F.lit(0)).alias("RESTART"), F.coalesce("browser", F.lit(0)).alias("BROWSER SWITCH"))


def toppers_sheet(sittings: DataFrame, user_sessions: DataFrame, answers: DataFrame, results: DataFrame,
                  as_of: int, k: int = 5) -> DataFrame:
    """Per sitting that is not live, the top ``k`` per pool: from the live
    rows (by accuracy, then percentage) when the sitting has any, else from
    the archive (by percentage, then accuracy); ties kept.  Candidates
    without a session are dropped after ranking."""
    gate = sitting_result_gate(sittings, user_sessions, as_of).where(F.col("gate") != "ongoing").select("sitting_id")
    live = pool_top5_live(answers, k)
    live_sittings = answers.select("sitting_id").distinct()
    archived = pool_top5_archived(results.join(live_sittings, on="sitting_id", how="left_anti"), k)
    top = live.unionByName(archived).join(gate, on="sitting_id", how="left_semi")
    s = one_session(user_sessions)
    return top.join(s, on=CANDIDATE, how="inner").select(
        "sitting_id", F.col("pool_id").alias("POOL ID"), F.col("email").alias("CANDIDATE EMAIL"),
        session_status(F.col("expire"), as_of).alias("TEST STATUS"), F.col("total").alias("TOTAL QUESTIONS"),
        F.col("attempted").alias("ATTEMPTED"), F.col("correct").alias("CORRECT"),
        F.col("restart").alias("RESTART"), F.col("browser").alias("BROWSER SWITCH"))


def write_sheet(sheet: DataFrame, path: str, header: list[str], order: list[str]) -> None:
    """One folder per sitting (``sitting_id=<id>``), rows sorted within it; the
    sheet of a very large sitting continues over several files."""
    (sheet.select("sitting_id", *header).repartitionByRange("sitting_id", *order).sortWithinPartitions("sitting_id", *order)
     .write.options(**WRITE_OPTIONS).partitionBy("sitting_id").csv(path))


def export_results_csv(sheet: DataFrame, path: str) -> None:
    write_sheet(sheet, path, RESULT_HEADER, ["CANDIDATE EMAIL"])


def export_pool_toppers_csv(sheet: DataFrame, path: str) -> None:
    write_sheet(sheet, path, TOPPER_HEADER, ["POOL ID", "CANDIDATE EMAIL"])
