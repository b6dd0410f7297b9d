"""Materialised rollups of the archive and the dashboards built on them.

``pool_rollup`` (one row per candidate, sitting and pool) is the stored
aggregate everything else reads; ``sitting_rollup`` narrows it to one row per
candidate and sitting.  Per-sitting and per-pool dashboards share one
implementation that takes the key column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions.metrics import percent, session_status

BANDS = ["twenty", "forty", "sixty", "eighty", "hundred"]


def _mark_counts(counted) -> list:
    """Questions, attempted (mark not 0), correct and non-null marks of the rows where ``counted`` holds."""
    m, k = F.col("marked_id"), F.col("answer_id")
    return [F.count(F.when(counted, F.col("ques_id"))).alias("pool_total_question"),
            F.count_if(counted & (m != 0)).alias("pool_total_attempted"),
            F.count_if(counted & (m == k)).alias("pool_total_correct"),
            F.count(F.when(counted, m)).alias("marks")]


def _with_ratios(counts: DataFrame, by: tuple = ()) -> DataFrame:
    return counts.select(
        *by, "email", "sitting_id", "pool_id", "pool_total_question", "pool_total_attempted",
        "pool_total_correct",
        percent(F.col("pool_total_correct"), F.col("marks")).alias("pool_percentage"),
        percent(F.col("pool_total_correct"), F.col("pool_total_attempted")).alias("pool_accuracy"))


def pool_rollup(results: DataFrame) -> DataFrame:
    """Per (email, sitting_id, pool_id) of the archive: questions, attempted
    (mark not 0), correct, percentage over the non-null marks, accuracy."""
    return _with_ratios(results.groupBy("email", "sitting_id", "pool_id").agg(*_mark_counts(F.lit(True))))


POOL_KEY = ["email", "sitting_id", "pool_id"]
COUNTS = ["pool_total_question", "pool_total_attempted", "pool_total_correct", "marks"]


def mark_counts(marks: DataFrame) -> DataFrame:
    """The stored form of ``pool_rollup``: plain counts, which can be added to."""
    return marks.groupBy(*POOL_KEY).agg(*_mark_counts(F.lit(True)))


def summed_counts(counts: DataFrame) -> DataFrame:
    """One row per candidate, sitting and pool from counts and changes to them."""
    return counts.groupBy(*POOL_KEY).agg(*[F.sum(c).alias(c) for c in COUNTS])


def changed_counts(stored: DataFrame, incoming: DataFrame, replaced: DataFrame) -> DataFrame:
    """Stored counts after ``incoming`` marks took the place of the ``replaced`` ones.

    Only the changed marks are counted; the archive is not read again.
    """
    gone = mark_counts(replaced).select(*POOL_KEY, *[(-F.col(c)).alias(c) for c in COUNTS])
    return summed_counts(stored.select(*POOL_KEY, *COUNTS).unionByName(mark_counts(incoming)).unionByName(gone))


def rollup_of_counts(counts: DataFrame) -> DataFrame:
    """``pool_rollup`` from its stored counts."""
    return _with_ratios(counts)


def pool_rollup_at(results: DataFrame, cut_offs: list[int]) -> DataFrame:
    """``pool_rollup`` of the rows created by each cut-off (epoch seconds, in
    column ``cut``), from one pass over the archive."""
    made = F.unix_seconds("created_at")
    counts = [F.struct(F.lit(cut).cast("bigint").alias("cut"), F.count_if(made <= cut).alias("rows"),
                       *_mark_counts(made <= cut)) for cut in cut_offs]
    per_cut = (results.groupBy("email", "sitting_id", "pool_id").agg(F.array(*counts).alias("cuts"))
               .select("email", "sitting_id", "pool_id", F.inline("cuts")).where("rows > 0"))
    return _with_ratios(per_cut, ("cut",))


def sitting_rollup(pool_analytical: DataFrame, by: tuple = ()) -> DataFrame:
    """Accuracy per (email, sitting_id): summed correct over summed attempted."""
    return (pool_analytical.groupBy(*by, "email", "sitting_id")
            .agg(percent(F.sum("pool_total_correct"), F.sum("pool_total_attempted")).alias("accuracy")))


def entity_totals(pool_analytical: DataFrame, key: str) -> DataFrame:
    """Per sitting or pool: distinct candidates, and attempted and correct per
    candidate, accuracy and percentage over the summed counts."""
    # One row per (key, email) first, so the distinct count is a plain count.
    per_candidate = pool_analytical.groupBy(key, "email").agg(
        F.sum("pool_total_question").alias("q"), F.sum("pool_total_attempted").alias("a"),
        F.sum("pool_total_correct").alias("c"))
    per_key = per_candidate.groupBy(key).agg(
        F.count(F.lit(1)).alias("total"), F.sum("q").alias("questions"),
        F.sum("a").alias("attempted_sum"), F.sum("c").alias("correct_sum"))
    n = F.greatest(F.col("total"), F.lit(1)).cast("double")
    return per_key.select(
        key, "total",
        (F.col("attempted_sum").cast("double") / n).alias("attempted"),
        (F.col("correct_sum").cast("double") / n).alias("correct"),
        percent(F.col("correct_sum"), F.col("attempted_sum")).alias("accuracy"),
        percent(F.col("correct_sum"), F.col("questions")).alias("percentage"),
        "questions", "attempted_sum", "correct_sum")


def sitting_avg_time(user_sessions: DataFrame) -> DataFrame:
    """Mean ``time_taken`` over the sessions of each sitting, open ones included."""
    return (user_sessions.groupBy("sitting_id")
            .agg((F.sum("time_taken").cast("double") / F.count("email")).alias("time_taken")))


def answer_mix(pool_analytical: DataFrame, key: str) -> DataFrame:
    """Per sitting or pool and per distinct candidate: questions, attempted,
    not attempted, correct and wrong."""
    t = entity_totals(pool_analytical, key)
    n = F.col("total").cast("double")
    return t.select(
        key, (F.col("questions").cast("double") / n).alias("total"),
        F.col("attempted"), (F.col("questions").cast("double") / n - F.col("attempted")).alias("not_attempted"),
        F.col("correct"), (F.col("attempted") - F.col("correct")).alias("wrong"))


def accuracy_histogram(scored: DataFrame, key: str, accuracy: str, by: tuple = ()) -> DataFrame:
    """Distinct candidates per key in all, and per accuracy band [0,20),
    [20,40), [40,60), [60,80), [80,100].  A candidate whose rows fall in two
    bands of one key counts once in each band and once in the total.

    Rows are first reduced to one per (key, email) with a flag per band, so
    no distinct aggregate (and no Expand) is needed.
    """
    acc = F.col(accuracy)
    edges = [(0, 20, False), (20, 40, False), (40, 60, False), (60, 80, False), (80, 100, True)]
    flags = []
    for name, (lo, hi, closed) in zip(BANDS, edges):
        upper = acc <= hi if closed else acc < hi
        flags.append(F.max(F.when((acc >= lo) & upper, 1).otherwise(0)).alias(name))
    per_candidate = scored.groupBy(*by, key, "email").agg(*flags)
    return per_candidate.groupBy(*by, key).agg(
        F.count(F.lit(1)).alias("total"), *[F.sum(b).cast("bigint").alias(b) for b in BANDS])


def sitting_histogram(sitting_analytical: DataFrame, by: tuple = ()) -> DataFrame:
    return accuracy_histogram(sitting_analytical, "sitting_id", "accuracy", by)


def pool_histogram(pool_analytical: DataFrame, by: tuple = ()) -> DataFrame:
    return accuracy_histogram(pool_analytical, "pool_id", "pool_accuracy", by)


def sitting_summary(sittings: DataFrame, colleges: DataFrame, rosters: DataFrame,
                  user_sessions: DataFrame, as_of: int) -> DataFrame:
    """Sitting details with ongoing (expire >= as_of), completed sessions and
    not_started = roster size - both (it can go negative with stray
    sessions)."""
    from examlake.operators.sittings import sitting_details
    from examlake.operators.scoring import roster
    sess = user_sessions.groupBy("sitting_id").agg(
        F.count_if(F.col("expire") >= as_of).alias("ongoing"),
        F.count_if(F.col("expire") < as_of).alias("completed"))
    size = roster(rosters).groupBy("sitting_id").agg(F.count(F.lit(1)).alias("roster_size"))
    d = sitting_details(sittings, colleges, as_of, ongoing=False)
    zero = F.lit(0).cast("bigint")
    return (d.join(sess, on="sitting_id", how="left").join(size, on="sitting_id", how="left")
            .withColumn("ongoing", F.coalesce("ongoing", zero))
            .withColumn("completed", F.coalesce("completed", zero))
            .withColumn("roster_size", F.coalesce("roster_size", zero))
            .withColumn("not_started", F.col("roster_size") - F.col("ongoing") - F.col("completed")))


POOL_ROLLUP_SQL = """
SELECT email, sitting_id, pool_id, count(ques_id) AS pool_total_question,
       count(*) FILTER (WHERE marked_id <> 0) AS pool_total_attempted,
       count(*) FILTER (WHERE marked_id = answer_id) AS pool_total_correct,
       CAST(count(*) FILTER (WHERE marked_id = answer_id) AS DOUBLE) * 100 / greatest(count(marked_id), 1),
       CAST(count(*) FILTER (WHERE marked_id = answer_id) AS DOUBLE) * 100
         / greatest(count(*) FILTER (WHERE marked_id <> 0), 1)
FROM results GROUP BY email, sitting_id, pool_id
"""

SITTING_HISTOGRAM_SQL = """
WITH pa AS ({pool_rollup}),
da AS (SELECT email, sitting_id, CAST(sum(pool_total_correct) AS DOUBLE) * 100 / greatest(sum(pool_total_attempted), 1) AS accuracy
       FROM pa GROUP BY email, sitting_id)
SELECT sitting_id, count(DISTINCT email),
       count(DISTINCT email) FILTER (WHERE accuracy >= 0 AND accuracy < 20),
       count(DISTINCT email) FILTER (WHERE accuracy >= 20 AND accuracy < 40),
       count(DISTINCT email) FILTER (WHERE accuracy >= 40 AND accuracy < 60),
       count(DISTINCT email) FILTER (WHERE accuracy >= 60 AND accuracy < 80),
       count(DISTINCT email) FILTER (WHERE accuracy >= 80 AND accuracy <= 100)
FROM da GROUP BY sitting_id
"""
