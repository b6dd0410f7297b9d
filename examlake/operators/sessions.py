"""Test sittings: eligibility, question dealing, sessions and resume points.

A request to start a test is checked against the tables; eligible new
candidates are dealt their questions and get a fixed-length session, and
candidates coming back before expiry resume where they left off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions.joins import broadcast_if_small
from examlake.functions.text import strip_space
from examlake.operators.scoring import CANDIDATE, one_session, roster


def distinct_attempts(start_attempts: DataFrame) -> DataFrame:
    """Attempts with redeliveries removed (one row per attempt_id, the
    earliest arrival) and emails trimmed and lower-cased."""
    first = F.min(F.struct("received_at", "requested_at", "email", "sitting_id", "test_id"))
    return (start_attempts.groupBy("attempt_id").agg(first.alias("a"))
            .select("attempt_id", F.lower(strip_space(F.col("a.email"))).alias("email"),
                    "a.sitting_id", "a.test_id", "a.requested_at", "a.received_at"))


def check_eligibility(attempts: DataFrame, tests: DataFrame, sittings: DataFrame, rosters: DataFrame,
                      test_pools: DataFrame, user_sessions: DataFrame, as_of: int | None = None) -> DataFrame:
    """Classify each attempt (attempt_id, email, sitting_id, test_id,
    requested_at).  The clock is ``as_of`` when given, else the attempt's
    own request time.  Checks in order: test exists, sitting exists, the sitting
    uses that test, the sitting has not ended, the email is enrolled, the
    test has questions; then 'start' without a session, 'expired' when the
    session expired before the clock, else 'resume'."""
    clock = F.lit(as_of).cast("bigint") if as_of is not None else F.unix_seconds("requested_at")
    t = tests.select(F.col("id").alias("test_id"), F.col("duration")).withColumn("_test", F.lit(True))
    d = sittings.select(F.col("id").alias("sitting_id"), F.col("test_id").alias("sitting_test"), "end_time")
    quota = test_pools.groupBy("test_id").agg(F.sum("no_of_questions").alias("quota"))
    enrolled = roster(rosters).withColumn("_enrolled", F.lit(True))
    sess = one_session(user_sessions).select(*CANDIDATE, "expire")
    a = (attempts.withColumn("clock", clock)
         .join(t, on="test_id", how="left").join(d, on="sitting_id", how="left")
         .join(quota, on="test_id", how="left").join(enrolled, on=CANDIDATE, how="left")
         .join(sess, on=CANDIDATE, how="left"))
    outcome = (F.when(F.col("_test").isNull(), "test_missing")
               .when(F.col("end_time").isNull(), "sitting_missing")
               .when(F.col("sitting_test") != F.col("test_id"), "test_mismatch")
               .when(F.col("end_time") < F.col("clock"), "sitting_ended")
               .when(F.col("_enrolled").isNull(), "not_enrolled")
               .when(F.coalesce(F.col("quota"), F.lit(0)) == 0, "no_questions")
               .when(F.col("expire").isNull(), "start")
               .when(F.col("expire") < F.col("clock"), "expired").otherwise("resume"))
    return a.select("attempt_id", "email", "sitting_id", "test_id", "requested_at", "clock", "duration",
                    "expire", outcome.alias("outcome"))


def question_sample_order(seed: str, sitting_id: Column, email: Column, ques_id: Column) -> Column:
    """A reproducible pseudo-random order of a candidate's questions that
    does not depend on how the data is partitioned."""
    return F.md5(F.concat_ws(":", F.lit(seed), sitting_id.cast("string"), email, ques_id.cast("string")))


def assign_questions(candidates: DataFrame, sittings: DataFrame, test_pools: DataFrame, questions: DataFrame,
                     answers: DataFrame, seed: str = "0") -> DataFrame:
    """Deal questions to (sitting_id, email) candidates that have no answer
    rows yet: per pool of the sitting's test, min(quota, bank size) distinct
    questions of the pool, numbered from 1, with the answer key copied and
    the mark set to 0.

    Each pool's questions form one array, which joins to the candidates, is
    sorted in each candidate's own order and cut to the quota.
    """
    todo = candidates.select(*CANDIDATE).distinct().join(answers.select(*CANDIDATE).distinct(),
                                                         on=CANDIDATE, how="left_anti")
    first_listing = Window.partitionBy("test_id", "pool_id").orderBy("id")
    layout = (test_pools.withColumn("_n", F.row_number().over(first_listing)).where(F.col("_n") == 1)
              .select("test_id", "pool_id", F.col("no_of_questions").alias("quota")).where(F.col("quota") > 0))
    plan = (todo.join(sittings.select(F.col("id").alias("sitting_id"), "test_id"), on="sitting_id")
            .join(layout, on="test_id"))
    bank = questions.groupBy("pool_id").agg(F.collect_list(F.struct(F.col("id").alias("ques_id"), "answer_id")).alias("bank"))
    shuffled = F.array_sort(F.transform("bank", lambda q: F.struct(
        question_sample_order(seed, F.col("sitting_id"), F.col("email"), q["ques_id"]).alias("place"),
        q["ques_id"].alias("ques_id"), q["answer_id"].alias("answer_id"))))
    dealt = plan.join(broadcast_if_small(bank, 10_000), on="pool_id").select(
        "email", "sitting_id", "pool_id", F.posexplode(F.slice(shuffled, F.lit(1), F.col("quota"))).alias("at", "q"))
    return dealt.select("email", "sitting_id", "pool_id", "q.ques_id", F.lit(0).cast("bigint").alias("marked_id"),
                        "q.answer_id", (F.col("at") + 1).alias("ques_index"), F.current_timestamp().alias("created_at"),
                        F.lit(None).cast("timestamp").alias("updated_at"))


def open_sessions(checked: DataFrame, user_sessions: DataFrame) -> DataFrame:
    """Next state of the sessions after a batch of checked attempts.

    Per candidate, the first 'start' attempt opens a session of the test's
    length (start = its clock, expire = start + duration, time_taken =
    duration); every later eligible attempt up to expiry counts as a
    restart; attempts after expiry are refused.  Existing sessions only
    gain restarts.
    """
    ok = checked.where(F.col("outcome").isin("start", "resume"))
    per = ok.groupBy(*CANDIDATE).agg(
        F.min("clock").alias("first_clock"), F.first("duration", ignorenulls=True).alias("duration"),
        F.max("expire").alias("old_expire"), F.collect_list("clock").alias("clocks"))
    # The clock list of one candidate is bounded by their own requests.
    expire = F.coalesce(F.col("old_expire"), F.col("first_clock") + F.col("duration"))
    opened = F.col("old_expire").isNull()
    within = F.size(F.filter("clocks", lambda c: c <= expire))
    restarts = within - F.when(opened, 1).otherwise(0)
    changes = per.select(*CANDIDATE, opened.alias("opened"), expire.alias("expire"),
                         F.col("first_clock").alias("start"), F.col("duration").alias("time_taken"),
                         restarts.alias("new_restarts"))
    merged = user_sessions.join(changes.where(~F.col("opened")).select(*CANDIDATE, "new_restarts"),
                                on=CANDIDATE, how="left")
    kept = merged.select("email", "sitting_id", "expire", "start", "time_taken", "browser",
                         (F.col("restart") + F.coalesce(F.col("new_restarts"), F.lit(0))).cast("int")
                         .alias("restart"))
    fresh = changes.where(F.col("opened")).select(
        "email", "sitting_id", "expire", "start", "time_taken", F.lit(0).alias("browser"),
        F.col("new_restarts").cast("int").alias("restart"))
    return kept.unionByName(fresh)


def resume_position(answers: DataFrame, user_sessions: DataFrame, as_of: int) -> DataFrame:
    """Per session still open at ``as_of``: the pool and index of the most
    recently updated answer (untouched rows first, then by pool and
    index), progress = max(answered - 1, 0) and seconds left."""
    sess = one_session(user_sessions).where(F.col("expire") >= as_of).select(*CANDIDATE, "expire")
    marks = answers.join(sess.select(*CANDIDATE), on=CANDIDATE, how="left_semi")
    w = Window.partitionBy(*CANDIDATE).orderBy(F.col("updated_at").desc_nulls_first(), "pool_id", "ques_index")
    last = (marks.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .select(*CANDIDATE, F.col("pool_id").alias("next_pool"), F.col("ques_index").alias("next_index")))
    answered = marks.groupBy(*CANDIDATE).agg(F.count_if(F.col("marked_id") != 0).alias("answered"))
    return (sess.join(last, on=CANDIDATE, how="left").join(answered, on=CANDIDATE, how="left")
            .select(*CANDIDATE, "next_pool", "next_index",
                    F.greatest(F.coalesce(F.col("answered"), F.lit(0)) - 1, F.lit(0)).alias("progress"),
                    (F.col("expire") - F.lit(as_of)).alias("seconds_left")))
