from pyspark.sql import functions as F

from examlake.operators import sessions
from examlake.plans import results as jobs
from examlake.sources.tables import empty_table, load_tables


def test_dealing_is_distinct_meets_quota_and_is_reproducible(spark, sf001):
    dealt = jobs.assign_questions(spark, sf001, seed="7").cache()
    # No question twice for one candidate and pool; indexes run 1..n.
    per = dealt.groupBy("sitting_id", "email", "pool_id").agg(
        F.count("*").alias("n"), F.count_distinct("ques_id").alias("d"), F.max("ques_index").alias("m"))
    assert per.where((F.col("n") != F.col("d")) | (F.col("m") != F.col("n"))).count() == 0
    # Each pool gets min(quota, bank size) questions.
    t = load_tables(spark, sf001)
    bank = t.questions.groupBy("pool_id").agg(F.count("*").alias("bank"))
    quota = (t.test_pools.groupBy("test_id", "pool_id").agg(F.min("id").alias("first"))
             .join(t.test_pools.select(F.col("id").alias("first"), "no_of_questions"), "first"))
    want = (t.sittings.select(F.col("id").alias("sitting_id"), "test_id").join(quota, "test_id")
            .join(bank, "pool_id", "left")
            .select("sitting_id", "pool_id", F.least("no_of_questions", F.coalesce("bank", F.lit(0))).alias("want")))
    bad = per.join(want, ["sitting_id", "pool_id"]).where(F.col("n") != F.col("want"))
    assert bad.count() == 0
    # Same seed, same deal, whatever the partitioning.
    cols = ["email", "sitting_id", "pool_id", "ques_id", "ques_index"]
    first = dealt.select(*cols)
    again = jobs.assign_questions(spark, sf001, seed="7").repartition(3).select(*cols)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_candidates_with_answers_are_skipped(spark):
    # Made-up rows for the test.
    sittings = spark.createDataFrame([(1, "t")], "id BIGINT, test_id STRING")
    test_pools = spark.createDataFrame([(1, "t", "p", 2)], "id BIGINT, test_id STRING, pool_id STRING, no_of_questions INT")
    questions = spark.createDataFrame([(i, "p", 100 + i) for i in range(1, 6)], "id BIGINT, pool_id STRING, answer_id BIGINT")
    cands = spark.createDataFrame([(1, "a@x.io"), (1, "b@x.io")], "sitting_id BIGINT, email STRING")
    answers = empty_table(spark, "answers").unionByName(spark.createDataFrame(
        [("a@x.io", 1, "p", 1, 0, 101, 1, None, None)], empty_table(spark, "answers").schema))
    out = sessions.assign_questions(cands, sittings, test_pools, questions, answers).collect()
    assert {r.email for r in out} == {"b@x.io"} and len(out) == 2
    assert all(r.answer_id == 100 + r.ques_id and r.marked_id == 0 for r in out)


def test_replayed_sessions_open_once_and_count_restarts(spark):
    # Made-up attempts: three requests of one candidate, the last after expiry.
    checked = spark.createDataFrame(
        [(1, "a@x.io", 1, 100, 600, None, "start"), (2, "a@x.io", 1, 300, 600, None, "start"),
         (3, "a@x.io", 1, 900, 600, None, "start")],
        "attempt_id BIGINT, email STRING, sitting_id BIGINT, clock BIGINT, duration BIGINT, expire BIGINT, outcome STRING")
    out = sessions.open_sessions(checked, empty_table(spark, "user_sessions")).collect()
    assert len(out) == 1
    s = out[0]
    assert (s.start, s.expire, s.time_taken, s.restart) == (100, 700, 600, 1)
