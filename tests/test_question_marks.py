from examlake.operators import question_marks
from examlake.plans import catalog as jobs
from examlake.sources import marks_by_pool
from examlake.sources.tables import load_tables, schema_of
from tests.helpers import assert_same, duck
from tests.test_marks import mark, store


def test_leaked_questions_match_reference_sql(spark, sf001):
    assert_same(jobs.leaked_questions(spark, sf001), duck(sf001), question_marks.LEAKED_QUESTIONS_SQL)


def test_leaked_question_of_a_small_sitting(spark):
    """Each candidate has question 1 and one other, right for all; T[at] is a day of January 2024."""
    late = {"a": 1, "b": 1, "c": 2}
    early = {"d": 1, "e": 2, "f": 2}
    rows = [(who, 1, "p", ques, marked if ques == 1 else 1, 1, ques, day, None)
            for day, group in (("2024-01-05", late), ("2024-01-01", early)) for who, marked in group.items() for ques in (1, 2)]
    marks = spark.createDataFrame(rows, "email string, sitting_id long, pool_id string, ques_id long, marked_id long, "
                                  "answer_id long, ques_index int, created_at string, updated_at timestamp")
    marks = marks.withColumn("created_at", marks.created_at.cast("timestamp"))
    found = {r.question_id: r for r in question_marks.leaked_questions(marks, marks.limit(0), "2024-01-03").collect()}
    assert tuple(found[1])[1:3] == (3, 3) and found[1].odds_ratio == 4.0      # (2 * 2 / 6) / (1 * 1 / 6)
    assert round(found[1].early_accuracy, 6) == 33.333333 and round(found[1].late_accuracy, 6) == 66.666667
    assert found[2].odds_ratio is None and found[2].late_accuracy == 100


def test_marks_of_one_test_leave_other_pools_unread(spark, sf001, tmp_path):
    archive = store(spark, [mark("a", 1, 1, pool="x"), mark("a", 1, 1, pool="x"), mark("a", 2, 1, pool=""), mark("b", 1, 1, pool="y")])
    pools = spark.createDataFrame([(i, test, pool, 1, None, None) for i, (test, pool) in enumerate(
        [("t", "x"), ("t", "x"), ("t", ""), ("u", "y"), ("t", "unknown")])], schema_of("test_pools"))
    folder = str(tmp_path / "marks")
    marks_by_pool.store_marks(archive, folder)
    rows = marks_by_pool.marks_of_test(spark, folder, pools, "t").collect()
    assert sorted((r.email, r.pool_id, r.ques_index) for r in rows) == [("a", "", 2), ("a", "x", 1), ("a", "x", 1)]
    assert marks_by_pool.marks_of_test(spark, folder, pools, "none").count() == 0
    t = load_tables(spark, sf001)
    found = jobs.scan_table(spark, sf001)
    wanted = t.results.join(t.test_pools.where("test_id = 'backend-hiring-round-1'"), "pool_id", "left_semi").select(*found.columns)
    assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty() and not found.isEmpty()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()


def test_marks_are_grouped_by_candidate_without_moving_again(spark):
    marks = store(spark, [mark("ann", 1, 1), mark("bob", 1, 2)])
    grouped = question_marks.every_mark(marks, marks).groupBy("sitting_id", "email").count()
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and {r["count"] for r in grouped.collect()} == {1}
