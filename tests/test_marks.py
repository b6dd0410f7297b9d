"""Every mark counts once; questions and candidates judged by hand-made marks."""

import datetime as dt

from examlake.operators import changes, entities, maintenance, question_marks, scoring
from examlake.sources.tables import schema_of

T = [dt.datetime(2024, 1, d) for d in range(1, 10)]


def mark(email, index, marked, key=1, ques=None, at=1, sitting=1, pool="p"):
    """A made-up mark."""
    return (email, sitting, pool, ques or index, marked, key, index, T[0], T[at])


def store(spark, rows):
    return spark.createDataFrame(rows, schema_of("answers"))


def test_repeated_and_late_marks_count_once(spark):
    archive = store(spark, [mark("a", 1, 1), mark("a", 1, 1), mark("a", 2, 3), mark("a", 3, 0)])
    live = store(spark, [mark("a", 2, 1, at=5), mark("a", 2, 4, at=4), mark("b", 1, 1, sitting=2), mark("b", 1, 2, at=0, sitting=2)])
    sessions = spark.createDataFrame([("a", 1, 50, 0, 0, 0, 0), ("b", 2, 200, 0, 0, 0, 0)], schema_of("user_sessions"))
    m = maintenance.current_marks(live, archive, sessions, 100)
    scores = scoring.prefer_live(scoring.candidate_scores(m.answers), scoring.candidate_scores(m.results), scoring.CANDIDATE)
    assert {(r.email, r.total, r.attempted, r.correct, r.wrong, r.source) for r in scores.collect()} == {
        ("a", 3, 2, 2, 0, "archive"), ("b", 1, 1, 1, 0, "live")}


def test_question_statistics(spark):
    live = store(spark, [mark("a", 1, 1), mark("a", 2, 2), mark("b", 1, 3), mark("b", 2, None), mark("c", 1, 3)])
    old = store(spark, [mark("a", 1, 9, at=8), mark("c", 1, 1, sitting=2)])
    questions = spark.createDataFrame([(i, "", "string", "p", 1, "", None, None) for i in (1, 2, 3)], schema_of("questions"))
    got = {r.question_id: tuple(r)[2:] for r in question_marks.question_statistics(questions, live, old).collect()}
    assert got == {1: (4, 4, 2, 50.0, 0.0, 0.0, 3, 2), 2: (2, 1, 0, 0.0, None, 50.0, 2, 1), 3: (0, 0, 0, 0.0, None, None, None, 0)}


def test_regrading_follows_the_only_correct_option(spark):
    live = store(spark, [mark("a", 1, 7), mark("a", 2, 1), mark("a", 3, None)])
    options = spark.createDataFrame([(7, "", 1, "", True, "", None, None), (8, "", 2, "", True, "", None, None),
                                     (9, "", 2, "", True, "", None, None)], schema_of("question_options"))
    got = question_marks.regrade_marks(live, store(spark, []), options).collect()
    assert [tuple(r) for r in got] == [(1, "a", 3, 1, 1, 2)]
    again = question_marks.regrade_marks(question_marks.rekeyed(live, options), store(spark, []), options).first()
    assert (again.rekeyed, again.correct_before, again.correct_after) == (0, 2, 2)


def test_renames_and_deletions(spark):
    def frame(rows, ddl):
        return spark.createDataFrame(rows, ddl)
    tables = {"pools": frame([("a", "A"), ("b", "B"), ("c", "C")], "id string, name string"),
              "tests": frame([("t", "T"), ("u", "U")], "id string, name string"), "job_teams": frame([("x", "X")], "id string, name string"),
              "test_pools": frame([("t", "a"), ("u", "b")], "test_id string, pool_id string"),
              "results": frame([("a",), ("c",)], "pool_id string"), "jobs": frame([("x", "X")], "team_id string, team_name string"),
              "sittings": frame([(1, "t"), (2, "t")], "id long, test_id string"), "rosters": frame([(1,)], "sitting_id long")}
    asked = [(1, "pool", "a", "New"), (2, "pool", "b", "new"), (3, "pool", "b", "c"), (4, "pool", "z", "Z"), (5, "test", "t", "!"),
             (6, "team", "x", "Y 1"), (7, "team", "x", " Y 2 "), (8, "test", "u", "U!")]
    out = entities.rename_entities(tables, frame(asked, "request_id long, kind string, entity_id string, new_name string"))
    assert {r.request_id: r.outcome for r in out["report"].collect()} == {
        1: "ok", 2: "taken", 3: "taken", 4: "missing", 5: "empty_slug", 6: "ok", 7: "missing", 8: "ok"}
    assert {r.pool_id for r in out["results"].collect()} == {"new", "c"}
    assert tuple(out["jobs"].first()) == ("y-1", "Y 1")
    asked = [(1, "pool", "a", None), (2, "pool", "c", None), (3, "pool", "c", None), (4, "test", "t", None), (5, "test", "u", None),
             (6, "sitting", None, 1), (7, "sitting", None, 2), (8, "sitting", None, 3)]
    out = entities.delete_entities(tables, frame(asked, "request_id long, kind string, entity_id string, sitting_id long"))
    assert {r.request_id: r.outcome for r in out["report"].collect()} == {
        1: "in_use", 2: "ok", 3: "repeated", 4: "in_use", 5: "ok", 6: "in_use", 7: "ok", 8: "missing"}
    assert [tuple(r) for r in out["test_pools"].collect()] == [("t", "a")] and out["sittings"].count() == 1


def test_batches_of_sitting_edits(spark):
    """Made-up requests: a shared name, two edits of one sitting, an earlier rejected request."""
    old = spark.createDataFrame([(i, n, "open", "t", "", 1, 2, "", "", None, None) for i, n in ((1, "A"), (2, "A"), (3, "C"))],
                                schema_of("sittings"))
    tests = spark.createDataFrame([("t", "T", 0, 60, None, None)], schema_of("tests"))
    colleges = spark.createDataFrame([], schema_of("colleges"))
    asked = [(1, 1, "A", "t"), (2, 3, "C", "t"), (3, 3, "D", "t"), (4, None, "E", "gone"), (5, None, "E", "t"), (6, None, "E", "t")]
    batch = spark.createDataFrame([(r, i, "open", n, t, "", "1", "2", "", "") for r, i, n, t in asked],
                                  "row int, sitting_id long, type string, name string, test_id string, college_id string, "
                                  "start string, end string, start_str string, end_str string")
    out = changes.upsert_sittings(old, batch, tests, colleges)
    assert {r.row: r.outcome for r in out["report"].collect()} == {
        1: "name_taken", 2: "superseded", 3: "ok", 4: "test_missing", 5: "ok", 6: "name_taken"}
    users = spark.createDataFrame([(1, " Ann@X.io", None, None)], schema_of("rosters"))
    asked = spark.createDataFrame([(1, 1, "ann@x.io"), (2, 1, "bob@x.io")], "row int, sitting_id long, email string")
    got = changes.enroll_candidates(users, old, asked)["report"]
    assert {r.row: r.outcome for r in got.collect()} == {1: "duplicate", 2: "ok"}
