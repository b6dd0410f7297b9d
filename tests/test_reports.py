"""Rows of the views and lists, worked out by hand for the small exam."""

import pytest

from examlake.operators import catalog, maintenance, rankings, rollups, scoring, sessions, sittings, validation
from examlake.sources.tables import schema_of
from tests.test_worked_example import AS_OF, exam, rows  # exam is a fixture

DAY = 86_400


@pytest.fixture
def layout(spark):
    """The quotas of the exam's test."""
    return spark.createDataFrame([(1, "t", "logic", 3, None, None), (2, "t", "math", 2, None, None)], schema_of("test_pools"))


@pytest.fixture
def rollup(exam):
    moved = maintenance.archive_answers(exam["answers"], exam["results"], exam["sessions"], AS_OF)
    return maintenance.refresh_rollups(moved.results, exam["pools"], exam["sittings"]).pool_analytical


def test_scores_and_breakdown_by_pool(exam, layout):
    assert rows(scoring.candidate_pool_scores(exam["answers"]), "sitting_id", "email", "pool_id", "total", "attempted",
                "not_attempted", "correct", "wrong") == {
        (1, "ann", "logic", 2, 2, 0, 1, 1), (1, "ann", "math", 2, 2, 0, 2, 0), (1, "bob", "logic", 2, 0, 2, 0, 0),
        (1, "bob", "math", 2, 1, 1, 1, 0), (3, "dee", "logic", 2, 0, 2, 0, 0), (3, "dee", "math", 2, 1, 1, 0, 1)}
    found = scoring.candidate_pool_breakdown(exam["sittings"], layout, exam["pools"], exam["sessions"], exam["answers"],
                                             exam["results"], AS_OF)
    assert rows(found.where("sitting_id <> 2"), "email", "pool_id", "total", "attempted", "correct", "wrong", "percentage") == {
        ("ann", "logic", 3, 2, 1, 1, 100 / 3), ("ann", "math", 2, 2, 2, 0, 100), ("ann", None, 4, 4, 3, 1, 75),
        ("bob", "logic", 3, 0, 0, 0, 0), ("bob", "math", 2, 1, 1, 0, 50), ("bob", None, 4, 1, 1, 0, 25)}
    assert found.where("sitting_id = 2").count() == 6


def test_answer_mixes(rollup):
    columns = ("total", "attempted", "not_attempted", "correct", "wrong")
    assert rows(rankings.sitting_answer_mix(rollup), "sitting_id", *columns) == {(1, 4, 2.5, 1.5, 2, 0.5), (2, 4, 3.5, 0.5, 1.5, 2)}
    found = {r.pool_id: tuple(r)[1:] for r in rankings.pool_answer_mix(rollup).select("pool_id", *columns).collect()}
    assert found == {"math": pytest.approx((8 / 3, 2, 2 / 3, 4 / 3, 2 / 3)), "logic": pytest.approx((8 / 3, 2, 2 / 3, 1, 1))}


def test_lists_of_candidates(exam, layout, rollup):
    top = rankings.sitting_pool_top10(rollup, exam["sittings"], layout, exam["pools"]).where("sitting_id = 1")
    assert rows(top, "pool_name", "place", "email", "accuracy") == {
        ("math", 1, "ann", 100), ("math", 2, "bob", 100), ("Logic", 1, "ann", 50), ("Logic", 2, "bob", 0)}
    page = rankings.sitting_candidates_page(rollup, exam["sessions"], page=1).where("sitting_id = 1")
    assert rows(page, "position", "email", "accuracy", "time_taken", "average_time_taken", "candidates") == {
        (1, "bob", 100, 600, 600, 2), (2, "ann", 75, 1200, 300, 2)}
    second = rankings.pool_candidates_page(rollup, page=2, page_size=2)
    assert rows(second, "pool_id", "position", "email", "candidates") == {("math", 3, "cy", 3), ("logic", 3, "bob", 3)}
    status = scoring.roster_status(exam["users"], exam["sessions"], AS_OF)
    assert rows(status.where("sitting_id in (1, 3)"), "sitting_id", "position", "email", "status", "roster_size") == {
        (1, 1, "ann", "Completed", 3), (1, 2, "bob", "Completed", 3), (1, 3, "eve", "Not Started", 3), (3, 1, "dee", "Ongoing", 1)}


def test_histograms_compare_the_two_latest(spark):
    weeks = [(1, 3, 1, 0, 0, 0, 2, "2024-01-01"), (1, 4, 1, 1, 0, 0, 2, "2024-01-08"), (1, 5, 1, 1, 1, 0, 2, "2024-01-15")]
    taken = spark.createDataFrame(weeks, "sitting_id long, total long, twenty long, forty long, sixty long, eighty long, "
                                  "hundred long, at string").selectExpr("*", "timestamp(at) calculated_at")
    found = rankings.histogram_compare(taken, "sitting_id")
    assert {tuple(r) for r in found.collect()} == {(1, 1, "15 Jan", 1, 1, 1, 0, 2), (1, 2, "8 Jan", 1, 1, 0, 0, 2)}


def test_summary_and_list_of_sittings(spark, exam):
    colleges = spark.createDataFrame([], schema_of("colleges"))
    summary = rollups.sitting_summary(exam["sittings"], colleges, exam["users"], exam["sessions"], AS_OF)
    assert rows(summary, "sitting_id", "ongoing", "completed", "not_started") == {(1, 0, 2, 1), (2, 0, 2, 0), (3, 1, 0, 0), (4, 0, 0, 1)}
    assert rows(sittings.sitting_list(exam["sittings"], exam["users"], AS_OF), "sitting_id", "users") == {(1, 3), (2, 2), (3, 1), (4, 1)}


def test_resume_position(exam):
    found = sessions.resume_position(exam["answers"], exam["sessions"], AS_OF)
    assert {tuple(r) for r in found.collect()} == {(3, "dee", "logic", 1, 0, 1000)}


@pytest.fixture
def campus(spark):
    """Sitting 1 at a college, 2 open and over, 3 of a test that is gone."""
    made = [(1, "Spring", "college", "t", "c", 0, 9 * DAY), (2, "Open", "open", "t", "c", 0, DAY), (3, "Old", "college", "gone", "x", 0, 9 * DAY)]
    return {
        "sittings": spark.createDataFrame([(*s, "", "", None, None) for s in made], schema_of("sittings")),
        "colleges": spark.createDataFrame([("c", "City", "Pune", None, None)], schema_of("colleges")),
        "tests": spark.createDataFrame([("t", "Test", 0, 600, None, None)], schema_of("tests")),
        "rosters": spark.createDataFrame([(1, " Ann@b.co", None, None), (1, "ann@b.co", None, None), (2, "bob@b.co", None, None),
                                          (3, "ann@b.co", None, None)], schema_of("rosters")),
        "sessions": spark.createDataFrame([("ann@b.co", 3, 100, 0, 0, 1, 2), ("bob@b.co", 2, 5 * DAY, 7, 9, 0, 0), ("x@b.co", 9, 50, 0, 0, 0, 0)],
                                          schema_of("user_sessions"))}


def test_details_pending_and_completed(campus):
    c = campus
    assert rows(sittings.sitting_details(c["sittings"], c["colleges"], 0), "sitting_id", "college_id", "college_name", "college_location") == {
        (1, "c", "City", "Pune"), (2, "", "", ""), (3, "x", "", "")}
    pending = sittings.pending_sittings(c["sittings"], c["colleges"], c["rosters"], c["sessions"], 2 * DAY)
    assert rows(pending, "email", "sitting_id", "college_name") == {("ann@b.co", 1, "City")}
    done = sittings.completed_tests(c["sittings"], c["tests"], c["sessions"], 5 * DAY)
    assert {tuple(r) for r in done.collect()} == {("bob@b.co", 2, "Open", "Test", 5 * DAY)}
    sent = sittings.build_invitations(c["sittings"], c["colleges"], c["rosters"]).where("sitting_id = 2")
    assert {tuple(r) for r in sent.collect()} == {(2, "bob@b.co", "Open", "", "https://exam.example.org/login", "exam.example.org",
                                                   "1st Jan 1970, 05:30 AM (IST)", "2nd Jan 1970, 05:30 AM (IST)")}


def test_purge_and_backfill(spark, campus):
    c = campus
    marks = spark.createDataFrame([], schema_of("answers"))
    left = maintenance.purge_orphans(c["tests"], c["sittings"], c["rosters"], c["sessions"], marks, marks)
    assert rows(left.sittings, "id") == {(1,), (2,)} and left.rosters.count() == 3 and rows(left.user_sessions, "email") == {("bob@b.co",)}
    sessions_ = spark.createDataFrame([("a", 1, 5000, 0, 0, 0, 0), ("b", 1, 5000, 4000, 0, 0, 0), ("c", 3, 5000, 0, 0, 0, 0)],
                                      schema_of("user_sessions"))
    filled = maintenance.backfill_sessions(sessions_, c["sittings"], c["tests"])
    assert rows(filled, "email", "start", "time_taken") == {("a", 4400, 600), ("b", 4000, 600), ("c", 0, 0)}


def test_start_requests(spark, campus):
    c = campus
    quotas = spark.createDataFrame([(1, "t", "p", 5, None, None)], schema_of("test_pools"))
    asked = [(1, "ann@b.co", 1, "t"), (2, "ann@b.co", 1, "no"), (3, "ann@b.co", 8, "t"), (4, "ann@b.co", 3, "t"), (5, "bob@b.co", 2, "t"),
             (6, "bob@b.co", 1, "t")]
    requests = spark.createDataFrame(asked, "attempt_id long, email string, sitting_id long, test_id string").selectExpr(
        "*", f"timestamp_seconds({2 * DAY}) AS requested_at")

    def outcomes(as_of, quotas):
        found = sessions.check_eligibility(requests, c["tests"], c["sittings"], c["rosters"], quotas, c["sessions"], as_of)
        return {r.attempt_id: r.outcome for r in found.collect()}
    assert outcomes(None, quotas) == {1: "start", 2: "test_missing", 3: "sitting_missing", 4: "test_mismatch", 5: "sitting_ended",
                                      6: "not_enrolled"}
    assert outcomes(1000, quotas)[5] == "resume" and outcomes(1000, quotas.limit(0))[1] == "no_questions"


def test_teams_and_postings(spark):
    teams = spark.createDataFrame([("a", "Alpha", "", None, None), ("b", "Beta", "x", None, None)], schema_of("job_teams"))
    jobs = spark.createDataFrame([("j2", "Two", "", "", "body", "a", "Old name", None, None, None),
                                  ("j1", "One", "s", "l", "", "a", "Alpha", ["sql"], None, None),
                                  ("j3", "Three", "", "", "", "gone", "Gone", [], None, None)], schema_of("jobs"))
    found = {r.team_id: [(j.job_id, j.skills) for j in r.jobs] for r in catalog.jobs_by_team(teams, jobs).collect()}
    assert found == {"a": [("j1", ["sql"]), ("j2", [])], "b": []}
    assert rows(catalog.job_details(jobs, teams), "job_id", "body", "team_name") == {("j1", "", "Alpha"), ("j2", "body", "Alpha"), ("j3", "", "")}


def test_roster_addresses(spark):
    given = [(1, a) for a in ("A@B.com", "a@b.com", " a@b.com", "a@b.c", "", "a@b.com\n")] + [(2, "a@b.com")]
    found = validation.clean_emails(spark.createDataFrame([(*g, None, None) for g in given], schema_of("rosters")))
    assert rows(found, "sitting_id", "user_email", "email", "outcome") == {
        (1, "A@B.com", "a@b.com", "ok"), (1, "a@b.com", "a@b.com", "repeated"), (1, " a@b.com", " a@b.com", "invalid"),
        (1, "a@b.c", "a@b.c", "invalid"), (1, "", "", "blank"), (1, "a@b.com\n", "a@b.com\n", "invalid"), (2, "a@b.com", "a@b.com", "ok")}
