"""Reports of one small, hand-worked set of sittings."""

import pytest

from examlake.operators import maintenance, rankings, reports, rollups, scoring
from examlake.sources.tables import schema_of
from tests.test_marks import mark, store

AS_OF = 10_000
# Marks per pool: C right, W wrong, - unanswered.
PAPERS = {("ann", 1): ("CW", "CC"), ("bob", 1): ("--", "C-"), ("ann", 2): ("WW", "W-"), ("cy", 2): ("CC", "CW"), ("dee", 3): ("--", "W-")}
SESSIONS = [("ann", 1, 5000, 1200), ("bob", 1, 5000, 600), ("ann", 2, 3000, 1800), ("cy", 2, 3000, 900), ("dee", 3, 11000, 1800)]


@pytest.fixture(scope="module")
def exam(spark):
    def marks(sittings):
        return store(spark, [mark(who, at, {"C": 1, "W": 2, "-": 0}[m], ques=at + 10 * (pool == "math"), sitting=sitting, pool=pool)
                             for (who, sitting), paper in PAPERS.items() if sitting in sittings
                             for pool, part in zip(("logic", "math"), paper) for at, m in enumerate(part, 1)])
    sittings = spark.createDataFrame([(i, f"S{i}", "open", "t", "", 0, 0, "", "", None, None) for i in (1, 2, 3, 4)], schema_of("sittings"))
    enrolled = [(s, who) for who, s in PAPERS] + [(1, "eve"), (4, "eve")]
    users = spark.createDataFrame([(s, who, None, None) for s, who in enrolled], schema_of("rosters"))
    sessions = spark.createDataFrame([(who, s, end, end - taken, taken, 0, 0) for who, s, end, taken in SESSIONS], schema_of("user_sessions"))
    pools = spark.createDataFrame([("logic", "Logic", 0, None, None), ("math", "", 0, None, None)], schema_of("pools"))
    return {"sittings": sittings, "users": users, "sessions": sessions, "pools": pools, "answers": marks({1, 3}), "results": marks({2})}


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_gate_and_scorecard(exam):
    assert rows(scoring.sitting_result_gate(exam["sittings"], exam["sessions"], AS_OF), "sitting_id", "gate") == {
        (1, "finished"), (2, "finished"), (3, "ongoing"), (4, "no_sessions")}
    card = scoring.sitting_scorecard(exam["sittings"], exam["users"], exam["sessions"], exam["answers"], exam["results"], AS_OF)
    assert rows(card, "sitting_id", "email", "status", "total", "attempted", "correct", "wrong", "percentage", "accuracy") == {
        (1, "ann", "Completed", 4, 4, 3, 1, 75.0, 75.0), (1, "bob", "Completed", 4, 1, 1, 0, 25.0, 100.0),
        (1, "eve", "Not Started", 0, 0, 0, 0, 0.0, 0.0), (2, "ann", "Completed", 4, 3, 0, 3, 0.0, 0.0),
        (2, "cy", "Completed", 4, 4, 3, 1, 75.0, 75.0)}


def test_results_sheet(exam):
    sheet = reports.results_sheet(exam["sittings"], exam["users"], exam["sessions"], exam["answers"], exam["results"], AS_OF)
    assert rows(sheet.where("sitting_id < 3"), "sitting_id", "CANDIDATE EMAIL", "PERCENTAGE", "ACCURACY", "TIME TAKEN") == {
        (1, "ann", "75.00", "75.00", 20), (1, "bob", "25.00", "100.00", 10), (1, "eve", "0.00", "0.00", 0),
        (2, "ann", "0.00", "0.00", 30), (2, "cy", "75.00", "75.00", 15)}


def test_refresh_and_dashboards(exam):
    moved = maintenance.archive_answers(exam["answers"], exam["results"], exam["sessions"], AS_OF)
    assert rows(moved.answers, "sitting_id") == {(3,)} and rows(moved.results, "sitting_id") == {(1,), (2,)}
    assert moved.results.count() == 16
    roll = maintenance.refresh_rollups(moved.results, exam["pools"], exam["sittings"])
    bands = ["twenty", "forty", "sixty", "eighty", "hundred"]
    assert rows(rollups.sitting_histogram(roll.sitting_analytical), "sitting_id", "total", *bands) == {
        (1, 2, 0, 0, 0, 1, 1), (2, 2, 1, 0, 0, 1, 0)}
    assert rows(rollups.pool_histogram(roll.pool_analytical), "pool_id", "total", *bands) == {
        ("math", 3, 1, 0, 1, 0, 2), ("logic", 3, 2, 0, 1, 0, 1)}
    snapshots = maintenance.take_snapshots(roll, AS_OF)
    assert rows(snapshots.sitting_rank, "sitting_id", "ranking") == {(1, 1), (2, 2)}
    board = rankings.sitting_leaderboard(roll.pool_analytical, exam["sittings"], snapshots.sitting_rank, rollups.sitting_avg_time(exam["sessions"]))
    measures = ["total", "attempted", "correct", "accuracy", "percentage"]
    assert rows(board, "sitting_id", *measures, "time_taken", "trend") == {
        (1, 2, 2.5, 2.0, 80.0, 50.0, 900.0, "same"), (2, 2, 3.5, 1.5, 300 / 7, 37.5, 1350.0, "same")}
    board = rankings.pool_leaderboard(roll.pool_analytical, exam["pools"], snapshots.pool_rank)
    assert rows(board, "pool_id", "name", *measures) == {
        ("math", "math", 3, 2.0, 4 / 3, 200 / 3, 50.0), ("logic", "Logic", 3, 2.0, 1.0, 50.0, 37.5)}
    assert rows(rankings.sitting_top10(roll.pool_analytical).where("sitting_id = 1"), "place", "email") == {(1, "bob"), (2, "ann")}


def test_ranks_keep_ties_and_leave_gaps(spark):
    scores = spark.createDataFrame([(i, 1000, c) for i, c in enumerate((900, 900, 899, 500, 0, 1000), 1)],
                                   "sitting_id long, pool_total_attempted long, pool_total_correct long")
    assert rows(rankings.sitting_rank(scores), "sitting_id", "ranking") == {(6, 1), (1, 2), (2, 2), (3, 4), (4, 5), (5, 6)}


def test_rank_trend(spark):
    taken = [("a", 3, "2024-01-01"), ("a", 1, "2024-01-08"), ("b", 1, "2024-01-01"), ("b", 3, "2024-01-08"),
             ("c", 2, "2024-01-01"), ("c", 2, "2024-01-08"), ("d", 9, "2024-01-08"), ("a", 9, "2023-12-01")]
    ranks = spark.createDataFrame(taken, "pool_id string, ranking long, calculated_at string")
    assert rows(rankings.rank_trend(ranks, "pool_id"), "pool_id", "trend") == {("a", "down"), ("b", "up"), ("c", "same"), ("d", "same")}


def test_pool_toppers_keep_ties_and_differ_in_order(spark):
    tied = store(spark, [mark(f"c{i}", 1, 1) for i in range(7)])
    assert rankings.pool_top5_live(tied).count() == 7
    marks = [mark("x", i, 1 if i == 1 else 0) for i in range(1, 5)] + [mark("y", i, 1 if i < 4 else 2) for i in range(1, 5)]
    assert rows(rankings.pool_top5_live(store(spark, marks)), "rank", "email") == {(1, "x"), (2, "y")}
    assert rows(rankings.pool_top5_archived(store(spark, marks)), "rank", "email") == {(1, "y"), (2, "x")}
