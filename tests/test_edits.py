"""Batches of added and edited rows; all names are made up."""

from examlake.operators import changes
from examlake.sources.tables import schema_of
from tests.test_worked_example import rows

OPTION = "array<struct<value:string,type:string,image_url:string,is_correct:boolean>>"


def test_added_pools_and_tests(spark):
    pools = spark.createDataFrame([("logic", "Logic", 0, None, None)], schema_of("pools"))
    added = changes.insert_pools(pools, spark.createDataFrame([(1, "Maths!"), (2, "LOGIC"), (3, "maths"), (4, "??")], "row int, name string"), 7)
    assert rows(added["report"], "row", "id", "outcome") == {(1, "maths", "ok"), (2, "logic", "taken"), (3, "maths", "taken"), (4, "", "empty_slug")}
    assert rows(added["pools"], "id", "date") == {("logic", 0), ("maths", 7)}
    bank = spark.createDataFrame([(i, "", "string", "logic", 0, "", None, None) for i in (1, 2)], schema_of("questions"))
    asked = [(1, "Round 1", "30", [("logic", 2)]), (2, "Big", "30", [("logic", 3)]), (3, "Twice", "30", [("logic", 1), ("logic", 1)]),
             (4, "Lost", "30", [("x", 1)]), (5, "Odd", "half", [("logic", 1)]), (6, "round-1", "5", [("logic", 1)])]
    batch = spark.createDataFrame(asked, "row int, name string, duration string, pools array<struct<poolId:string,noOfQuestions:int>>")
    empty = {name: spark.createDataFrame([], schema_of(name)) for name in ("tests", "test_pools")}
    made = changes.insert_tests(empty["tests"], empty["test_pools"], pools, bank, batch, 7)
    assert rows(made["report"], "row", "outcome") == {(1, "ok"), (2, "pool_too_small"), (3, "pool_repeated"), (4, "pool_missing"),
                                                      (5, "bad_duration"), (6, "taken")}
    assert rows(made["tests"], "id", "duration") == {("round-1", 1800)}
    assert rows(made["test_pools"], "id", "test_id", "pool_id", "no_of_questions") == {(1, "round-1", "logic", 2)}


def test_added_and_edited_questions(spark):
    pools = spark.createDataFrame([("p", "P", 0, None, None)], schema_of("pools"))
    questions = spark.createDataFrame([(5, "Old", "string", "p", 9, "", None, None)], schema_of("questions"))
    options = spark.createDataFrame([(9, "string", 5, "a", True, "", None, None)], schema_of("question_options"))
    two = [("x", "string", None, False), ("y", "string", None, True)]
    batch = [(1, None, "p", "New", "string", two), (2, 5, "p", "Edit", "string", two), (3, 5, "p", "Edit again", "string", two[1:]),
             (4, 6, "p", "Lost", "string", two), (5, None, "z", "Lost", "string", two), (6, None, "p", "Bad", "string", two + two[:1]),
             (7, None, "p", "Bad", "images", two), (8, None, "p", "Bad", "string", two[:1])]
    made = changes.upsert_questions(questions, options, pools, spark.createDataFrame(
        [(*b[:5], "", b[5]) for b in batch], f"row int, question_id long, pool_id string, title string, type string, image_url string, options {OPTION}"))
    assert rows(made["report"], "row", "action", "outcome") == {
        (1, "add", "ok"), (2, "edit", "superseded"), (3, "edit", "ok"), (4, "edit", "no_question"), (5, "add", "pool_missing"),
        (6, "add", "duplicate_value"), (7, "add", "question_image_missing"), (8, "add", "correct_count")}
    key = made["questions"].join(made["question_options"].selectExpr("id answer_id", "ques_id", "value"), "answer_id")
    assert rows(key, "id", "title", "ques_id", "value") == {(6, "New", 6, "y"), (5, "Edit again", 5, "y")}
    assert made["question_options"].count() == 3 and min(r.id for r in made["question_options"].collect()) == 10
