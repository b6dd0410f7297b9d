"""Imports and exports of small files; all names and addresses are made up."""

import pytest

from examlake.operators import reports
from examlake.sources import csv_files, json_records
from examlake.sources.tables import schema_of
from tests.test_worked_example import AS_OF, exam, rows  # exam is a fixture


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, newline="")


def outcomes(report):
    return {r.record: r.outcome for r in report.collect()}


def test_colleges(spark, tmp_path):
    write(tmp_path / "c.csv", 'name,location\nCity College,Pune\n city-college ,PUNE\n"A, ""B""",Goa\n,Goa\n!!,??\nOld,Town\n')
    known = spark.createDataFrame([("old-town", "Old", "Town", None, None)], schema_of("colleges"))
    report = csv_files.import_colleges_csv(spark, str(tmp_path / "c.csv"), known)
    assert outcomes(report) == {2: "loaded", 3: "duplicate", 4: "loaded", 5: "blank", 6: "empty_slug", 7: "duplicate"}
    assert rows(csv_files.loaded_colleges(report), "id", "name", "location") == {
        ("city-college-pune", "City College", "Pune"), ("a-b-goa", 'A, "B"', "Goa")}


def test_rosters(spark, tmp_path):
    write(tmp_path / "r" / "sitting_id=7" / "a.csv", "email,name\nAnn@b.co,Ann\nann@b.co\n bob@b.co\n\"\",x\nin@b.co\nnew@b.co\n")
    enrolled = spark.createDataFrame([(7, "In@b.co ", None, None), (8, "new@b.co", None, None)], schema_of("rosters"))
    report = csv_files.import_roster_csv(spark, str(tmp_path / "r"), enrolled)
    assert outcomes(report) == {2: "loaded", 3: "duplicate", 4: "invalid", 5: "blank", 6: "duplicate", 7: "loaded"}
    assert rows(report.where("outcome = 'loaded'"), "sitting_id", "email") == {(7, "ann@b.co"), (7, "new@b.co")}


@pytest.fixture
def bank(spark):
    questions = [(1, "One?", "string", "p", 2, ""), (2, 'Say "hi",\nplease', "string", "p", 3, ""), (3, "Picture", "images", "p", 0, "x")]
    options = [(1, "string", 1, "yes", False, ""), (2, "string", 1, "no", True, ""), (3, "string", 2, " hi ", True, "")]
    return (spark.createDataFrame([(*q, None, None) for q in questions], schema_of("questions")),
            spark.createDataFrame([(*o, None, None) for o in options], schema_of("question_options")),
            spark.createDataFrame([("p", "P", 0, None, None), ("q", "Q", 0, None, None)], schema_of("pools")))


def test_exported_questions_can_be_imported(spark, bank, tmp_path):
    questions, options, pools = bank
    exported = csv_files.question_export_rows(questions, options)
    assert rows(exported, "question_id", "op1_value", "op1_correct", "op2_value", "op2_correct", "op6_value") == {
        (1, "yes", "false", "no", "true", ""), (2, " hi ", "true", "", "", "")}
    csv_files.write_question_csv(exported, str(tmp_path / "out"))
    loaded = csv_files.import_questions_csv(spark, str(tmp_path / "out"), pools, questions, options)
    assert set(outcomes(loaded["report"]).values()) == {"loaded"}
    assert rows(loaded["questions"], "title") == {("One?",), ('Say "hi",\nplease',)}
    right = loaded["questions"].join(loaded["question_options"].selectExpr("id answer_id", "value"), "answer_id")
    assert rows(right, "title", "value") == {("One?", "no"), ('Say "hi",\nplease', " hi ")}
    assert min(r.id for r in loaded["questions"].collect()) == 4


def test_one_bad_question_rejects_its_file(spark, bank, tmp_path):
    questions, options, pools = bank
    write(tmp_path / "pool_id=p" / "a.csv", "t,o,c,o,c\nGood,1,T,2,f\nTwo right,1,true,2,1\nSame,1,t,1,0\nUnknown flag,1,yes,,\n,1,t,2,f\n")
    write(tmp_path / "pool_id=q" / "b.csv", "t,o,c\nAlone,1,True,2,tRuE\n")
    write(tmp_path / "pool_id=z" / "c.csv", "t,o,c\nLost,1,t\n")
    found = csv_files.import_questions_csv(spark, str(tmp_path), pools, questions, options)
    assert rows(found["report"], "pool_id", "record", "outcome") == {
        ("p", 2, "file_rejected"), ("p", 3, "correct_count"), ("p", 4, "duplicate_value"), ("p", 5, "no_options"), ("p", 6, "blank_title"),
        ("q", 2, "loaded"), ("z", 2, "pool_missing")}
    assert rows(found["questions"], "id", "title", "answer_id") == {(4, "Alone", 4)}


def test_toppers_sheet(exam):
    sheet = reports.toppers_sheet(exam["sittings"], exam["sessions"], exam["answers"], exam["results"], AS_OF)
    assert rows(sheet.where("sitting_id = 1 AND `POOL ID` = 'logic'"), "CANDIDATE EMAIL", "TOTAL QUESTIONS", "ATTEMPTED", "CORRECT") == {
        ("ann", 2, 2, 1), ("bob", 2, 0, 0)}
    assert rows(sheet, "sitting_id") == {(1,), (2,)} and rows(sheet, "TEST STATUS") == {("Completed",)}


def test_request_records(spark):
    lines = [("pool", '{"name": "Logic"}'), ("pool", '{"name": ""}'), ("pool", '{"name": "Lo'), ("college", '{"name": "C"}'),
             ("test", '{"name": "T", "duration": "30", "pools": [{"poolId": "p", "noOfQuestions": 0}]}'),
             ("question", '{"title": "Q", "type": "string", "options": []}'), ("enrolment", '{"email": "a@b.co", "more": 1}')]
    found = json_records.parse_records(spark.createDataFrame(lines, "kind string, value string")).collect()
    assert {(r.kind, r.value[:13], r.reason) for r in found} == {
        ("pool", '{"name": "Log', None), ("pool", '{"name": ""}', "missing:name"), ("pool", '{"name": "Lo', "malformed"),
        ("college", '{"name": "C"}', "missing:location"), ("test", '{"name": "T",', "missing:pools.noOfQuestions"),
        ("question", '{"title": "Q"', None), ("enrolment", '{"email": "a@', None)}
