from examlake.operators import validation
from examlake.sources.tables import schema_of


def test_first_failing_rule_of_a_question(spark):
    questions = [(1, "string", ""), (2, "images", ""), (3, "string", ""), (4, "string", ""), (5, "images", "q.png"), (6, "string", "")]
    options = [(1, "images", 1, "red", True, "a.png"), (2, "string", 1, "red", False, ""),   # an image's value never counts
               (3, "string", 2, "x", True, ""), (4, "string", 2, "x", True, ""),
               (5, "string", 3, "x", True, ""), (6, "images", 3, "x", False, ""), (7, "string", 3, "x", False, ""),
               (8, "string", 4, "x", True, ""), (9, "images", 4, "y", False, "b.png"), (10, "string", 4, "x", False, ""),
               (11, "Images", 5, "x", True, ""), (12, "string", 5, "X", True, "")]
    bank = spark.createDataFrame([(i, "t", kind, "p", 0, url, None, None) for i, kind, url in questions], schema_of("questions"))
    rows = spark.createDataFrame([(*o, None, None) for o in options], schema_of("question_options"))
    assert {tuple(r) for r in validation.validate_questions(bank, rows).collect()} == {
        (1, True, None, None), (2, False, "question_image_missing", None), (3, False, "option_image_missing", 6),
        (4, False, "duplicate_value", 10), (5, False, "correct_count", None), (6, False, "correct_count", None)}
