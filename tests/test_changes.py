from pyspark.sql import functions as F

from examlake.operators import changes


def test_remove_candidates_scopes(spark):
    # Made-up roster and marks for the test.
    roster = spark.createDataFrame(
        [(1, "a@x.io"), (1, " B@x.io"), (2, "a@x.io"), (2, "c@x.io"), (3, "d@x.io")],
        "sitting_id BIGINT, user_email STRING")
    marks = spark.createDataFrame(
        [("a@x.io", 1), ("b@x.io", 1), ("a@x.io", 2), ("c@x.io", 2), ("d@x.io", 3)],
        "email STRING, sitting_id BIGINT")
    req = spark.createDataFrame(
        [("enrolment", 1, "b@x.io"), ("roster", 3, None), ("email", None, "A@x.io ")],
        "scope STRING, sitting_id BIGINT, email STRING")
    out = changes.remove_candidates(req, {"rosters": roster, "answers": marks})
    assert sorted(map(tuple, out["rosters"].collect())) == [(2, "c@x.io")]
    assert sorted(map(tuple, out["answers"].collect())) == [("c@x.io", 2)]


def test_claim_slugs_rejects_empty_and_taken(spark):
    # Made-up pool names for the test.
    existing = spark.createDataFrame([("algebra",)], "id STRING")
    batch = spark.createDataFrame([(1, "Algebra"), (2, "!!!"), (3, "Geo metry"), (4, "geo-metry")],
                                  "row INT, name STRING")
    got = {r.row: (r.id, r.claim) for r in changes.claim_slugs(batch, F.col("name"), existing).collect()}
    assert got == {1: ("algebra", "taken"), 2: ("", "empty_slug"), 3: ("geo-metry", None),
                   4: ("geo-metry", "taken")}
