import pytest
from pyspark.sql import functions as F

from examlake.plans import results as jobs
from examlake.sources.candidate_sets import CandidateSets, sizes

TAKEN = "email string, sitting_id long, pool_id string"


def test_sets_of_several_runs_are_united(spark, tmp_path):
    """Made-up addresses; b comes back in a later run, and a run is repeated."""
    sets = CandidateSets(spark, str(tmp_path / "sets"))
    first = spark.createDataFrame([("b", 2, "x"), ("a", 1, "x"), ("a", 1, "x"), ("a", 1, "y"), (None, 1, "x")], TAKEN)
    second = spark.createDataFrame([("b", 3, "x"), ("c", 3, "x")], TAKEN)
    for taken in (first, second, second, first.limit(0)):
        sets.add(taken)
    assert {tuple(r) for r in sets.numbers().collect()} == {("a", 1), ("b", 2), ("c", 3)}
    assert {tuple(r) for r in sizes(sets.read(), "pool_id").collect()} == {("x", 3), ("y", 1)}
    assert {tuple(r) for r in sizes(sets.read().where("sitting_id > 1"), "sitting_id").collect()} == {(2, 1), (3, 2)}


def test_sets_of_more_than_one_bitmap(spark, tmp_path):
    sets = CandidateSets(spark, str(tmp_path / "sets"))
    many = spark.range(70_000).selectExpr("concat('c', id) AS email", "id % 3 AS sitting_id", "'x' AS pool_id")
    sets.add(many)
    sets.add(many.withColumn("sitting_id", F.lit(7)))
    assert [tuple(r) for r in sizes(sets.read(), "pool_id").collect()] == [("x", 70_000)]
    assert sets.read().where("sitting_id = 0").count() == 1


def test_an_addition_does_not_replace_another(spark, tmp_path):
    sets = CandidateSets(spark, str(tmp_path / "sets"))
    rows = spark.createDataFrame([("a", 1)], "email string, number long")
    sets._publish(rows, "numbers", "0")
    with pytest.raises(RuntimeError):
        sets._publish(rows, "numbers", "0")


def test_reach_equals_exact_counts(spark, sf001):
    found = jobs.pool_reach(spark, sf001)
    rollup = jobs.refreshed(spark, sf001).pool_analytical
    exact = rollup.groupBy("pool_id").agg(F.countDistinct("email"))
    assert {(r.pool_id, r.candidates) for r in found.where("year IS NULL").collect()} == {tuple(r) for r in exact.collect()}
    assert found.where("year > 2000").count() > 0
