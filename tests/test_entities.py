"""Batches whose requests depend on each other have the effect of one-by-one edits."""

import random

from examlake.operators import entities

REQUEST = "request_id long, kind string, entity_id string, new_name string"


def named(spark, ids):
    return spark.createDataFrame([(i, i.upper()) for i in ids], "id string, name string")


def pools_only(spark, ids):
    return {"pools": named(spark, ids), "tests": named(spark, []), "job_teams": named(spark, []),
            "questions": spark.createDataFrame([(i,) for i in ids], "pool_id string")}


def one_by_one(ids, requests):
    """Outcomes, and the id that each of ``ids`` ends up with."""
    now, outcomes = {i: i for i in ids}, {}
    for number, _, old, new in sorted(requests):
        holder = {current: first for first, current in now.items()}
        if old not in holder:
            outcomes[number] = "missing"
        elif new != old and new in holder:
            outcomes[number] = "taken"
        else:
            outcomes[number], now[holder[old]] = "ok", new
    return outcomes, now


def test_chains_and_swaps_of_names(spark):
    asked = [(1, "pool", "c", "x"), (2, "pool", "b", "c"), (3, "pool", "a", "tmp"), (4, "pool", "d", "A"), (5, "pool", "tmp", "D"),
             (6, "pool", "d", "D!"), (7, "pool", "c", "a")]
    out = entities.rename_entities(pools_only(spark, "abcd"), spark.createDataFrame(asked, REQUEST))
    assert {r.request_id: (r.outcome, r.original_id) for r in out["report"].collect()} == {
        1: ("ok", "c"), 2: ("ok", "b"), 3: ("ok", "a"), 4: ("ok", "d"), 5: ("ok", "a"), 6: ("ok", "a"), 7: ("taken", None)}
    assert {tuple(r) for r in out["pools"].collect()} == {("d", "D!"), ("c", "c"), ("x", "x"), ("a", "A")}
    assert sorted(r.pool_id for r in out["questions"].collect()) == ["a", "c", "d", "x"]


def test_random_batches_of_renames(spark):
    draw = random.Random(5)
    ids, names = "abcdef", "abcdefgh"
    for size in (0, 40):
        asked = [(i, "pool", draw.choice(names), draw.choice(names)) for i in range(size)]
        outcomes, now = one_by_one(ids, asked)
        out = entities.rename_entities(pools_only(spark, ids), spark.createDataFrame(asked, REQUEST))
        assert {r.request_id: r.outcome for r in out["report"].collect()} == outcomes
        assert sorted(r.pool_id for r in out["questions"].collect()) == sorted(now.values())


def test_deletions_free_what_they_held(spark):
    tables = {"pools": named(spark, "pq"), "tests": named(spark, "tu"),
              "test_pools": spark.createDataFrame([("t", "p"), ("u", "p"), ("u", "q")], "test_id string, pool_id string"),
              "sittings": spark.createDataFrame([(1, "t"), (2, "u")], "id long, test_id string"),
              "rosters": spark.createDataFrame([(2,)], "sitting_id long")}
    asked = [(1, "test", "t", None), (2, "sitting", None, 1), (3, "pool", "p", None), (4, "test", "t", None), (5, "pool", "p", None),
             (6, "sitting", None, 2), (7, "test", "t", None), (8, "college", "c", None)]
    ddl = "request_id long, kind string, entity_id string, sitting_id long"
    out = entities.delete_entities(tables, spark.createDataFrame(asked, ddl))
    assert {r.request_id: r.outcome for r in out["report"].collect()} == {
        1: "in_use", 2: "ok", 3: "in_use", 4: "ok", 5: "in_use", 6: "in_use", 7: "repeated", 8: "missing"}
    tables["test_pools"] = tables["test_pools"].where("test_id = 't'")
    out = entities.delete_entities(tables, spark.createDataFrame(asked, ddl))
    assert {r.request_id for r in out["report"].where("outcome = 'ok'").collect()} == {2, 4, 5}
    assert [r.id for r in out["pools"].collect()] == ["q"] and out["test_pools"].isEmpty()
