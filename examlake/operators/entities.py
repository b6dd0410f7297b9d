"""Batches of renames and guarded deletions of pools, tests, teams and sittings.

A batch has the effect of its requests carried out one after the other in the order
of request_id, which is unique: a name is free again once its holder got another one,
and a pool may go once a request before has deleted the last test that lists it.
Each function returns the report (one row per request) and the changed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions.joins import broadcast_if_small
from examlake.functions.text import slug, strip_space
from examlake.session import checkpoint_dir

OK = "ok"
OWNERS = {"pool": "pools", "test": "tests", "team": "job_teams"}
# Columns that hold an entity's id, by table.
REFERENCES = {
    "pool": {"questions": "pool_id", "test_pools": "pool_id", "answers": "pool_id", "results": "pool_id",
             "pool_analytical": "pool_id", "pool_rank": "pool_id", "pool_week": "pool_id"},
    "test": {"test_pools": "test_id", "sittings": "test_id", "start_attempts": "test_id"},
    "team": {"jobs": "team_id"},
}
NEVER = 2**63 - 1


def _judged(requests: DataFrame) -> DataFrame:
    """Outcomes if exactly the earlier requests with ``good`` take effect.

    A request meets its entity's id and the wanted id.  Whether an id is in use then
    depends on the last good request that gave it away or took it, or on the tables
    (``_here``, ``_there``) if there is none.
    """
    moves = F.col("entity_id") != F.col("new_id")
    old = F.struct(F.col("entity_id").alias("id"), F.lit(False).alias("takes"), F.col("_here").alias("used"))
    new = F.struct(F.col("new_id").alias("id"), F.lit(True).alias("takes"), F.col("_there").alias("used"))
    met = requests.withColumn("_moves", moves).select("*", F.inline(F.when(moves, F.array(old, new)).otherwise(F.array(old))))
    before = Window.partitionBy("kind", "id").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    used = F.coalesce(F.last(F.when(F.col("good") & F.col("_moves"), F.col("takes")), ignorenulls=True).over(before), F.col("used"))
    outcome = (F.when(F.col("new_id") == "", "empty_slug").when(~F.col("exists"), "missing")
               .when(F.col("occupied"), "taken").otherwise(OK))
    return (met.withColumn("used", used).groupBy(*requests.columns)
            .agg(F.bool_or(~F.col("takes") & F.col("used")).alias("exists"), F.bool_or(F.col("takes") & F.col("used")).alias("occupied"))
            .select(*[c for c in requests.columns if c not in ("good", "outcome")], F.col("good").alias("_was_good"),
                    outcome.alias("outcome"), (outcome == OK).alias("good")))


def _original_ids(renames: DataFrame) -> DataFrame:
    """request_id and original_id: the id that the renamed entity had before the batch.

    Every rename points to the one before it of the same entity.  Each step doubles how
    far the pointers reach, so a chain of n renames takes about log2(n) steps.
    """
    ends = renames.select("request_id", "kind", "entity_id", F.explode(F.array_distinct(F.array("entity_id", "new_id"))).alias("id"))
    order = Window.partitionBy("kind", "id").orderBy("request_id")
    links = (ends.withColumn("earlier", F.lag("request_id").over(order)).where(F.col("id") == F.col("entity_id"))
             .select("request_id", "earlier", F.col("entity_id").alias("original_id")).checkpoint())
    while not links.where("earlier IS NOT NULL").isEmpty():
        reached = links.select(F.col("request_id").alias("earlier"), F.col("earlier").alias("_next"), F.col("original_id").alias("_id"))
        links = (links.join(reached, "earlier", "left")
                 .select("request_id", F.col("_next").alias("earlier"), F.coalesce("_id", "original_id").alias("original_id")).checkpoint())
    return links.drop("earlier")


def check_renames(tables: dict[str, DataFrame], requests: DataFrame) -> DataFrame:
    """Report of rename requests (request_id, kind, entity_id, new_name): new_id, outcome
    and, for good requests, original_id (the entity's id before the batch).

    'empty_slug' for a name without letter or digit; 'missing' if no entity has the id
    by then; 'taken' if another one has the new id; else 'ok'.  A new spelling with the
    same slug keeps the id.

    All requests are first taken for good and judged by that, then judged again by the
    outcomes found, until none changes.  The first n requests of a chain are right after
    n steps at the latest, so what is left are the outcomes of one-by-one edits.
    """
    checkpoint_dir(requests.sparkSession)
    known = None
    for kind, table in OWNERS.items():
        ids = tables[table].select(F.lit(kind).alias("kind"), F.col("id").alias("entity_id"))
        known = ids if known is None else known.unionByName(ids)
    known = known.distinct()
    here = known.withColumn("_here", F.lit(True))
    there = known.select("kind", F.col("entity_id").alias("new_id"), F.lit(True).alias("_there"))
    name = strip_space(F.col("new_name"))
    report = (requests.select("request_id", "kind", "entity_id", name.alias("new_name"), F.coalesce(slug(name), F.lit("")).alias("new_id"))
              .join(here, ["kind", "entity_id"], "left").join(there, ["kind", "new_id"], "left")
              .withColumns({"_here": F.coalesce("_here", F.lit(False)), "_there": F.coalesce("_there", F.lit(False)),
                            "good": F.col("new_id") != ""}))
    changed = True
    while changed:
        report = _judged(report.drop("_was_good")).checkpoint()
        changed = not report.where("good <> _was_good").isEmpty()
    return (report.join(_original_ids(report.where("good")), "request_id", "left")
            .select("request_id", "kind", "entity_id", "new_id", "new_name", "outcome", "original_id"))


def rename_entities(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """Apply good renames and carry each last new id to every given table that holds the original one."""
    report = check_renames(tables, requests)
    out = dict(tables) | {"report": report}
    last = F.max_by(F.struct("new_id", "new_name"), "request_id")
    for kind, table in OWNERS.items():
        moves = broadcast_if_small(report.where((F.col("kind") == kind) & (F.col("outcome") == OK))
                                   .groupBy(F.col("original_id").alias("_old")).agg(last.alias("_last"))
                                   .select("_old", F.col("_last.new_id").alias("_new"), F.col("_last.new_name").alias("_name")))
        for name, column in {table: "id", **REFERENCES[kind]}.items():
            if name not in out:
                continue
            rows = out[name]
            changed = {column: F.coalesce("_new", column)}
            if name == table:
                changed["name"] = F.coalesce("_name", "name")
            if name == "jobs":
                changed["team_name"] = F.coalesce("_name", "team_name")
            out[name] = (rows.join(moves, rows[column] == F.col("_old"), "left").withColumns(changed).select(*rows.columns))
    return out


def _deletions(asked: DataFrame, known: DataFrame, holds: DataFrame) -> DataFrame:
    """Requests for one kind of entity with their outcomes.

    ``known`` has the key of every entity; ``holds`` a row (key, until) for each thing
    that keeps one from being deleted, up to request ``until`` or, if null, for good.
    """
    held = holds.groupBy("key").agg(F.max(F.coalesce("until", F.lit(NEVER))).alias("_until"))
    free = F.col("_known") & (F.col("_until").isNull() | (F.col("request_id") > F.col("_until")))
    first = F.min(F.when(free, F.col("request_id"))).over(Window.partitionBy("key"))
    return (asked.join(known.select("key", F.lit(True).alias("_known")).distinct(), "key", "left").join(held, "key", "left")
            .withColumn("_first", first)
            .select(*asked.columns, F.when(F.col("_known").isNull(), "missing").when(~free, "in_use")
                    .when(F.col("request_id") > F.col("_first"), "repeated").otherwise(OK).alias("outcome")))


def delete_entities(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """Delete pools, tests and sittings (request_id, kind, entity_id, sitting_id).

    Outcomes: 'missing'; 'in_use' for a pool that a test still lists, a test that a
    sitting still uses or a sitting with a roster; 'repeated' after the same thing was
    deleted; else 'ok'.  With a pool go its rollup rows, with a test its pool list,
    with a sitting its rows in both rollups.
    """
    asked = requests.withColumn("key", F.coalesce(F.col("entity_id"), F.col("sitting_id").cast("string")))

    def keys(table: str, column: str) -> DataFrame:
        return tables[table].select(F.col(column).cast("string").alias("key"))

    def held_by(table: str, column: str, holder: str, report: DataFrame) -> DataFrame:
        """Rows of ``table`` hold ``column`` until their ``holder`` is deleted."""
        gone = report.where(F.col("outcome") == OK).select(F.col("key").alias("holder"), F.col("request_id").alias("until"))
        links = tables[table].select(F.col(column).cast("string").alias("key"), F.col(holder).cast("string").alias("holder")).distinct()
        return links.join(gone, "holder", "left").select("key", "until")

    def of(kind: str) -> DataFrame:
        return asked.where(F.col("kind") == kind)
    rostered = keys("rosters", "sitting_id").withColumn("until", F.lit(None).cast("long"))
    sittings = _deletions(of("sitting"), keys("sittings", "id"), rostered)
    tests = _deletions(of("test"), keys("tests", "id"), held_by("sittings", "test_id", "id", sittings))
    pools = _deletions(of("pool"), keys("pools", "id"), held_by("test_pools", "pool_id", "test_id", tests))
    other = asked.where(~F.coalesce(F.col("kind").isin("sitting", "test", "pool"), F.lit(False))).withColumn("outcome", F.lit("missing"))
    report = sittings.unionByName(tests).unionByName(pools).unionByName(other).select(
        "request_id", "kind", "entity_id", "sitting_id", "key", "outcome")
    out = dict(tables) | {"report": report.drop("key")}
    cascades = {"pool": {"pools": "id", "pool_analytical": "pool_id"}, "test": {"tests": "id", "test_pools": "test_id"},
                "sitting": {"sittings": "id", "pool_analytical": "sitting_id", "sitting_analytical": "sitting_id"}}
    for kind, places in cascades.items():
        gone = report.where((F.col("kind") == kind) & (F.col("outcome") == OK)).select(F.col("key").alias("_gone"))
        for name, column in places.items():
            if name in out:
                out[name] = out[name].join(gone, out[name][column].cast("string") == gone["_gone"], "left_anti")
    return out
