import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from examlake.operators import maintenance, sessions
from examlake.plans import results as jobs
from examlake.sources.tables import STORED_SITTING, load_tables, schema_of
from examlake.streaming import rollups as stream_rollups
from examlake.streaming import sessions as stream_sessions
from tests.test_marks import mark, store


def _split_into_files(df, path, n, order=None):
    """Write ``df`` as ``n`` files, one micro-batch each: by a hash of the
    row, or by ranges of ``order``.  The stream takes files by their age, so
    they are written one after the other."""
    if order is None:
        part = F.abs(F.xxhash64(*df.columns)) % n + 1
    else:
        part = F.ntile(n).over(Window.orderBy(F.col(order).asc_nulls_first(), *df.columns))
    parts = df.withColumn("_part", part)
    for number in range(1, n + 1):
        parts.where(F.col("_part") == number).drop("_part").coalesce(1).write.mode("append").parquet(path)


def test_session_stream_equals_batch_replay(spark, sf001, tmp_path):
    t = load_tables(spark, sf001)
    src = str(tmp_path / "attempts")
    _split_into_files(t.start_attempts, src, 3)
    stream = (spark.readStream.schema(schema_of("start_attempts")).option("maxFilesPerTrigger", 1).parquet(src))
    # The files are in no order of time, so a request may come as late as the log is long.
    plan = stream_sessions.session_updates(stream, t.tests, t.sittings, t.rosters, t.test_pools, "400 days")
    collected = []
    q = (plan.writeStream.outputMode("update")
         .foreachBatch(lambda df, epoch: collected.extend(r.asDict() for r in df.collect()))
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    final = {}
    for r in collected:
        final[(r["sitting_id"], r["email"])] = (r["start"], r["expire"], r["restart"])
    batch = jobs.open_sessions(spark, sf001).collect()
    want = {(r.sitting_id, r.email): (r.start, r.expire, r.restart) for r in batch}
    assert final == want and len(want) > 0


def test_ended_sittings_leave_no_state_and_open_no_second_session(spark, tmp_path):
    day = 86_400
    tests = spark.createDataFrame([("t", "T", 0, 600, None, None)], schema_of("tests"))
    sittings = spark.createDataFrame([(1, "", "open", "t", "", 0, day, "", "", None, None),
                                      (2, "", "open", "t", "", 0, 90 * day, "", "", None, None)], schema_of("sittings"))
    rosters = spark.createDataFrame([(1, "ann@b.co", None, None), (2, "bob@b.co", None, None)], schema_of("rosters"))
    pools = spark.createDataFrame([(1, "t", "p", 5, None, None)], schema_of("test_pools"))
    for at, (who, sitting, clock) in enumerate([("Ann@b.co\t", 1, 100), ("bob@b.co", 2, 50 * day), ("bob@b.co", 2, 50 * day + 60),
                                                ("ann@b.co", 1, 900)]):
        row = spark.createDataFrame([(at, who, sitting, "t", clock)], "a long, e string, s long, t string, c long")
        row.selectExpr("a attempt_id", "e email", "s sitting_id", "t test_id", "timestamp_seconds(c) requested_at",
                       "timestamp_seconds(c) received_at").coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
    stream = spark.readStream.schema(schema_of("start_attempts")).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "log"))
    found = []
    query = (stream_sessions.session_updates(stream, tests, sittings, rosters, pools, "2 days").writeStream.outputMode("update")
             .foreachBatch(lambda df, epoch: found.extend((r.email, r.start, r.restart) for r in df.collect()))
             .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert found == [("ann@b.co", 100, 0), ("bob@b.co", 50 * day, 0), ("bob@b.co", 50 * day, 1)]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_many_candidates_share_a_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_sessions, "SHARES", 3)
    people = [f"p{i}@b.co" for i in range(40)]
    tests = spark.createDataFrame([("t", "T", 0, 600, None, None)], schema_of("tests"))
    sittings = spark.createDataFrame([(1, "", "open", "t", "", 0, 86_400, "", "", None, None)], schema_of("sittings"))
    rosters = spark.createDataFrame([(1, who, None, None) for who in people], schema_of("rosters"))
    pools = spark.createDataFrame([(1, "t", "p", 5, None, None)], schema_of("test_pools"))
    # The second file repeats a request, brings an earlier one, and one after expiry, each for every other candidate.
    first = [(i, who, 1000 + i) for i, who in enumerate(people)]
    second = [row for i, who in enumerate(people) if i % 2 for row in ((i, who, 1000 + i), (100 + i, who, 900 + i), (200 + i, who, 1501 + i))]
    for rows in (first, second):
        (spark.createDataFrame(rows, "a long, e string, c long")
         .selectExpr("a attempt_id", "e email", "1L sitting_id", "'t' test_id", "timestamp_seconds(c) requested_at",
                     "timestamp_seconds(c) received_at").coalesce(1).write.mode("append").parquet(str(tmp_path / "log")))
    stream = spark.readStream.schema(schema_of("start_attempts")).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "log"))
    found = {}
    query = (stream_sessions.session_updates(stream, tests, sittings, rosters, pools).writeStream.outputMode("update")
             .foreachBatch(lambda df, epoch: found.setdefault(epoch, []).extend(
                 (r.email, r.start, r.expire, r.restart, r.refused) for r in df.collect()))
             .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(found[0]) == sorted((who, 1000 + i, 1600 + i, 0, 0) for i, who in enumerate(people))
    assert sorted(found[1]) == sorted((who, 900 + i, 1500 + i, 1, 1) for i, who in enumerate(people) if i % 2)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 3


def same_rows(got, want):
    return got.select(*want.columns).exceptAll(want).isEmpty() and want.exceptAll(got.select(*want.columns)).isEmpty()


def test_rollup_stream_equals_batch_refresh(spark, sf001, tmp_path):
    t = load_tables(spark, sf001)
    as_of = jobs.AS_OF
    state = stream_rollups.RollupState(str(tmp_path / "state"), t.user_sessions, t.pools, t.sittings, as_of)
    state.bootstrap(t.results)
    # Rows arrive in the order they were updated, as a live feed delivers them.
    _split_into_files(t.answers.withColumnRenamed("sitting_id", STORED_SITTING), str(tmp_path / "answers.parquet"), 3,
                      order="updated_at")
    stream_rollups.stream_rollups(spark, str(tmp_path), state, str(tmp_path / "ckpt"))
    arch = maintenance.archive_answers(t.answers, t.results, t.user_sessions, as_of)
    want = maintenance.refresh_rollups(arch.results, t.pools, t.sittings)
    assert same_rows(state.table("pool_analytical"), want.pool_analytical)
    assert same_rows(state.table("sitting_analytical"), want.sitting_analytical)
    assert same_rows(state.table("results"), arch.results) and state.table("pending").count() == arch.answers.count()
    assert same_rows(jobs.refresh_rollups(spark, sf001), want.pool_analytical)


@pytest.fixture
def small_state(spark, tmp_path):
    """Sitting 1 has ended at time 100, sitting 2 ends at 200; one archived mark."""
    sessions = spark.createDataFrame([("ann", 1, 50, 0, 0, 0, 0), ("ann", 2, 200, 0, 0, 0, 0)], schema_of("user_sessions"))
    pools = spark.createDataFrame([("math", "", 0, None, None)], schema_of("pools"))
    sittings = spark.createDataFrame([(i, "", "", "t", "", 0, 0, "", "", None, None) for i in (1, 2)], schema_of("sittings"))
    state = stream_rollups.RollupState(str(tmp_path / "state"), sessions, pools, sittings, 100)
    state.bootstrap(store(spark, [mark("ann", 1, 2, at=5, sitting=1, pool="math")]))
    return state


def correct(state):
    return {(r.sitting_id, r.pool_total_question, r.pool_total_correct) for r in state.table("pool_analytical").collect()}


def test_arriving_row_beats_a_newer_archived_one(spark, small_state):
    assert correct(small_state) == {(1, 1, 0)}
    small_state.process(store(spark, [mark("ann", 1, 1, at=3, sitting=1, pool="math")]), 0)
    assert correct(small_state) == {(1, 1, 1)} and small_state.table("results").count() == 1


def test_waiting_rows_survive_a_crash_and_are_archived_when_their_sitting_ends(spark, small_state, monkeypatch):
    small_state.process(store(spark, [mark("ann", 1, 1, sitting=2, pool="math")]), 0)
    batch = store(spark, [mark("ann", 2, 1, sitting=2, pool="math"), mark("ann", 2, 1, sitting=1, pool="math")])

    def crash(*_):
        raise OSError("power cut")
    with monkeypatch.context() as broken:
        broken.setattr(stream_rollups, "publish", crash)
        with pytest.raises(OSError):
            small_state.process(batch, 1)
    assert small_state.table("pending").count() == 1 and correct(small_state) == {(1, 1, 0)}
    for _ in range(2):                                  # sent again, and once more after it was published
        small_state.process(batch, 1)
        assert small_state.table("pending").count() == 2 and correct(small_state) == {(1, 2, 1)}
    small_state.settle(150)
    assert small_state.table("pending").count() == 2
    small_state.settle(200)
    assert small_state.table("pending").count() == 0 and correct(small_state) == {(1, 2, 1), (2, 2, 2)}


def test_many_sittings_share_files_and_many_parts_become_one(spark, small_state, monkeypatch):
    monkeypatch.setattr(stream_rollups, "MOST_PARTS", 3)
    for batch in range(4):                  # every batch brings new marks for the same questions of 40 sittings
        rows = [mark("ann", 1, 1 + batch % 2, sitting=sitting, pool="math") for sitting in range(100, 140)]
        small_state.process(store(spark, rows), batch)
        counts = small_state.table("pool_counts").where("sitting_id >= 100").groupBy().sum("pool_total_question", "pool_total_correct")
        assert counts.first() == (40, 0 if batch % 2 else 40) and small_state.table("results").count() == 41
    parts = [(folder, files) for folder, _, files in os.walk(f"{small_state.folder}/parts/results") if files]
    assert len(parts) == 5 and all(sum(name.endswith(".parquet") for name in files) <= 4 for _, files in parts)
    assert len(small_state._parts()["results"]) < 5
