import pytest

from examlake.operators import rankings
from examlake.operators.maintenance import Snapshots
from examlake.plans import results as jobs
from examlake.sources.history import SnapshotHistory

BANDS = "total long, twenty long, forty long, sixty long, eighty long, hundred long"


def snapshots(spark, run, places):
    """Ranks as given and empty histograms; ``run`` in epoch seconds."""
    def table(key, kind, rows, columns):
        return spark.createDataFrame(rows, f"{key} {kind}, {columns}").selectExpr("*", f"timestamp_seconds({run}) AS calculated_at")
    bands = [(1, 3, 1, 0, 0, 0, 2)]
    return Snapshots(table("sitting_id", "long", list(places.items()), "ranking long"),
                     table("pool_id", "string", [("math", 1)], "ranking long"), table("sitting_id", "long", bands, BANDS),
                     table("pool_id", "string", [("math", *bands[0][1:])], BANDS))


def test_runs_are_stored_once_and_feed_the_trend(spark, tmp_path):
    history = SnapshotHistory(spark, str(tmp_path / "history"))
    assert history.runs() == [] and history.read().sitting_rank.count() == 0
    history.append(snapshots(spark, 1000, {1: 1, 2: 2}))
    history.append(snapshots(spark, 2000, {1: 2, 2: 1}))
    history.append(snapshots(spark, 2000, {1: 7, 2: 7}))            # the run is there already
    assert history.runs() == [1000, 2000]
    trend = rankings.rank_trend(history.read().sitting_rank, "sitting_id").collect()
    assert {tuple(r) for r in trend} == {(1, "up", 2, 1), (2, "down", 1, 2)}
    assert [tuple(r)[:7] for r in history.read().pool_week.where("hundred = 2").collect()] == [("math", 3, 1, 0, 0, 0, 2)] * 2


def test_unfinished_run_is_not_seen(spark, tmp_path, monkeypatch):
    from examlake.sources import history as module
    history = SnapshotHistory(spark, str(tmp_path / "history"))
    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(module, "publish", lambda *_: (_ for _ in ()).throw(OSError("power cut")))
        history.append(snapshots(spark, 1000, {1: 1}))
    assert history.runs() == [] and history.rows().count() == 0


def test_jobs_add_to_one_history_and_read_it(spark, sf001, tmp_path):
    folder = str(tmp_path / "history")
    first = jobs.append_snapshots(spark, sf001, history_dir=folder).collect()
    assert {r.kind for r in first} == {"sitting_rank", "pool_rank", "sitting_week", "pool_week"}
    assert sorted(map(str, jobs.append_snapshots(spark, sf001, history_dir=folder).collect())) == sorted(map(str, first))
    trend = jobs.sitting_rank_trend(spark, sf001, folder)
    assert SnapshotHistory(spark, folder).runs() == jobs.snapshot_cut_offs()
    latest = {int(r.id): r.ranking for r in first if r.kind == "sitting_rank"}
    assert {r.sitting_id: r.latest for r in trend.collect()} == latest
