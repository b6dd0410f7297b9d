import numpy as np

from examlake.llm import vector_dedup
from examlake.llm.vector_dedup import audited_recall, near_vectors, places_in, pruned_neighbours, range_search
from tests.llm.test_simhash import brute_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(1200, 16))
    vectors = [*centres, *(centres[i % 40] + rng.normal(size=16) * 0.12 for i in range(500)), *centres[:5], *centres[:1].repeat(30, 0)]
    rows = [(i, [float(x) for x in np.float32(v)], int(i % 7 == 0)) for i, v in enumerate(vectors)]
    at = len(rows)
    rows += [(at, None, 0), (at + 1, [0.0] * 16, 0), (at + 2, [float("nan")] * 16, 0), (at + 3, rows[0][1], None),
             (at + 4, [None] + [1.0] * 15, 0), (at + 5, [], 0), (at + 6, [1.0, 2.0], 0), (at + 7, [2.0, 4.0], 0)]
    points = np.array([r[1] for r in rows[:at]], float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows[:at]])
    linked = (points @ points.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(at, dtype=bool)
    want = {i: int(n) for i, n in enumerate(linked.sum(axis=1))} | {at + k: int(k > 5) for k in range(8)}
    label = brute_components(range(at), list(zip(*np.nonzero(linked)))) | {at + k: at + min(k, 6) for k in range(8)}
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == set(want)
    assert sum(r.n_links for r in got.values()) >= 0.97 * sum(want.values())
    assert all(got[i].n_links <= want[i] for i in want)
    assert np.mean([got[i].component_id == label[i] for i in want]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_all_are_compared_when_overlap_does_not_help(spark, monkeypatch):
    for name, value in (("SHARD", 100), ("OVERLAP", 1), ("MOST_OVERLAP", 1)):
        monkeypatch.setattr(vector_dedup, name, value)
    points = np.random.default_rng(4).normal(size=(400, 16))
    rows = [(i, p.tolist(), 0) for i, p in enumerate(np.float32(points))]
    points = unit(np.array([r[1] for r in rows]))
    want = (points @ points.T >= 0.4).sum(axis=1) - 1
    got = near_vectors(spark.createDataFrame(rows, SCHEMA), least=0.4).collect()
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(want))


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def unit(points):
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def pairs_beside_groups(groups):
    """Groups of near copies, then 200 vectors, then a near copy of each."""
    rng = np.random.default_rng(3)
    pairs = rng.normal(size=(200, 64))
    copies = [rng.normal(size=64) + rng.normal(size=(size, 64)) * 0.15 for size in groups]
    return unit(np.vstack([*copies, pairs, pairs + rng.normal(size=pairs.shape) * 0.15]))


def neighbours_one_by_one(points):
    """What pruned_neighbours promises, worked out for one vector and one choice at a time."""
    far = np.sqrt(np.maximum(0, 2 - 2 * points @ points.T))
    np.fill_diagonal(far, np.inf)
    for row in range(len(points)):
        others = [p for p in np.argsort(far[row], kind="stable").tolist() if p != row]
        near, chosen = others[:2 * vector_dedup.DEGREE], []
        for p in near:
            if len(chosen) < vector_dedup.DEGREE and all(vector_dedup.SLACK * far[c, p] > far[row, p] for c in chosen):
                chosen.append(p)
        for p in others:
            if p not in chosen and all(far[c, p] >= far[row, p] for c in chosen):
                chosen.append(p)
        yield sorted(chosen)


def test_neighbours_of_all_vectors_are_chosen_together(monkeypatch):
    sorts = []
    monkeypatch.setattr(np, "argsort", lambda *a, sort=np.argsort, **k: sorts.append(1) or sort(*a, **k))
    groups = pairs_beside_groups([60])
    shards = [groups, groups[:1], groups[:2], np.eye(70), groups[:50].repeat(3, 0), groups[:1].repeat(80, 0)]
    for points in shards:
        sorts.clear()
        found = pruned_neighbours(points)
        assert len(sorts) <= len(points) / vector_dedup.TOGETHER + 1
        assert [near.tolist() for near in found] == list(neighbours_one_by_one(points))
    assert pruned_neighbours(groups[:1])[0].dtype == np.int64


def test_search_leaves_large_groups_of_near_copies():
    for groups in ([200], [200, 150]):
        points = pairs_beside_groups(groups)
        found = range_search(points, points, pruned_neighbours(points), 0.93) >= 0.93
        assert (found == (points @ points.T >= 0.93)).all()


def test_search_follows_a_long_way():
    angles = np.linspace(0, 3, 400)
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    chain = [np.array([i for i in (row - 1, row + 1) if 0 <= i < 400]) for row in range(400)]
    assert range_search(points[-1:], points, chain, 0.9999)[0, -1] > 0.9999


def test_search_shows_only_visited_points():
    points = pairs_beside_groups([50])
    alone = [np.array([], np.int64)] * len(points)
    alone[0] = np.arange(1, 50)                                # only the large group is linked
    found = range_search(points[:60], points, alone, 0.93)
    visited = found > -2
    assert 50 <= visited.sum(axis=1).max() < len(points)
    assert np.allclose(found[visited], (points[:60] @ points.T)[visited])


def test_a_shard_is_searched_once_and_its_links_count_for_both_ends(spark, monkeypatch):
    calls = spark.sparkContext.accumulator(0)
    search = vector_dedup.range_search

    def counted(*arguments):
        calls.add(1)
        return search(*arguments)
    monkeypatch.setattr(vector_dedup, "range_search", counted)
    points = np.random.default_rng(5).normal(size=(60, 8))
    rows = [(i, p.tolist(), 0) for i, p in enumerate(np.float32(np.vstack([points, points * 1.5])))]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA), least=0.9999).collect()
    assert all(r.n_links == 1 and r.component_id == r.vec_id % 60 for r in found)
    assert calls.value == 1


def test_places_of_listed_nodes():
    found = places_in(np.array([2, 5, 9]), [np.array([9, 1, 2]), np.array([], np.int64), np.array([10, 5])])
    assert [places.tolist() for places in found] == [[2, 0], [], [1]]


def test_audit_sees_lost_pairs_beside_a_large_group(spark):
    points = pairs_beside_groups([200])
    links = (points @ points.T >= 0.93).sum(axis=1) - 1
    vectors = spark.createDataFrame([(i, 1, 0, p.tolist()) for i, p in enumerate(points)],
                                    "node long, copies long, label int, embedding array<double>")
    for counts, low, high in ((links, 1, 1), (np.where(links > 1, links, 0), 0.3, 0.4)):
        found = spark.createDataFrame([(i, int(n)) for i, n in enumerate(counts)], "node long, links long")
        assert low <= audited_recall(vectors, found, 0.93) <= high
