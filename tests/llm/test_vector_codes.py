import hashlib

import numpy as np

from examlake.llm.vector_codes import _usable, decode_vectors, encode_vectors, learn_codebooks, nearest_entries, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def test_search_finds_the_nearest_entry_and_the_lowest_of_equals():
    rng = np.random.default_rng(1)
    for spread, entries in ((3, 256), (400, 256), (2, 7), (50, 1)):
        points, book = rng.integers(-spread, spread, (2000, 5)), rng.integers(-spread, spread, (entries, 5))
        distances = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        entry, distance = nearest_entries(points, book)
        assert (entry == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def brute_codes(rows):
    """All distances, in plain numpy."""
    points = np.floor(np.array([r[1] for r in rows], np.float64) * 1024).astype(np.int64)
    codes, error, books = [], 0, []
    for part in np.split(points, 4, axis=1):
        book = part[:256].copy()
        for last in [False] * 4 + [True]:
            distances = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            entry = distances.argmin(axis=1)
            if not last:
                book = np.array([part[entry == e].sum(axis=0) // (entry == e).sum() if (entry == e).any() else book[e]
                                 for e in range(len(book))])
        codes.append(entry)
        error = error + distances.min(axis=1)
        books.append(book)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    return {r[0]: ("".join(f"{c:02x}" for c in code), int(e), digest) for r, code, e in zip(rows, np.array(codes).T, error)}


def test_codes_match_brute_force(spark):
    rng = np.random.default_rng(2)
    points = np.float32(np.vstack([rng.normal(size=(700, 16)) * 0.2, np.tile(rng.normal(size=16), (300, 1)), np.zeros((5, 16))]))
    rows = [(i, p.tolist(), None if i % 5 == 0 else i % 3, "x") for i, p in enumerate(points)]
    odd = [(-1, None, 1, ""), (-2, [float("nan")] * 16, 1, ""), (-3, [None] + [1.0] * 15, 1, ""), (-4, [float("inf")] * 16, 1, ""),
           (9001, [1.0] * 8, 1, ""), (-5, [], 1, ""), (-6, [1e9] * 16, 1, "")]
    want = brute_codes(rows)
    labels = {r[0]: r[2] for r in rows}
    for table in (rows + odd, rows[:40]):
        want = brute_codes(rows if len(table) > 40 else table)
        found = vector_codes(spark.createDataFrame(table, SCHEMA).repartition(7)).collect()
        assert {r.vec_id: (r.code, r.error, r.codebooks_sha256) for r in found} == want
        for r in found[::50]:
            assert r.label_error == sum(e for i, (_, e, _) in want.items() if labels[i] == labels[r.vec_id])


def test_codes_stand_for_close_vectors(spark):
    points = np.random.default_rng(3).normal(size=(500, 10))
    vectors = _usable(spark.createDataFrame([(i, p.tolist(), 0, "") for i, p in enumerate(points)], SCHEMA))
    books = learn_codebooks(vectors)
    decoded = {r.vec_id: r.vector for r in decode_vectors(encode_vectors(vectors, books), books).collect()}
    errors = [np.linalg.norm(points[i] - v) / np.linalg.norm(points[i]) for i, v in decoded.items()]
    assert len(decoded) == 500 and np.mean(errors) < 0.3


def test_empty_table(spark):
    assert vector_codes(spark.createDataFrame([], SCHEMA)).count() == 0
