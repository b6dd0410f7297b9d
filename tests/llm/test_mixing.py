from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from examlake.llm.mixing import MixRule, mix_documents, mix_shares
from tests.llm.rows import SCHEMA, documents


def expected_targets(sizes, weights=(5, 2, 1), budget=1.5, repeats=2):
    """Share by weight; whoever is above its limit stops there; repeat."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left = {}, budget * sum(sizes.values())
    while open_sources := [s for s in names if s not in target]:
        level = left / sum(weight[s] for s in open_sources)
        above = [s for s in open_sources if weight[s] * level > repeats * sizes[s]]
        for s in above or open_sources:
            target[s] = repeats * sizes[s] if above else weight[s] * level
            left -= target[s]
    return target


@pytest.fixture(scope="module")
def mixed(spark):
    texts = ["w " * (1 + i % 9) for i in range(3000)] + [None, "", " \t"]
    sources = [["big", "b", "c", "d", None][min(4, (i * 7919 % 100) // 17) if i % 3 else 0] for i in range(3003)]
    docs = documents(spark, texts, source=sources)
    return docs, mix_shares(docs).collect()


def test_targets_and_shares(mixed):
    docs, rows = mixed
    size, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        assert r["size"] == (0 if r.doc_id >= 3000 else 1 + r.doc_id % 9)
        assert r.taken in (0, r["size"], 2 * r["size"])
    target = expected_targets(size)
    assert len(rows) == 3003
    for r in rows:
        assert r.source_size == size[r.source] and r.target == pytest.approx(target[r.source])
    for s in size:
        assert abs(taken[s] - target[s]) <= 20, s
    assert sum(taken.values()) <= 1.5 * sum(size.values())


def test_reruns_and_layouts_agree(mixed):
    docs, rows = mixed
    again = mix_shares(docs.repartition(7, "n_chars")).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))


def test_documents_of_the_mix(mixed):
    docs, rows = mixed
    wide = docs.withColumn("turn", F.lit(1)).withColumn("copies", F.lit("x"))
    out = mix_documents(wide)
    assert out.columns == wide.columns
    copies = Counter(r.doc_id for r in out.select("doc_id").collect())
    for r in rows:
        if r["size"]:
            assert copies[r.doc_id] * r["size"] == r.taken


def test_odd_tables(spark):
    assert mix_shares(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mix_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [r.taken for r in mix_shares(documents(spark, [None, ""])).collect()] == [0, 0]
    one = mix_shares(documents(spark, ["a b c"]), MixRule(budget=2.0)).collect()
    assert one[0].taken == 6
