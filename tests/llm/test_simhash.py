import random

import numpy as np
from xxhash import xxh64_intdigest

from examlake.llm import simhash
from examlake.llm.components import components, spanning_links
from tests.llm.rows import SCHEMA, documents


def brute_print(text, k=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i:i + k]).encode(), 42) for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_keys_are_shared_up_to_four_errors():
    random.seed(3)
    for _ in range(3000):
        x = random.getrandbits(64)
        y = x
        for bit in random.sample(range(64), random.randint(0, 4)):
            y ^= 1 << bit
        rows, keys = simhash.golay_keys(np.array([x, y], np.uint64).view(np.int64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_groups_match_brute_force(spark):
    random.seed(4)
    base = [[f"W{random.randint(0, 900)}" for _ in range(400)] for _ in range(12)]
    texts = [None, "", "one two", "ONE two", "x " * 30_000, "É a b c d"]
    for words in base:
        for _ in range(8):
            copy = list(words)
            copy[random.randrange(400)] = "changed"
            texts.append(" ".join(copy))
    texts += texts[6:9] * 20
    prints = [brute_print(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    label = brute_components(range(len(texts)), links)
    docs = documents(spark, texts)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", label[i]) for i in range(len(texts))}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(label.values())


def test_components_of_chains_and_stars(spark):
    random.seed(6)
    names = random.sample(range(10_000), 300)
    links = list(zip(names[:150], names[1:150])) + [(names[150], n) for n in names[151:299]] + [(5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{n: min(names[:150]) for n in names[:150]}, **{n: min(names[150:299]) for n in names[150:299]}}
    a, b = spanning_links(np.array([1, 2, 3, 9]), np.array([2, 3, 1, 8]))
    assert list(zip(a.tolist(), b.tolist())) == [(1, 2), (1, 3), (8, 9)]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
