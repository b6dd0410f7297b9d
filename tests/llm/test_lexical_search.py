import math
import random
import re

import pytest

from examlake.llm import lexical_search
from examlake.llm.lexical_search import ranked_documents
from tests.llm.rows import SCHEMA, documents

ITEMS = "item_id long, text string, doc_id string"


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda c: c[0].lower(), term) for term in found]


def brute_ranks(texts, items, most=20):
    """Scores of all documents for all items, straight from the formula."""
    bags = [terms(text) for text in texts]
    n, total = sum(map(bool, bags)), sum(map(len, bags))
    out = set()
    for item, query in items:
        scores = []
        for doc, bag in enumerate(bags):
            score = 0
            for term in terms(query):
                if tf := bag.count(term):
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(term in b for b in bags) + 1)))
                    score += weight * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * len(bag) * n // total)))
            if score:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:most], 1)}
    return out


@pytest.mark.parametrize("shard,block,group", [(2_000_000, 64, 1000), (300, 1, 3)])
def test_ranks_and_scores_match_brute_force(spark, monkeypatch, shard, block, group):
    for name, value in (("SHARD", shard), ("BLOCK", block), ("GROUP", group)):
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(3)
    words = ["the"] * 30 + ["of"] * 20 + [f"w{i}" for i in range(60)] + ["École", "ÉCOLE", "x-y", "Tab\tbed", "漢字", "O'Neil"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 1, 5, 30, 200]))) for _ in range(250)]
    texts += [None, "", "--- !", "the", "THE"] + ["w1 w2 w3"] * 40                # ties and repeated texts
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 4, 25])))) for i in range(8)]
    items += [(90, "w1 w2 w3 w3"), (91, None), (92, "unknown"), (93, "the"), (94, "")]
    docs = documents(spark, texts).repartition(3)
    found = ranked_documents(docs, spark.createDataFrame([(*item, "clash") for item in items], ITEMS)).collect()
    assert {tuple(r) for r in found} == brute_ranks(texts, items) and len(found) == len(brute_ranks(texts, items))


def test_empty_tables(spark):
    docs, items = documents(spark, ["a b", None]), spark.createDataFrame([(1, "a", "")], ITEMS)
    assert ranked_documents(spark.createDataFrame([], SCHEMA), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0
    assert ranked_documents(docs, items).count() == 1
