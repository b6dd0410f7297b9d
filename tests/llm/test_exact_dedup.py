import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from examlake.llm import exact_dedup
from tests.llm.rows import SCHEMA, documents

TEXTS = ["a b", "a  b", "a\t\r\nb", None, "", " ", "c", "A b", "a b ", "a b", "x" * 300_000] + ["same"] * 40


def brute(texts):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()].append(i)
    return {(i, ids[0], len(ids), i == ids[0], sha) for sha, ids in groups.items() for i in ids}


@pytest.mark.parametrize("slots", [1 << 28, 1 << 15])
def test_matches_brute_force(spark, monkeypatch, slots):
    monkeypatch.setattr(exact_dedup, "MAX_SLOTS", slots)
    texts = TEXTS + [f"word {i // 2 if i % 7 else i}" for i in range(600)]
    got = exact_dedup.exact_copies(documents(spark, texts)).collect()
    assert len(got) == len(texts) and {tuple(r) for r in got} == brute(texts)


def test_filter_finds_repeats_and_lets_most_unique_keys_pass(spark):
    keys = spark.range(0, 20_000).select(F.xxhash64(F.when(F.col("id") < 19_000, F.col("id"))
                                                    .otherwise(F.col("id") - 1000)).alias("key"))
    test = exact_dedup.maybe_repeated(spark, exact_dedup.repeat_filter(keys, 20_000))
    flagged = {r.key for r in keys.where(test("key")).collect()}
    repeated = {r.key for r in keys.groupBy("key").count().where("count > 1").collect()}
    assert len(repeated) == 1000 and repeated <= flagged and len(flagged) < 2000


def test_drop_keeps_one_row_per_text_and_all_columns(spark):
    docs = documents(spark, TEXTS).withColumn("row", F.lit("x")).withColumn("keep_id", F.lit(1))
    docs = docs.unionByName(docs.where("doc_id IN (0, 6)"))
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 5, 6, 7, 8, 9, 10, 11]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.exact_copies(docs).count() == 0
    assert exact_dedup.drop_exact_copies(docs).count() == 0
