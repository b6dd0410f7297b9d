import random

import numpy as np
from pyspark.sql import functions as F

from examlake.llm import language_id, quality, toxicity
from tests.llm.rows import SCHEMA, documents

# Invented words; the "insults" are invented as well.
SYLLABLES = {"xx": ["ka", "lo", "mi", "ren", "sol"], "yy": ["tsch", "wur", "ge", "üb", "en"]}


def prose(rng, lang="xx", words=60):
    text = " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) + ("." if i % 9 == 8 else "") for i in range(words))
    return text + "."


def test_languages(spark):
    rng = random.Random(1)
    langs = ["xx", "yy"] * 60
    texts = [prose(rng, lang, 20) for lang in langs] + [None, "", "123 !?", "ka" * 90_000]
    docs = documents(spark, texts, lang=langs + [None] * 4)
    trees = language_id.learn(docs.where("doc_id < 60"))
    got = {r.doc_id: r for r in language_id.identify(docs, trees).collect()}
    assert [got[i].lang_pred for i in range(60, 120)] == langs[60:]
    assert [(got[i].lang_pred, got[i].score) for i in (120, 121, 122)] == [("und", 0.0)] * 3
    assert got[123].lang_pred == "xx" and all(0 <= r.score <= 1 for r in got.values())
    empty = spark.createDataFrame([], SCHEMA)
    assert language_id.identify(docs, language_id.learn(empty)).where("lang_pred <> 'und'").count() == 0


def test_code_lengths_match_plain_ppm():
    """Recompute every byte's cost from raw counts."""
    train, text = b"abracadabra abra cadabra", b"abra zcad"
    windows, counts = next(language_id.ContextTrees.counts(train))
    trees = language_id.ContextTrees.fit(["a"], np.zeros(len(windows), int), windows, counts)
    data, bits = b"\n\n\n" + train, 0.0
    padded = b"\n\n\n" + text
    for at in range(3, len(padded)):
        for order in (3, 2, 1, 0):
            context = padded[at - order:at]
            after = [data[i] for i in range(3, len(data)) if data[i - order:i] == context]
            if padded[at] in after:
                bits -= np.log2(after.count(padded[at]) / (len(after) + len(set(after))))
                break
            if after:
                bits -= np.log2(len(set(after)) / (len(after) + len(set(after))))
        else:
            bits += 8
    assert np.isclose(trees.bits_of(text)[0], bits) and np.isclose(trees.bits_of_all([b"", text])[1, 0], bits)


def test_toxicity_finds_documents_and_sentences(spark):
    rng = random.Random(2)
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [prose(rng) + (f" ka {rng.choice(['zwickbold', 'grumpfel'])} lo." if bad else "") + " " + prose(rng) for bad in toxic]
    docs = documents(spark, texts + [None, ""])
    labels = docs.where("doc_id < 300").select("doc_id", "text", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    rows = {r.doc_id: r for r in toxicity.score(docs, toxicity.learn(labels)).collect()}
    assert np.mean([(rows[i].score >= 0.5) == toxic[i] for i in range(300, 400)]) > 0.95
    assert rows[400].score == rows[401].score == 0
    for i in range(300, 400):
        for s in rows[i].sentences if toxic[i] else []:
            assert any(w in texts[i][s.start:s.end] for w in ("zwickbold", "grumpfel"))
    weights = toxicity.learn(labels.where("toxic = 0"))
    assert toxicity.score(docs, weights).agg(F.max("score")).first()[0] == 0


def test_quality_keeps_prose_and_drops_junk(spark):
    rng = random.Random(3)
    good = [i % 3 > 0 for i in range(600)]
    junk = [lambda: "ka " * 80, lambda: prose(rng).upper().replace(" ", "!! "), lambda: prose(rng).replace(" ", " | ")]
    texts = [prose(rng) if ok else junk[i % 9 // 3]() for i, ok in enumerate(good)] + [None, ""]
    docs = documents(spark, texts).withColumn("values", F.lit(1))
    labels = docs.where("doc_id < 300").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    model = quality.learn(docs, labels)
    rows = {r.doc_id: r for r in quality.quality_scores(docs, model).collect()}
    assert len(rows) == 602 and np.mean([rows[i].kept == good[i] for i in range(300, 600)]) > 0.97
    kept = quality.drop_poor_documents(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {i for i, r in rows.items() if r.kept}
    assert quality.learn(docs, labels.where("quality = 1")) is None
    assert quality.drop_poor_documents(docs, None).count() == 602
