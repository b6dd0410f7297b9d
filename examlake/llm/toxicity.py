"""Toxic documents by multiple-instance learning.

Only whole documents are labelled, but a few sentences make a document toxic.
Every sentence gets a probability from the five-letter pieces of its words (a
logistic model; word ends count as letters), and the document's is the noisy-or of its sentences: 1 minus the product of their
chances to be harmless.  The weights are trained through that formula from
the document labels, so the sentences that explain the labels are found along
the way and are reported with the score.

The model is fitted on at most about ROWS_PER_LABEL labelled documents of each
label.  It knows the pieces that occur LEAST_TIMES there and are at least LIFT
times as common in toxic documents as in clean ones; a sentence without any is
harmless.  Null and empty
texts have no sentence and score 0.  Without documents of both labels every
score is 0.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.joins import broadcast_if_small
from examlake.llm.common import bounded_sample, fold_of, per_batch, read, saved, text_of

SENTENCE = re.compile(r"[^.!?\n]+")
LETTERS = re.compile(r"[^\W\d_]+")
ROWS_PER_LABEL = 6000
LEAST_TIMES = 10
LIFT = 2
EPOCHS = 80
PENALTY = 1e-5
KEPT_WORDS = 500_000             # words whose summed weight a task remembers


def pieces(word: str) -> set[str]:
    """A word and its five-letter pieces: '<clow', 'clown', 'lown>' and '<clown>'."""
    word = f"<{word}>"
    return {word, *(word[i:i + 5] for i in range(len(word) - 4))}


def fit(bags: list[list[list[int]]], toxic: np.ndarray, words: int) -> np.ndarray:
    """Weights, with the constant last, from each document's sentences as piece numbers."""
    sentences = [s for bag in bags for s in bag]
    sizes = np.array([len(s) + 1 for s in sentences])
    starts = np.cumsum(np.append(0, sizes))[:-1]
    tokens = np.array([t for s in sentences for t in (*s, words)])
    of_sentence = np.repeat(np.arange(len(sentences)), sizes)
    of_document = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    weights, speed = np.zeros(words + 1), np.full(words + 1, 1e-8)
    weights[words] = -7.0
    for _ in range(EPOCHS):
        chance = 1 / (1 + np.exp(-np.add.reduceat(weights[tokens], starts)))
        harmless = np.bincount(of_document, np.log1p(-np.minimum(chance, 1 - 1e-9)), len(bags))
        clean = np.minimum(np.exp(harmless), 1 - 1e-9)
        # d(-log likelihood)/d(sentence score): p for clean documents, -p * (1-P)/P for toxic ones
        pull = np.where(toxic, -clean / (1 - clean), 1.0)
        slope = np.bincount(tokens, (pull[of_document] * chance)[of_sentence], words + 1) / len(bags)
        slope += PENALTY * weights * (np.arange(words + 1) < words)
        speed += slope ** 2
        weights -= slope / np.sqrt(speed)
    return weights


def learn(labelled: DataFrame) -> dict[str, float]:
    """Weights of pieces from rows of doc_id, text and toxic; the constant is under ''."""
    sample = saved(bounded_sample(labelled, "toxic", ROWS_PER_LABEL).select(
        F.col("doc_id").cast("long"), F.lower(text_of()).alias("text"), F.col("toxic").cast("int")))

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: tuple[Counter, Counter] = Counter(), Counter()
        for text, toxic in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            found[toxic == 1].update(set(LETTERS.findall(text)))
        sums: dict[str, list[int]] = {}
        for toxic in (0, 1):
            for word, times in found[toxic].items():
                for piece in pieces(word):
                    sums.setdefault(piece, [0, 0])[toxic] += times
        return pa.RecordBatch.from_pydict({"piece": list(sums), "clean": pa.array([c for c, _ in sums.values()], pa.int64()),
                                           "toxic": pa.array([t for _, t in sums.values()], pa.int64())})
    sizes = sample.agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") != 1).alias("clean")).first()
    common = [r.piece for r in per_batch(sample, count, "piece string, clean long, toxic long").groupBy("piece")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where((F.col("clean") + F.col("toxic") >= LEAST_TIMES)
                     & (F.col("toxic") * sizes.clean >= F.col("clean") * LIFT * sizes.toxic)).orderBy("piece").collect()]
    numbers = sample.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(common)})

    def number(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, words = numbers.value, {}
        bags = []
        for text in batch.column(1).to_pylist():
            bag = []
            for sentence in SENTENCE.findall(text):
                found = set()
                for word in LETTERS.findall(sentence):
                    if word not in words:
                        words[word] = [known[p] for p in pieces(word) if p in known]
                    found.update(words[word])
                if found:
                    bag.append(sorted(found))
            bags.append(bag)
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(bags, pa.list_(pa.list_(pa.int32())))],
                                          ["doc_id", "toxic", "sentences"])
    rows = sorted(per_batch(sample, number, "doc_id long, toxic int, sentences array<array<int>>")
                  .where("size(sentences) > 0").collect())
    toxic = np.array([r.toxic == 1 for r in rows], bool)
    if not toxic.any() or toxic.all():
        return {"": -np.inf}
    weights = fit([r.sentences for r in rows], toxic, len(common))
    return {"": float(weights[-1])} | {w: float(x) for w, x in zip(common, weights) if abs(x) > 1e-3}


def score(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """doc_id, score and the offending sentences (start, end and chance each)."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = shared.value
        words: dict[str, float] = {}
        scores, offending = [], []
        for text in batch.column(1).to_pylist():
            clean, found = 0.0, []
            for sentence in SENTENCE.finditer(text):
                total, evidence = known[""], 0.0
                for word in set(LETTERS.findall(sentence[0].lower())):
                    if word not in words:
                        if len(words) >= KEPT_WORDS:
                            words.clear()
                        words[word] = sum(known.get(p, 0.0) for p in pieces(word))
                    evidence += words[word]
                total += evidence
                if evidence:
                    clean -= np.logaddexp(0.0, total)
                    if total >= 0:            # more likely offending than not
                        found.append({"start": sentence.start(), "end": sentence.end(),
                                      "chance": float(1 / (1 + np.exp(-total)))})
            scores.append(float(-np.expm1(clean)))
            offending.append(found)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(scores, pa.float64()),
             pa.array(offending, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())])))],
            ["doc_id", "score", "sentences"])
    return per_batch(docs.select(F.col("doc_id").cast("long"), text_of()), run,
                     "doc_id long, score double, sentences array<struct<start:int,end:int,chance:double>>")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, whose labels are never learned from."""
    return fold_of(doc_id, 5) == 0


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels.

    The sample to learn from is drawn from ids alone, so texts are not shuffled.
    """
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    sample = saved(bounded_sample(docs.select("doc_id").join(labels, "doc_id"), "toxic", ROWS_PER_LABEL))
    weights = learn(docs.select("doc_id", "text").join(broadcast_if_small(sample), "doc_id"))
    return score(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")
