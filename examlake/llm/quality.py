"""Document quality by co-training two views of a document.

One classifier sees the text's content: how varied its words are, and its shares
of letters, capitals, digits and signs.  The other sees the page: length, lines,
words to a line and sentence, language and source.  Both start from the labelled
documents.  In every round each one labels the unlabelled documents that it is
surest about, and the other one learns from them too.  At the end both views are
calibrated on labelled documents that neither was fitted to, and their log-odds
are added with fitted weights.

Classifiers are logistic models on standardised values and their squares.  They
are fitted on bounded samples: at most about ROWS_PER_LABEL labelled documents
of each label and as many unlabelled ones.  Null texts are empty; an empty text
is scored like any other.  Without documents of both labels every score is 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.joins import broadcast_if_small
from examlake.llm.common import bounded_sample, per_batch, read, saved, text_of

ROWS_PER_LABEL = 5000
ROUNDS = 4
SURE = 0.95                       # certainty from which a label is passed on
KEEP = 0.5                        # least score of a document that stays
CATEGORIES = 32                   # hash buckets of language and of source
CONTENT, PAGE = slice(0, 9), slice(9, 15)
_CLASSES = np.zeros(256, np.int64)           # of bytes: other, small, capital, digit, space, sign
for _class, _bytes in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                 b" \t\r\n", b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"], 1):
    _CLASSES[list(_bytes)] = _class


def measures(text: bytes) -> list[float]:
    """The nine content and six page values of a UTF-8 text."""
    words = text.split()
    count, size = max(1, len(words)), max(1, len(text))
    other, small, capital, digit, space, sign = np.bincount(
        _CLASSES, np.bincount(np.frombuffer(text, np.uint8), minlength=256), 6).tolist()
    lines = text.split(b"\n")
    stops = 1 + text.count(b". ") + text.count(b".\n")
    ended = sum(text.count(mark) for mark in (b"!", b"|", b"$", b"%", b"#", b"*", b"&"))
    return [len(set(words)) / count, len(set(words)) / count ** 0.7, capital / size, digit / size, sign / size,
            other / size, ended / count, small / size, (size - space) / count,
            np.log1p(size), np.log1p(len(lines)), np.log1p(count / len(lines)), np.log1p(count / stops),
            len(set(lines)) / len(lines), space / size]


@dataclass
class View:
    """A logistic model on some of the values."""
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @staticmethod
    def _columns(values: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
        x = np.clip((values - centre) / spread, -6, 6)
        return np.hstack([x, x * x, np.ones((len(x), 1))])

    @classmethod
    def fit(cls, values: np.ndarray, good: np.ndarray) -> View:
        """Newton steps on the penalised likelihood, both labels weighing the same."""
        centre, spread = values.mean(axis=0), values.std(axis=0) + 1e-6
        x = cls._columns(values, centre, spread)
        balance = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum())) * len(good)
        weights = np.zeros(x.shape[1])
        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (balance * (chance - good)) + weights
            curve = (x * (balance * chance * (1 - chance))[:, None]).T @ x + np.eye(len(weights))
            weights -= np.linalg.solve(curve, slope)
        return cls(centre, spread, weights)

    def odds(self, values: np.ndarray) -> np.ndarray:
        return np.clip(self._columns(values, self.centre, self.spread) @ self.weights, -15, 15)


@dataclass
class QualityModel:
    content: View
    page: View
    joint: View                     # calibrates and combines the log-odds of both

    @classmethod
    def fit(cls, values: np.ndarray, good: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
        """Co-train the views; every third labelled document is kept for calibration."""
        apart = np.random.default_rng(5).permutation(len(good)) % 3 == 0
        sides = [_content, _page]
        extra = [(np.empty((0, values.shape[1])), np.empty(0, bool))] * 2
        for _ in range(ROUNDS):
            views = [View.fit(np.vstack([side(values[~apart]), side(more)]), np.concatenate([good[~apart], labels]))
                     for side, (more, labels) in zip(sides, extra)]
            odds = [view.odds(side(unlabelled)) for view, side in zip(views, sides)]
            sure = [np.abs(o) >= np.log(SURE / (1 - SURE)) for o in odds]
            extra = [(unlabelled[sure[other]], odds[other][sure[other]] > 0) for other in (1, 0)]
        both = np.stack([view.odds(side(values[apart])) for view, side in zip(views, sides)], axis=1)
        return cls(*views, View.fit(both, good[apart]))

    def scores(self, values: np.ndarray) -> np.ndarray:
        both = np.stack([self.content.odds(_content(values)), self.page.odds(_page(values))], axis=1)
        return 1 / (1 + np.exp(-self.joint.odds(both)))


def _content(values: np.ndarray) -> np.ndarray:
    return values[:, CONTENT]


def _page(values: np.ndarray) -> np.ndarray:
    """Page values, with the language and source buckets as 0/1 columns."""
    buckets = [(values[:, k, None] == np.arange(CATEGORIES)).astype(float) for k in (15, 16)]
    return np.hstack([values[:, PAGE], *buckets])


def _measured(docs: DataFrame, *others: str) -> DataFrame:
    """doc_id, the measures of the document, and other columns."""
    bucket = [F.pmod(F.xxhash64(F.coalesce(F.col(c), F.lit(""))), F.lit(CATEGORIES)).cast("double") for c in ("lang", "source")]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [measures(t) + [a, b] for t, a, b in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)))]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(pa.float64())), *batch.columns[4:]],
                                          ["doc_id", "values", *others])
    return per_batch(docs.select(F.col("doc_id").cast("long"), text_of().cast("binary"), *bucket,
                                 *[F.col(c).cast("int") for c in others]),
                     run, ", ".join(["doc_id long", "values array<double>", *(f"{c} int" for c in others)]))


def learn(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """The model, from documents and their labels (doc_id, quality).

    The sample is drawn from ids alone, so texts are not shuffled.
    """
    marked = docs.select("doc_id").join(labels.select("doc_id", "quality"), "doc_id", "left")
    marked = marked.withColumn("quality", F.coalesce(F.col("quality").cast("int"), F.lit(-1)))
    sample = broadcast_if_small(saved(bounded_sample(marked, "quality", ROWS_PER_LABEL).distinct()))
    texts = docs.select("doc_id", "text", "lang", "source").join(sample, "doc_id")
    rows = sorted(_measured(texts, "quality").collect())
    values, quality = np.array([r["values"] for r in rows]), np.array([r.quality for r in rows])
    if not {0, 1} <= set(quality.tolist()):
        return None
    known = quality >= 0
    return QualityModel.fit(values[known], quality[known] == 1, values[~known].reshape(-1, values.shape[1]))


def quality_scores(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and kept of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array(batch.column(1).to_pylist())
        scores = np.ones(len(values)) if shared.value is None else shared.value.scores(values)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])
    return (per_batch(_measured(docs), run, "doc_id long, score double")
            .select("doc_id", "score", (F.col("score") >= KEEP).alias("kept")))


def drop_poor_documents(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The documents that the model keeps, columns unchanged; texts are not shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    @F.pandas_udf("boolean")
    def good(text, lang, source):
        import pandas as pd
        if shared.value is None or not len(text):
            return pd.Series(np.ones(len(text), bool))
        values = np.array([measures(t) + [a, b] for t, a, b in zip(text, lang, source)])
        return pd.Series(shared.value.scores(values) >= KEEP)
    bucket = [F.pmod(F.xxhash64(F.coalesce(F.col(c), F.lit(""))), F.lit(CATEGORIES)).cast("double") for c in ("lang", "source")]
    return docs.where(good(text_of().cast("binary"), *bucket)).select(*[F.col(f"`{c}`") for c in names])


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones."""
    docs = read(spark, data_dir, "documents")
    return quality_scores(docs, learn(docs, read(spark, data_dir, "labels")))
