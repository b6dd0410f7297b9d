"""Language identification by prediction by partial matching (PPM).

For every language the training texts fill a tree of byte contexts up to ORDER
bytes long.  A byte costs -log2 of its share among the bytes seen after the
longest known context; if it was never seen there, an escape is paid and the
next shorter context decides, down to all 256 bytes alike (escape method C: as
many escapes as different followers).  A text belongs to the language whose
frozen tree writes it in the fewest bits; the score is that language's posterior
share, 2^-bits against the sum over all languages.

Trees are fitted on at most about ROWS_PER_LANGUAGE labelled texts of each
language.  A null text or one without a letter is ``und`` with score 0, and so
is every text if no language was learned.  ASCII capitals count as small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.common import bounded_sample, fold_of, per_batch, read

ORDER = 3
ROWS_PER_LANGUAGE = 3000
CHUNK = 1 << 22                 # bytes scored at a time
UNKNOWN = "und"


def _windows(text: bytes) -> np.ndarray:
    """For each byte the number formed by it and the ORDER bytes before it."""
    data = np.frombuffer(b"\n" * ORDER + text.lower(), np.uint8).astype(np.uint32)
    count = len(data) - ORDER
    out = np.zeros(count, np.uint32)
    for i in range(ORDER + 1):
        out = out << np.uint32(8) | data[i:i + count]
    return out


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


@dataclass
class ContextTrees:
    """Code lengths of all languages: per order the known strings with the bits
    of their last byte, and the known contexts with the bits of an escape."""
    languages: list[str]
    strings: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    @classmethod
    def fit(cls, languages: list[str], language: np.ndarray, window: np.ndarray, count: np.ndarray) -> ContextTrees:
        trees = cls(languages, [], [], [], [])
        for order in range(ORDER + 1):
            string = window.astype(np.int64) & (1 << 8 * (order + 1)) - 1
            strings, row = np.unique(string, return_inverse=True)
            seen = np.zeros((len(strings), len(languages)))
            np.add.at(seen, (row, language), count)
            contexts, start = np.unique(strings >> 8, return_inverse=True)
            total, kinds = (np.zeros((len(contexts), len(languages))) for _ in range(2))
            np.add.at(total, start, seen)
            np.add.at(kinds, start, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(kinds > 0, np.log2(total + kinds) - np.log2(kinds), 0.0)
                own = np.log2((total + kinds)[start]) - np.log2(seen)
            shorter = trees.cost(strings & (1 << 8 * order) - 1, order - 1)
            trees.strings.append(strings)
            trees.bits.append(np.where(seen > 0, own, escape[start] + shorter))
            trees.contexts.append(contexts)
            trees.escapes.append(escape)
        return trees

    def cost(self, strings: np.ndarray, order: int) -> np.ndarray:
        """Bits of the last byte of each string after the ``order`` bytes before it."""
        if order < 0:
            return np.full((len(strings), len(self.languages)), 8.0)
        at, known = _find(self.strings[order], strings)
        out = self.bits[order][at]
        if not known.all():
            new = strings[~known]
            place, met = _find(self.contexts[order], new >> 8)
            out[~known] = (self.cost(new & (1 << 8 * order) - 1, order - 1)
                           + np.where(met[:, None], self.escapes[order][place], 0.0))
        return out

    def bits_of(self, text: bytes) -> np.ndarray:
        """Code length of a whole text in each language."""
        total = np.zeros(len(self.languages))
        for window, count in self.counts(text):
            total += count @ self.cost(window, ORDER)
        return total

    @staticmethod
    def counts(text: bytes):
        windows = _windows(text)
        for at in range(0, len(windows), CHUNK):
            window, count = np.unique(windows[at:at + CHUNK], return_counts=True)
            yield window.astype(np.int64), count

    def bits_of_all(self, texts: list[bytes]) -> np.ndarray:
        """Code lengths of many texts; strings they share are looked up once."""
        out = np.zeros((len(texts), len(self.languages)))
        windows = [_windows(t) for t in texts]
        strings, row = np.unique(np.concatenate(windows), return_inverse=True)
        bits = self.cost(strings.astype(np.int64), ORDER)
        filled = [i for i, w in enumerate(windows) if len(w)]
        if filled:
            starts = np.cumsum([0] + [len(windows[i]) for i in filled])[:-1]
            for k in range(len(self.languages)):
                out[filled, k] = np.add.reduceat(bits[:, k][row], starts)
        return out


def learn(labelled: DataFrame) -> ContextTrees:
    """Context trees from rows of doc_id, text and lang."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        texts, languages = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
        found = []
        for language in set(languages):
            joined = b"\n\n\n\n".join(t for t, own in zip(texts, languages) if own == language)
            found += [(language, w, c) for w, c in ContextTrees.counts(joined)]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).tolist(), pa.string()),
             pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))],
            ["lang", "window", "count"])
    sample = bounded_sample(labelled.where("text IS NOT NULL"), "lang", ROWS_PER_LANGUAGE)
    counts = (per_batch(sample.select("lang", F.col("text").cast("binary").alias("text")), count,
                        "lang string, window long, count long")
              .groupBy("lang", "window").agg(F.sum("count").alias("count")).toPandas().sort_values(["lang", "window"]))
    languages = sorted(counts["lang"].unique())
    return ContextTrees.fit(languages, np.searchsorted(languages, counts["lang"]).astype(np.int64),
                            counts["window"].to_numpy(), counts["count"].to_numpy())


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """doc_id, lang_pred and score of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        trees, texts = shared.value, [t or b"" for t in batch.column(1).to_pylist()]
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        usable = [i for i, ok in enumerate(batch.column(2).to_pylist()) if ok and trees.languages]
        while usable:
            part, size = [], 0
            while usable and (not part or size + len(texts[usable[-1]]) <= CHUNK):
                part.append(usable.pop())
                size += len(texts[part[-1]])
            bits = trees.bits_of(texts[part[0]])[None] if len(part) == 1 else trees.bits_of_all([texts[i] for i in part])
            best = bits.argmin(axis=1)
            names[part] = [trees.languages[b] for b in best]
            scores[part] = 1 / np.exp2(np.maximum(bits.min(axis=1)[:, None] - bits, -1000)).sum(axis=1)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                          ["doc_id", "lang_pred", "score"])
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return per_batch(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), letters), run,
                     "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, which are never learned from."""
    return fold_of(doc_id, 3) == 1


def languages_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    trees = learn(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return identify(docs, trees).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
