"""The best documents for each query text, by exact term scores, without random access.

1. Every document is read once.  Of the terms that any query asks for, the document
   keeps the number and how often each occurs; its length counts all terms.
2. These rows give the weights of the terms, from all documents.
3. Each task takes its rows in shards of about SHARD postings, orders the postings of
   every term by impact, and answers all queries on the shard by the NRA method: the
   lists of a query are read from the top, block by block, and every document has a
   lower score (what was read) and an upper one (plus, for each list in which it has
   not appeared, the list's next impact).  A document whose upper score is below the
   ``most`` best lower ones is closed.  Reading ends when the scores of all open
   documents are certain, so ranks, ties and scores are exact.
4. The tasks' best documents are ranked together.

Terms are runs of characters other than ASCII signs, with only A-Z lower-cased.  A
document's score for a term grows with its occurrences and falls with the document's
length.  Null texts have no term.  Equal scores rank by doc_id, null first.  Query
rows with one item_id are one query.  Queries are sent to the tasks in groups of
about GROUP, however many there are.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.llm.common import per_batch, read, saved, text_of
from examlake.llm.word_ids import gather

# In UTF-8: ASCII letters and digits, and every byte of other characters.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
SHARD = 2_000_000                # postings searched together
BLOCK = 64                       # postings read from each list at first; four times as many each round
GROUP = 1000                     # queries sent to the tasks at a time


def terms_of(text: str) -> list[bytes]:
    return TERM.findall(text.encode("utf-8", "surrogatepass").lower())


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, length (all terms), and terms and counts of the vocabulary's terms in each document."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        known, lengths, terms, counts = shared.value, [], [], []
        for text in batch.column(1):
            found, size = Counter(), 0
            data = text.as_buffer().to_pybytes().lower()
            for term, times in Counter(TERM.findall(data)).items():
                size += times
                if term in known:
                    found[known[term]] = times
            lengths.append(size)
            terms.append(np.fromiter(found.keys(), np.int32, len(found)))
            counts.append(np.fromiter(found.values(), np.int64, len(found)))
        ends = pa.array(np.cumsum([0] + [len(t) for t in terms]), pa.int32())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(terms))),
             pa.ListArray.from_arrays(ends, pa.array(np.concatenate(counts)))], ["doc_id", "length", "terms", "counts"])
    return per_batch(docs.select(F.col("doc_id").cast("long"), text_of().cast("binary").alias("text")), count,
                     "doc_id long, length long, terms array<int>, counts array<long>")


class Shard:
    """Postings of some documents, by term and falling impact."""

    def __init__(self, documents: int, terms: np.ndarray, docs: np.ndarray, impacts: np.ndarray, vocabulary: int):
        order = np.lexsort((docs, -impacts, terms))
        self.documents, self.docs, self.impacts = documents, docs[order], impacts[order]
        self.edges = np.searchsorted(terms[order], np.arange(vocabulary + 1))

    def best(self, terms: np.ndarray, times: np.ndarray, most: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``most`` best of scores from ``least`` on, with exact scores."""
        at, ends = self.edges[terms].copy(), self.edges[terms + 1]
        lower = np.zeros(self.documents, np.int64)
        seen = np.zeros((self.documents, len(terms)), bool)
        open_, listed, block = np.ones(self.documents, bool), np.arange(self.documents), BLOCK
        while True:
            sizes = np.minimum(block, ends - at)
            own = np.repeat(np.arange(len(terms)), sizes)
            docs = gather(self.docs, at, sizes)
            keep = open_[docs]
            docs, own, gained = docs[keep], own[keep], gather(self.impacts, at, sizes)[keep]
            np.add.at(lower, docs, gained * times[own])
            seen[docs, own] = True
            at, block = at + sizes, 4 * block
            rest = np.where(at < ends, self.impacts[np.minimum(at, len(self.impacts) - 1)] * times, 0)
            upper = lower[listed] + rest.sum() - seen[listed] @ rest
            bar = max(least, 1)
            if len(listed) > most:
                bar = max(bar, int(np.partition(lower[listed], -most)[-most]))
            stay = upper >= bar
            open_[listed[~stay]] = False
            listed, upper = listed[stay], upper[stay]
            if (upper == lower[listed]).all():
                return listed, lower[listed]


def _search(counted: DataFrame, queries: dict, vocabulary: int, most: int) -> DataFrame:
    """item_id, doc_id and score: each task's best documents for every query."""
    with_terms = F.col("length") > 0
    total = counted.where(with_terms).agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("terms")).first()
    found = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # one row per query term
    weights = np.zeros(vocabulary, np.int64)
    for row in found:
        weights[row.term] = math.floor(1000 * math.log((2 * total.n + 2) / (2 * row["count"] + 1)))
    shared = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = shared.value
        top = {item: (np.empty(0, np.int64), np.empty(0, np.int64)) for item in asked}
        ids: list[np.ndarray] = []
        waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def answer() -> None:
            names, size = np.concatenate(ids), sum(map(len, ids))
            shard = Shard(size, *(np.concatenate(part) for part in zip(*waiting)), len(weight))
            for item, (terms, times) in asked.items():
                here = shard.edges[terms] < shard.edges[terms + 1]
                if not here.any():
                    continue
                docs, scores = top[item]
                rows, new = shard.best(terms[here], times[here], most, int(scores.min()) if len(scores) == most else 0)
                docs, scores = np.concatenate([docs, names[rows]]), np.concatenate([scores, new])
                order = np.lexsort((docs, -scores))[:most]
                top[item] = docs[order], scores[order]
            ids.clear()
            waiting.clear()
        held = documents = 0
        for batch in batches:
            terms, counts = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy()
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            length = batch.column(1).to_numpy()
            norm = 75 + 25 * length * total.n // max(total.terms or 0, 1)
            docs = np.repeat(np.arange(len(sizes)), sizes)
            impact = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * norm[docs]))
            ids.append(batch.column(0).fill_null(_NO_ID).to_numpy())
            waiting.append((terms[impact > 0], docs[impact > 0] + documents, impact[impact > 0]))
            held, documents = held + len(terms), documents + len(sizes)
            if held >= SHARD:
                answer()
                held = documents = 0
        if ids:
            answer()
        items = [item for item, (docs, _) in top.items() for _ in docs]
        docs, scores = (np.concatenate([np.empty(0, np.int64), *(t[k] for t in top.values())]) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(docs, mask=docs == _NO_ID), pa.array(scores)],
                                         ["item_id", "doc_id", "score"])
    return counted.mapInArrow(run, "item_id long, doc_id long, score long")


_NO_ID = np.iinfo(np.int64).min


def ranked_documents(docs: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score of the ``most`` best documents of each query
    (rows of item_id and text) with a score above 0."""
    groups = max(1, math.ceil(queries.count() / GROUP))
    asked = queries.select(F.col("item_id").cast("long"), text_of().alias("text"),
                           F.pmod(F.xxhash64("item_id"), F.lit(groups)).alias("_group"))
    found = None
    for group in range(groups):
        times: dict[int, Counter] = {}
        for row in asked.where(F.col("_group") == group).collect():
            times.setdefault(row.item_id, Counter()).update(terms_of(row.text))
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*times.values())))}
        lists = {item: (np.array([vocabulary[t] for t in c], np.int64), np.array(list(c.values()), np.int64))
                 for item, c in times.items() if c}
        part = _search(saved(count_terms(docs, vocabulary)), lists, len(vocabulary), most)
        found = part if found is None else found.unionByName(part)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest to every benchmark item."""
    return ranked_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
