"""Compression of vectors to a few bytes (product quantisation) with Orchard's search.

A vector is cut into PARTS equal parts, and each part is replaced by the number of
the nearest entry of its codebook.  Codebooks start as the parts of the first
vectors and move to the mean of the parts assigned to them, ROUNDS times.  All
arithmetic is on integers (components times SCALE, rounded down), so results are
exact and do not depend on how Spark deals the rows.

The nearest entry is found by Orchard's search.  Every entry has a list of the
others by distance.  A part starts at some entry and reads that entry's list; when
it meets a nearer entry it goes on with the list of that one, leaves out what it has
visited, and stops where the list is further from the present entry than twice the
part itself is: nothing beyond can be nearer.  Equally near entries: the lowest
number wins.

Vectors are left out when they are null, hold null or non-finite components or any
beyond LARGEST, or have another length than the first vector (lowest id).  A length
that PARTS does not divide gives the last parts one component less.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.joins import broadcast_if_small
from examlake.llm.common import read, saved

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 16384.0                # so that squared distances fit into 64 bits
STRIDE = 16                      # entries of a list that are looked at in one step
ROWS = 4096                      # vectors searched at a time


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the number of the nearest entry of ``book`` and its squared distance."""
    apart = ((book[:, None] - book[None]) ** 2).sum(axis=2)
    lists = np.argsort(apart, axis=1, kind="stable")
    reach = np.take_along_axis(apart, lists, axis=1)
    # Start at the entry whose components have the closest sum.
    by_sum = np.argsort(book.sum(axis=1), kind="stable")
    best = by_sum[np.minimum(np.searchsorted(book.sum(axis=1)[by_sum], points.sum(axis=1)), len(book) - 1)]
    distance = ((points - book[best]) ** 2).sum(axis=1)
    visited = np.zeros((len(points), len(book)), bool)
    visited[np.arange(len(points)), best] = True
    active, place = np.arange(len(points)), np.zeros(len(points), np.int64)
    while len(active):
        steps = place[active, None] + np.arange(STRIDE)
        inside = steps < len(book)
        steps = np.minimum(steps, len(book) - 1)
        near = inside & (reach[best[active, None], steps] <= 4 * distance[active, None])
        entry = lists[best[active, None], steps]
        row, column = np.nonzero(near & ~visited[active[:, None], entry])
        point, seen = active[row], entry[row, column]
        visited[point, seen] = True
        found = np.full(entry.shape, np.iinfo(np.int64).max)
        found[row, column] = ((points[point] - book[seen]) ** 2).sum(axis=1)
        least = found.min(axis=1)
        number = np.where(found == least[:, None], entry, len(book)).min(axis=1)
        better = (least < distance[active]) | ((least == distance[active]) & (number < best[active]))
        moved = active[better]
        best[moved], distance[moved] = number[better], least[better]
        place[active] += STRIDE
        place[moved] = 0                            # go on with the list of the nearer entry
        active = active[better | near[:, -1]]
    return best, distance


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def _usable(rows: DataFrame) -> DataFrame:
    """vec_id, label and vector (scaled integers) of the vectors that can be coded."""
    vector = F.col("embedding").cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= LARGEST))
    rows = (rows.select(F.col("vec_id").cast("long"), "label", vector.alias("embedding"))
            .where(F.coalesce(whole, F.lit(False)) & (F.size("embedding") > 0))
            .select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x * SCALE)).alias("vector")))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    return rows.where(F.size("vector") == (first[0] if first else 0))


def _cuts(width: int) -> list[int]:
    return [len(part) for part in np.array_split(np.arange(width), PARTS)]


def learn_codebooks(vectors: DataFrame) -> list[np.ndarray]:
    """The codebook of each part, from the vectors of ``_usable``.

    A task returns one sum and count per part and entry, so the driver gets the size
    of the codebooks and no more, whatever the number of vectors.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).collect()
    if not first:
        return []
    start = np.array([row.vector for row in first])
    width = start.shape[1]
    edges = np.cumsum([0, *_cuts(width)])
    books = [start[:, a:b] for a, b in zip(edges, edges[1:])]
    for _ in range(ROUNDS):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in shared.value]
            for batch in batches:
                points = _matrix(batch.column(0), width)
                for at in range(0, len(points), ROWS):
                    for total, book, a, b in zip(totals, shared.value, edges, edges[1:]):
                        part = points[at:at + ROWS, a:b]
                        entry, _ = nearest_entries(part, book)
                        np.add.at(total, entry, np.column_stack([part, np.ones(len(part), np.int64)]))
            flat = np.concatenate([total.ravel() for total in totals])
            used = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["place", "total"])
        sums = (vectors.select("vector").mapInArrow(assign, "place long, total long")
                .groupBy("place").agg(F.sum("total").alias("total")).toPandas())
        flat = np.zeros(sum(len(book) * (book.shape[1] + 1) for book in books), np.int64)
        flat[sums["place"].to_numpy()] = sums["total"].to_numpy()
        moved, at = [], 0
        for book in books:
            total = flat[at:at + len(book) * (book.shape[1] + 1)].reshape(len(book), -1)
            at += total.size
            moved.append(np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), book))
        books = moved
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """vec_id, label, code (one byte per part) and error (squared distance to what the code stands for)."""
    edges = np.cumsum([0, *[book.shape[1] for book in books]])
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column(2), edges[-1])
            code, error = np.zeros((len(points), len(shared.value)), np.uint8), np.zeros(len(points), np.int64)
            for at in range(0, len(points), ROWS):
                for place, (book, a, b) in enumerate(zip(shared.value, edges, edges[1:])):
                    entry, distance = nearest_entries(points[at:at + ROWS, a:b], book)
                    code[at:at + ROWS, place] = entry
                    error[at:at + ROWS] += distance
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([c.tobytes() for c in code], pa.binary()),
                                              pa.array(error)], ["vec_id", "label", "code", "error"])
    label = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id long, label {label}, code binary, error long")


def decode_vectors(coded: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """vec_id and the vector that each code stands for."""
    shared = coded.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([list(code) for code in batch.column(1).to_pylist()], np.int64).reshape(-1, len(shared.value))
            vectors = np.concatenate([book[entry] for book, entry in zip(shared.value, codes.T)], axis=1) / SCALE
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(vectors), pa.list_(pa.float64()))], ["vec_id", "vector"])
    return coded.select("vec_id", "code").mapInArrow(run, "vec_id long, vector array<double>")


def vector_codes(rows: DataFrame) -> DataFrame:
    """Per usable vector: vec_id, code (hex), error, label_error and codebooks_sha256.

    ``label_error`` sums the errors of the vectors of one label, null being a label too.
    """
    vectors = saved(_usable(rows))
    books = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    if not books:
        coded = vectors.select("vec_id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
    else:
        coded = saved(encode_vectors(vectors, books))
    totals = broadcast_if_small(saved(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))))
    return coded.join(totals, coded["label"].eqNullSafe(totals["_label"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every vector."""
    return vector_codes(read(spark, data_dir, "embeddings"))
