"""Exact duplicates: a Bloom filter of repeated hashes decides which rows shuffle.

Pass one counts, in a Bloom filter with saturating counters, how often each
slot is hit by the hashes of the normalised texts.  Pass two tests every hash:
if one of its slots was hit once only, the text is unique and its row passes
straight through.  The other rows, true repeats and a few false alarms, are
grouped by SHA-256, so the result is exact whatever the filter says.

The filter has eight slots per row, up to MAX_SLOTS (a 32 MB bitmap on each
executor).  Beyond about 40 million rows the share of false alarms rises and
more of the small (id, hash) rows are shuffled; results do not change.

Null text counts as empty, and empty texts equal each other.  White-space runs
count as one space.  Of equal texts the smallest id stays; null ids come last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.common import SPACE_RUN, read, saved, text_of

HASHES = 3
MAX_SLOTS = 1 << 28
BLOCK = 1 << 15                  # slots per block in which partial filters travel
ROWS_PER_BUILDER = 1 << 22


def text_hash(text: Column) -> Column:
    """SHA-256 in hex of the text with white-space runs made single spaces."""
    return F.sha2(F.regexp_replace(text, SPACE_RUN, " "), 256)


def _slots(keys: np.ndarray, count: int) -> list[np.ndarray]:
    """The HASHES slots of each 64-bit key, by double hashing."""
    keys = keys.astype(np.int64).view(np.uint64)
    step = (keys >> np.uint64(32)) | np.uint64(1)
    return [((keys + np.uint64(i) * step) % np.uint64(count)).astype(np.int64) for i in range(HASHES)]


def repeat_filter(keys: DataFrame, rows: int) -> np.ndarray:
    """Bitmap of the slots hit at least twice by the long column ``key``."""
    count = min(MAX_SLOTS, max(BLOCK, 1 << int(8 * rows).bit_length()))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = np.zeros(count, np.uint8)
        for batch in batches:
            for slots in _slots(batch.column(0).to_numpy(zero_copy_only=False), count):
                slot, times = np.unique(slots, return_counts=True)
                hits[slot] = np.minimum(2, hits[slot] + np.minimum(times, 2))
        for block in np.flatnonzero(hits.reshape(-1, BLOCK).any(axis=1)):
            part = hits[block * BLOCK:(block + 1) * BLOCK]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int32()),
                "once": pa.array([np.packbits(part > 0).tobytes()], pa.binary()),
                "twice": pa.array([np.packbits(part > 1).tobytes()], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (np.frombuffer(row[k], np.uint8) for k in ("once", "twice"))
                if row["block"] in merged:
                    seen = merged[row["block"]]
                    seen[1] = seen[1] | twice | (seen[0] & once)
                    seen[0] = seen[0] | once
                else:
                    merged[row["block"]] = [once, twice]
        for block, (_, twice) in merged.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()),
                                              "twice": pa.array([twice.tobytes()], pa.binary())})

    parts = (keys.coalesce(max(8, rows // ROWS_PER_BUILDER))
             .mapInArrow(build, "block int, once binary, twice binary"))
    bitmap = np.zeros((count // BLOCK, BLOCK // 8), np.uint8)
    for row in parts.repartition("block").mapInArrow(merge, "block int, twice binary").collect():
        bitmap[row.block] = np.frombuffer(row.twice, np.uint8)
    return bitmap.ravel()


def maybe_repeated(spark: SparkSession, bitmap: np.ndarray):
    """A column function that is true for each key whose slots were all hit twice."""
    shared = spark.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def test(keys: pd.Series) -> pd.Series:
        bits = shared.value
        found = np.ones(len(keys), bool)
        for slots in _slots(keys.to_numpy(), len(bits) * 8):
            found &= (bits[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)
        return pd.Series(found)
    return test


def _groups(hashed: DataFrame, test) -> DataFrame:
    """One row per text that may repeat: its hash, the id that stays and its rows."""
    return saved(hashed.where(test(F.xxhash64("text_sha256"))).groupBy("text_sha256")
                 .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Rows that repeat both id and text all count in group_size and are all
    marked kept when their id is the smallest.
    """
    hashed = saved(docs.select("doc_id", text_hash(text_of()).alias("text_sha256")))
    test = maybe_repeated(docs.sparkSession,
                          repeat_filter(hashed.select(F.xxhash64("text_sha256").alias("key")), hashed.count()))
    flagged = hashed.withColumn("maybe", test(F.xxhash64("text_sha256")))
    alone = flagged.where("NOT maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    shared = (flagged.where("maybe").join(_groups(hashed, test), "text_sha256")
              .select("doc_id", "keep_id", "group_size", "text_sha256"))
    return alone.unionByName(shared).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row per text, all columns kept.

    Only rows whose text may repeat are shuffled.  Of rows that repeat both id
    and text, one stays.
    """
    names = docs.columns
    row = F.struct(*[F.col(f"`{name}`") for name in names]).alias("row")
    keyed = docs.select(F.col("doc_id"), text_hash(text_of()).alias("text_sha256"), row)
    hashed = saved(keyed.select("doc_id", "text_sha256"))
    test = maybe_repeated(docs.sparkSession,
                          repeat_filter(hashed.select(F.xxhash64("text_sha256").alias("key")), hashed.count()))
    flagged = keyed.withColumn("maybe", test(F.xxhash64("text_sha256")))
    groups = _groups(hashed, test).select("text_sha256", F.col("keep_id").alias("doc_id"))
    same = [flagged.doc_id.eqNullSafe(groups.doc_id), flagged.text_sha256 == groups.text_sha256]
    stays = (flagged.where("maybe").join(groups, same, "left_semi")
             .groupBy("doc_id", "text_sha256").agg(F.first("row").alias("row")))
    return flagged.where("NOT maybe").select("row").unionByName(stays.select("row")).select("row.*")


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which one stays."""
    return exact_copies(read(spark, data_dir, "documents"))
