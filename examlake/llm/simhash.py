"""Near duplicates by SimHash, found with Golay-code fuzzy hashing.

A fingerprint has 64 bits: bit i is set if it is set in over half the XXH64
hashes of the text's word shingles.  Fingerprints link when at most four bits
differ.

To find such pairs the fingerprint is cut into three segments.  Four errors in
three segments leave two segments with at most two errors in all, so for one of
the three pairs of segments some word lies within one bit of both fingerprints.
Each segment is read as a word of the perfect binary Golay code (23, 12), which
has exactly one codeword within three bits of any word.  A fingerprint's keys
for a pair of segments are the codewords of the pair itself and of every pair
one bit away: 11 at most.  Two linked fingerprints therefore share a key.
Fingerprints with a common key are compared bit by bit, so no link is false.

Equal fingerprints are handled once.  A task that compares keys passes on only
the links that keep its finds connected, never all pairs of a group.

Null and blank texts have fingerprint zero and link like any other.  Texts with
fewer words than a shingle use the whole word sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from examlake.llm.common import per_batch, read, saved
from examlake.llm.components import components, spanning_links

SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
PAIRS = ((0, 1), (0, 2), (1, 2))
MOST_ERRORS = 4
GENERATOR = 0b101011100011                # x^11+x^9+x^7+x^6+x^5+x+1, of the Golay code (23, 12)
PENDING = 1 << 20                         # links held before they are thinned out


def fingerprint(text: bytes, shingle: int, seed: int) -> int:
    """SimHash of UTF-8 text: A-Z lower-cased, words split at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    count = max(1, len(words) - shingle + 1)
    starts = np.concatenate([[0], gaps + 1])[:count].tolist()
    ends = np.concatenate([gaps, [len(joined)]])[-count:].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        sums = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0)  # bytes add up to 255 at most
        ones += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """doc_id and fingerprint (long) of every document."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [fingerprint(t.as_py() or b"", shingle, seed) for t in batch.column(1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])
    return per_batch(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), run,
                     "doc_id long, fingerprint long")


@cache
def _decoder() -> np.ndarray:
    """Codeword index (its 12 high bits) of the codeword nearest to each 23-bit word."""
    def remainder(words: np.ndarray) -> np.ndarray:
        for bit in range(22, 10, -1):
            words = np.where(words >> bit & 1, words ^ (GENERATOR << (bit - 11)), words)
        return words
    single = [1 << i for i in range(23)]
    errors = np.array([0] + single + [a | b for a in single for b in single if a < b]
                      + [a | b | c for a in single for b in single if a < b for c in single if b < c], np.int32)
    error_of = np.zeros(1 << 11, np.int32)
    error_of[remainder(errors)] = errors
    words = np.arange(1 << 23, dtype=np.int32)
    return ((words ^ error_of[remainder(words)]) >> 11).astype(np.int16)


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and keys (segment pair and two codeword indices) of fingerprints."""
    decode = _decoder()
    prints = prints.view(np.uint64)
    near = []                              # per segment: own codeword, then those one bit away
    for first, width in SEGMENTS:
        word = (prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        near.append(decode[word[:, None] ^ np.array([0] + [1 << i for i in range(width)])].astype(np.int64))
    rows, keys = [], []
    for pair, (i, j) in enumerate(PAIRS):
        both = np.concatenate([near[i] << 12 | near[j][:, :1], near[i][:, :1] << 12 | near[j][:, 1:]], axis=1)
        both.sort(axis=1)
        new = np.ones(both.shape, bool)
        new[:, 1:] = both[:, 1:] != both[:, :-1]
        rows.append(np.nonzero(new)[0])
        keys.append(both[new] | pair << 24)
    return np.concatenate(rows), np.concatenate(keys)


def close_pairs(keys: np.ndarray, prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among rows sorted by key: same key and at most ``most`` differing bits."""
    left, right = np.empty(0, np.int64), np.empty(0, np.int64)
    at, step = np.arange(len(keys) - 1), 1
    found, held = [], 0
    while len(at):
        at = at[keys[at] == keys[at + step]]
        close = at[np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64)) <= most]
        found.append((prints[close], prints[close + step]))
        held += len(close)
        step += 1
        at = at[at + step < len(keys)]
        if held > PENDING or not len(at):
            left, right = spanning_links(*(np.concatenate(x) for x in zip((left, right), *found)))
            found, held = [], 0
    return left, right


def linked_fingerprints(prints: DataFrame, most: int = MOST_ERRORS) -> DataFrame:
    """Links a, b that connect all distinct fingerprints at most ``most`` bits apart."""
    if most > MOST_ERRORS:
        raise ValueError(f"the keys find up to {MOST_ERRORS} differing bits")

    def spread(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = batch.column(0).to_numpy(zero_copy_only=False)
        rows, keys = golay_keys(values)
        return pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(values[rows])],
                                          ["key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int32), np.empty(0, np.int64)
        ends: list[tuple[np.ndarray, np.ndarray]] = []

        def add(k: np.ndarray, p: np.ndarray) -> None:
            ends.append(close_pairs(k, p, most))
            if len(ends) > 100:
                ends[:] = [spanning_links(*(np.concatenate(x) for x in zip(*ends)))]
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy(zero_copy_only=False)])
            prints = np.concatenate([prints, batch.column(1).to_numpy(zero_copy_only=False)])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on
            if whole:
                add(keys[:whole], prints[:whole])
                keys, prints = keys[whole:], prints[whole:]
        add(keys, prints)
        a, b = spanning_links(*(np.concatenate(x) for x in zip(*ends)))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    keyed = per_batch(prints.select("fingerprint").distinct(), spread, "key int, fingerprint long")
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, most: int = MOST_ERRORS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id,
    the smallest doc_id reachable over links."""
    prints = saved(fingerprints(docs, shingle))
    first = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    links = linked_fingerprints(first, most)
    ends = first.select(F.col("fingerprint").alias("a"), F.col("node").alias("node_a"))
    other = first.select(F.col("fingerprint").alias("b"), F.col("node").alias("node_b"))
    groups = components(links.join(ends, "a").join(other, "b")
                        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    classes = saved(first.join(groups, "node", "left")
                    .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, most: int = MOST_ERRORS) -> DataFrame:
    """The documents without those that link to one with a smaller id, columns unchanged."""
    dropped = near_duplicates(docs, shingle, most).where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))
