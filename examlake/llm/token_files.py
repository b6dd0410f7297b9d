"""Token ids in binary files of 64-bit words (Simple-8b), written and read by Spark tasks.

A word has a selector in its top four bits and a number of equally wide ids below
it: 60 ids of one bit, 15 of four, 3 of twenty and so on, or 240 zeros.  An id of
more than 60 bits takes two words: the escape word holds its top four bits.  Ids
lie in blocks of BLOCK, and the file keeps the word at which each block begins, so
a range of ids is decoded without reading what comes before, and all words of one
selector are decoded at once.

A file is: MAGIC; the words; the word offset of each block; per document its
doc_id and where its ids end; then the numbers of ids, words, blocks and documents.
All numbers are little-endian and 64 bits wide.

Documents lie in ascending doc_id order, within a file and from file to file.
Every task writes a file of a new name into the given folder, and only the files
of tasks that ended well are in the returned table, so a task that is lost or runs
twice does no harm.  Null text is empty: the document has its end id alone.  A null
doc_id comes first and is stored as the lowest number.  Rows that repeat a doc_id
are all kept, ordered by their text.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.llm.common import read, saved, text_of
from examlake.llm.word_ids import WordIds, gather
from examlake.session import scratch_path

MAGIC = b"IDS8B001"
BLOCK = 1024
CHUNK = 256 * BLOCK              # ids packed or unpacked at a time
# Ids per word and bits per id, by selector; 1 is the escape.
COUNTS = np.array([240, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
ESCAPE, WIDE = 1, 15
NO_DOC_ID = np.iinfo(np.int64).min


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of ``ids`` (unsigned 64-bit) and the number of words of each block."""
    if not len(ids):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    blocks = -(-len(ids) // BLOCK)
    padded = np.zeros((blocks, BLOCK + COUNTS.max()), np.uint64)    # a block's last word may run on
    for part, row in zip(np.split(ids, np.arange(BLOCK, len(ids), BLOCK)), padded):
        row[:len(part)] = part
    flat = padded.ravel()
    width = np.searchsorted(np.uint64(1) << np.arange(64, dtype=np.uint64), flat, side="right").astype(np.uint8)
    widest, reach, choice = width.copy(), 1, np.full(len(flat), WIDE, np.uint8)
    for selector in reversed([s for s in range(len(COUNTS)) if s not in (ESCAPE, WIDE)]):
        while reach < COUNTS[selector]:                             # widest of the ``reach`` ids from here on
            step = min(reach, COUNTS[selector] - reach)
            np.maximum(widest[:-step], widest[step:].copy(), out=widest[:-step])
            reach += step
        choice[widest <= BITS[selector]] = selector
    steps, at = [], np.arange(blocks) * padded.shape[1]
    ends = at + np.minimum(BLOCK, len(ids) - np.arange(blocks) * BLOCK)
    while (at < ends).any():                                        # all blocks take a word at a time
        steps.append(np.where(at < ends, at, -1))
        at = np.where(at < ends, at + COUNTS[choice[np.minimum(at, len(flat) - 1)]], at)
    taken = np.array(steps).T
    block, at = np.nonzero(taken >= 0)[0], taken[taken >= 0]
    words = choice[at].astype(np.uint64) << np.uint64(60)
    for selector in np.unique(choice[at]):
        rows = np.flatnonzero(choice[at] == selector)
        shifts = np.arange(COUNTS[selector], dtype=np.uint64) * np.uint64(BITS[selector])
        parts = flat[at[rows, None] + np.arange(COUNTS[selector])] & np.uint64((1 << 60) - 1)
        words[rows] |= np.bitwise_or.reduce(parts << shifts, axis=1)
    wide = np.flatnonzero(width[at] > 60)
    words = np.insert(words, wide, np.uint64(ESCAPE << 60) | flat[at[wide]] >> np.uint64(60))
    return words, np.bincount(block, minlength=blocks) + np.bincount(block[wide], minlength=blocks)


def unpack(words: np.ndarray, sizes: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids of whole blocks, given their words and words per block."""
    if not count:
        return np.empty(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[selector]) - COUNTS[selector]
    first = np.cumsum(sizes) - sizes
    row = BLOCK + COUNTS.max()
    at = before + np.repeat(np.arange(len(sizes)) * row - before[first], sizes)
    out = np.zeros(len(sizes) * row, np.uint64)
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        shifts, mask = np.arange(COUNTS[s], dtype=np.uint64) * np.uint64(BITS[s]), np.uint64((1 << int(BITS[s])) - 1)
        out[at[rows, None] + np.arange(COUNTS[s])] = words[rows, None] >> shifts & mask
    escapes = np.flatnonzero(selector == ESCAPE)
    out[at[escapes]] |= words[escapes] << np.uint64(60)
    return out.reshape(-1, row)[:, :BLOCK].ravel()[:count]


class TokenWriter:
    """Writes one file; documents are added in order."""

    def __init__(self, file: BinaryIO):
        self.file, self.waiting = file, np.empty(0, np.uint64)
        self.sizes, self.doc_ids, self.lengths = [], [], []
        file.write(MAGIC)

    def _write(self, ids: np.ndarray) -> None:
        words, sizes = pack(ids)
        self.file.write(words.astype("<u8").tobytes())
        self.sizes.append(sizes)

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.doc_ids.append(doc_ids)
        self.lengths.append(lengths)
        self.waiting = np.concatenate([self.waiting, ids.astype(np.uint64)])
        while len(self.waiting) >= CHUNK:
            self._write(self.waiting[:CHUNK])
            self.waiting = self.waiting[CHUNK:]

    def close(self) -> int:
        """Finish the file; returns its number of ids."""
        if len(self.waiting):
            self._write(self.waiting)
        sizes = np.concatenate([np.empty(0, np.int64), *self.sizes])
        doc_ids, lengths = np.concatenate(self.doc_ids), np.concatenate(self.lengths)
        tail = [np.cumsum(sizes) - sizes, doc_ids, np.cumsum(lengths), [lengths.sum(), sizes.sum(), len(sizes), len(doc_ids)]]
        self.file.write(np.concatenate(tail).astype("<i8").tobytes())
        return int(lengths.sum())


class TokenReader:
    """Reads one file: its documents, and any range of its ids."""

    def __init__(self, file: BinaryIO, size: int):
        self.file = file
        if self._numbers(0, 1).tobytes() != MAGIC:
            raise ValueError("not a token file")
        self.count, self.words, blocks, documents = self._numbers(size - 32, 4).tolist()
        tail = self._numbers(8 + 8 * self.words, blocks + 2 * documents)
        self.offsets = np.append(tail[:blocks], self.words)
        self.doc_ids, self.ends = tail[blocks:blocks + documents], tail[blocks + documents:]

    def _numbers(self, at: int, count: int) -> np.ndarray:
        self.file.seek(at)
        return np.frombuffer(self.file.read(8 * count), "<i8")

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``, from the blocks that hold them."""
        if end <= start:
            return np.empty(0, np.uint64)
        first, last = start // BLOCK, -(-end // BLOCK)
        words = self._numbers(8 + 8 * int(self.offsets[first]), int(self.offsets[last] - self.offsets[first]))
        found = unpack(words.astype(np.uint64), np.diff(self.offsets[first:last + 1]), min(last * BLOCK, self.count) - first * BLOCK)
        return found[start - first * BLOCK:end - first * BLOCK]

    def documents(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(doc_ids, ids, ends of the documents in ids) of runs of documents with about CHUNK ids."""
        at = 0
        while at < len(self.ends):
            start = int(self.ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(self.ends, start + CHUNK, side="right")))
            yield self.doc_ids[at:to], self.ids(start, int(self.ends[to - 1])), self.ends[at:to] - start
            at = to


def _folder(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(uri)


def shared_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark would use for it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()
    return uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file://") else uri


# How the model cuts words, once in lower case.  In words of PLAIN characters neither
# Unicode normalisation nor lower case depends on what stands beside a character.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+")
PLAIN = re.compile("[\x00-\u012f\u0131-\u017f]*")
JOINED = 1000                    # pieces encoded as one text
SPECIAL = "<|"                   # begins the names of special tokens
ENCODED = 4_000_000              # bytes of text encoded at a time


def runs_of(texts: pa.Array, most: int = ENCODED) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) of runs of rows that hold at most ``most`` bytes, or one text."""
    ends, at = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64), 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


class WordTokenizer:
    """The standard word model of the tokenizers library, whose tokens never cross a space.

    Each distinct word is encoded once, and so is each distinct piece of plain words:
    'Word,' and 'word' have the piece 'word' in common.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"     # one task, one core
        from tokenizers import Tokenizer, pre_tokenizers
        self.library, self.letters = Tokenizer.from_str(model), Tokenizer.from_str(model)
        # For pieces of plain small letters, which the model's own preparation would leave as they are.
        self.letters.normalizer = None
        self.letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.library.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)       # tokens that end a piece
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words = WordIds(lambda words: self.pieces.of([self._cut(word) for word in words]))
        self.pieces = WordIds(self._encode)

    @staticmethod
    def _cut(word: str) -> list[str]:
        if not (word.isascii() or PLAIN.fullmatch(word)) or SPECIAL in word:
            return [word]
        return [word.lower()] if word.isalpha() else PIECE.findall(word.lower())

    def _encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letters are encoded many pieces at a time: each ends with a token of its own."""
        letters = np.array([piece.isalpha() and (piece.isascii() or PLAIN.fullmatch(piece) is not None) for piece in pieces], bool)
        joined, single = np.flatnonzero(letters), np.flatnonzero(~letters)
        small = [pieces[i] for i in joined.tolist()]
        texts = [" ".join(small[at:at + JOINED]) for at in range(0, len(small), JOINED)]
        found = [e.ids for e in self.letters.encode_batch_fast(texts, add_special_tokens=False)
                 + self.library.encode_batch_fast([pieces[i] for i in single.tolist()], add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.int64)
        alone = np.fromiter(map(len, found[len(texts):]), np.int64, len(single))
        ends = np.flatnonzero(self.ends[ids[:len(ids) - alone.sum()]]) + 1
        sizes, order = np.concatenate([np.diff(ends, prepend=0), alone]), np.argsort(np.concatenate([joined, single]))
        return gather(ids, (np.cumsum(sizes) - sizes)[order], sizes[order]), sizes[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the ids per text."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()        # so that a word is looked up once, however often it occurs
        numbers = self.words.numbers_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        return self.words.ids_of(numbers[coded.indices.to_numpy()], words.value_lengths().to_numpy())


_tokenizers: dict[int, WordTokenizer] = {}


def write_token_files(docs: DataFrame, model_path: str, folder: str, end_id: int = 1) -> DataFrame:
    """Encode all texts, end each document with ``end_id`` and write the ids under ``folder``.

    Returns one row per file: file, tokens, and start (the ids in all files before it).
    """
    with open(model_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    uri = shared_uri(docs.sparkSession, folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, writer = hash(shared.value), None
        if key not in _tokenizers:
            _tokenizers[key] = WordTokenizer(shared.value)
        for batch in batches:
            for first, texts in runs_of(batch.column(1)):
                if writer is None:
                    files, path = _folder(uri)
                    files.create_dir(path)
                    name = f"{uuid.uuid4().hex}.ids"
                    out = files.open_output_stream(f"{path}/{name}")
                    writer, lowest = TokenWriter(out), batch.column(0)[0].as_py()
                ids, lengths = _tokenizers[key].encode(texts)
                writer.add(batch.column(0).slice(first, len(texts)).to_numpy(),
                           np.insert(ids, np.cumsum(lengths), end_id), lengths + 1)
        if writer is not None:
            tokens = writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "first": [lowest], "tokens": [tokens]})
    ordered = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_DOC_ID))).alias("doc_id"), text_of().alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = saved(ordered.mapInArrow(write, "file string, first long, tokens long"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return files.join(F.broadcast(starts), "file").select("file", "tokens", "start")     # as many rows as files


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and the
    CRC-32 of its ids as little-endian 32-bit numbers."""
    uri = shared_uri(files.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _folder(uri)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['file']}") as file:
                    start = row["start"]
                    for doc_ids, ids, ends in TokenReader(file, file.size()).documents():
                        data = memoryview(ids.astype("<u4").tobytes())
                        begins = np.concatenate([[0], ends[:-1]])
                        crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begins.tolist(), ends.tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, mask=doc_ids == NO_DOC_ID), pa.array(start + begins),
                             pa.array(ends - begins), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
                        start += len(ids)
    return files.select("file", "start").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def standard_tokenizer() -> str:
    """The 49,000-token word model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files to a new shared folder and list what they hold."""
    folder = scratch_path(spark, f"tokens-{uuid.uuid4().hex}")
    return read_token_files(write_token_files(read(spark, data_dir, "documents"), standard_tokenizer(), folder), folder)
