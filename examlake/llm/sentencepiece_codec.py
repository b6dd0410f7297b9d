"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

The normalised text falls into words at its word marks, because no piece of the
vocabulary continues past a mark that follows a letter.  All new words of a
batch are merged together.  Their symbols lie in one flat array; each round finds
for every word the best rank of a pair (highest score), merges the pairs of that
rank from the left at once and closes the gaps, until no word has a pair left.
That is the order in which the library merges, so the ids are the same: after a
merge that makes a better pair, the word's further ones wait for the next round.
Words are first cut between characters that stand side by side in no piece, so
long runs of signs, digits or ideographs need few rounds.

Characters outside the vocabulary become byte pieces.  Null text is empty and
has no ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.common import read, text_of
from examlake.llm.word_ids import WordIds, gather

MARK = "▁"                  # stands for a space inside pieces
CHUNK_CHARS = 1_000_000          # text encoded at a time
CODES = 1 << 21                  # more than pieces and characters together
SLOT_BITS = 21
NONE = np.iinfo(np.int32).max    # rank of a pair that makes no piece


class Codec:
    """Encoder and decoder for one BPE model, given as the bytes of its file.

    A symbol is a piece's id, or the number of pieces plus the code point of a
    character that is no piece itself.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self.library = sp = SentencePieceProcessor(model_proto=model)
        self.size = sp.get_piece_size()
        pieces = {sp.id_to_piece(i): i for i in range(self.size)
                  if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))}
        self.bytes = {int(sp.id_to_piece(i)[1:-1], 16): i for i in range(self.size) if sp.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("the model needs a piece for every byte")
        self.of_char = np.arange(self.size, self.size + 0x110000)
        for piece, number in pieces.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = number

        def symbol(text: str) -> int | None:
            return int(self.of_char[ord(text)]) if len(text) == 1 else pieces.get(text)
        order = {s: rank for rank, s in enumerate(sorted({sp.get_score(i) for i in pieces.values()}, reverse=True))}
        pairs = {}
        for piece, number in pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * CODES + right] = (order[sp.get_score(number)], number)
        self.codes = np.array(sorted(pairs), np.int64)
        self.ranks, self.merged = (np.array([pairs[c][k] for c in self.codes.tolist()], np.int32) for k in (0, 1))
        # Place of each pair by a hash of its code; pairs that share a slot are looked up by search.
        slots = self._slot(self.codes)
        self.places = np.zeros(1 << SLOT_BITS, np.int32)
        self.places[slots] = np.arange(len(self.codes))
        self.crowded = np.bincount(slots, minlength=1 << SLOT_BITS) > 1
        made = np.full(self.size + 0x110000, NONE, np.int32)       # best rank of the pairs that a symbol enters
        for part in (self.codes // CODES, self.codes % CODES):
            np.minimum.at(made, part, self.ranks)
        self.rising = bool((made[self.merged] <= self.ranks).any())   # a merge may make a better pair
        self.beside = np.unique([ord(a) * CODES + ord(b) for piece in pieces for a, b in zip(piece, piece[1:])])
        inner = any(MARK in piece.lstrip(MARK) for piece in pieces)
        self.word = re.compile("(?s).+" if inner else f"{MARK}*[^{MARK}]+|{MARK}+")
        self.words = WordIds(self.merge_rounds)

    @staticmethod
    def _slot(code: np.ndarray) -> np.ndarray:
        return ((code.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the pair table, and rank."""
        code = left * CODES + right
        slot = self._slot(code)
        at = self.places[slot]
        if (crowded := np.flatnonzero(self.crowded[slot])).size:
            at[crowded] = np.minimum(np.searchsorted(self.codes, code[crowded]), len(self.codes) - 1)
        return at, np.where(self.codes[at] == code, self.ranks[at], NONE)

    def _with_bytes(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids, with the bytes of the characters that are no pieces."""
        odd = symbols >= self.size
        if not odd.any():
            return symbols, sizes
        chars, which = np.unique(symbols[odd], return_inverse=True)
        spelled = [[self.bytes[b] for b in chr(c - self.size).encode("utf-8", "surrogatepass")] for c in chars.tolist()]
        table = np.concatenate([np.arange(self.size), *spelled]).astype(np.int64)
        lengths = np.array([len(s) for s in spelled])
        starts, taken = symbols.copy(), np.ones(len(symbols), np.int64)
        starts[odd], taken[odd] = (self.size + np.cumsum(lengths) - lengths)[which], lengths[which]
        total = np.concatenate([[0], np.cumsum(taken)])[np.concatenate([[0], np.cumsum(sizes)])]
        return gather(table, starts, taken), np.diff(total)

    def merge_rounds(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words and the ids per word."""
        chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        first = np.cumsum([0] + [len(word) for word in words[:-1]])
        code = chars[:-1] * np.int64(CODES) + chars[1:]
        cut = np.ones(len(chars), bool)             # where a word or a part of it begins
        cut[1:] = self.beside[np.minimum(np.searchsorted(self.beside, code), len(self.beside) - 1)] != code
        cut[first] = True
        parts = np.add.reduceat(cut, first, dtype=np.int64)
        ids, sizes = self._with_bytes(*self._merge(self.of_char[chars], np.diff(np.flatnonzero(cut), append=len(chars))))
        return ids, np.add.reduceat(sizes, np.cumsum(parts) - parts)

    def _merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of each part after all merges, and how many it has."""
        ranks = np.full(len(symbols), NONE, np.int32)
        ranks[:-1] = self._find(symbols[:-1], symbols[1:])[1]
        ranks[np.cumsum(sizes) - 1] = NONE          # no pair reaches into the next part
        names, finished = np.arange(len(sizes)), []
        while len(names):
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(ranks, starts)
            if (done := best == NONE).any():        # set finished words aside and close their gaps
                stay = np.repeat(~done, sizes)
                finished.append((names[done], sizes[done], symbols[~stay]))
                symbols, ranks, names, sizes, best = symbols[stay], ranks[stay], names[~done], sizes[~done], best[~done]
                if not len(names):
                    break
                starts = np.cumsum(sizes) - sizes
            left = np.flatnonzero(ranks == np.repeat(best, sizes))
            word = np.searchsorted(starts, left, side="right") - 1
            run = np.flatnonzero(np.diff(left, prepend=-2) != 1)                # overlapping pairs: every other one
            inside = np.arange(len(left)) - np.repeat(run, np.diff(run, append=len(left)))
            left, word = left[inside % 2 == 0], word[inside % 2 == 0]
            merged = self.merged[self._find(symbols[left], symbols[left + 1])[0]]
            if self.rising:
                keep = self._in_order(symbols, left, word, merged, best[word], starts, sizes)
                left, word, merged = left[keep], word[keep], merged[keep]
            symbols[left] = merged
            ranks[left] = ranks[left + 1]           # no pair after the merged one at a word's end
            stay = np.ones(len(symbols), bool)
            stay[left + 1] = False
            symbols, ranks = symbols[stay], ranks[stay]
            left -= np.arange(len(left))
            sizes = sizes - np.bincount(word, minlength=len(sizes))
            starts = np.cumsum(sizes) - sizes
            before = left[left > starts[word]] - 1
            after = left[left < (starts + sizes)[word] - 1]
            for at in (before, after):
                ranks[at] = self._find(symbols[at], symbols[at + 1])[1]
        names, sizes, symbols = (np.concatenate(part) for part in zip(*finished))
        order = np.argsort(names)
        return gather(symbols, (np.cumsum(sizes) - sizes)[order], sizes[order]), sizes[order]

    def _in_order(self, symbols, left, word, merged, rank, starts, sizes) -> np.ndarray:
        """Which merges to do now: those of each word up to the first that makes a better pair."""
        again = np.flatnonzero(np.diff(word, prepend=-1) == 0)      # words with several merges
        keep = np.ones(len(left), bool)
        if not len(again):
            return keep
        some = np.union1d(again - 1, again)
        at, own, new = left[some], word[some], merged[some]
        beside = np.diff(at, prepend=-9) == 2                       # the symbol before is merged as well
        before = np.where(beside, np.roll(new, 1), symbols[at - 1])
        after = symbols[np.minimum(at + 2, len(symbols) - 1)]
        better = (at > starts[own]) & (self._find(before, new)[1] <= rank[some])
        better |= (at + 2 < (starts + sizes)[own]) & (self._find(new, after)[1] <= rank[some])
        count = np.cumsum(better) - better                          # better pairs made further left
        first = np.flatnonzero(np.diff(own, prepend=-1) != 0)
        keep[some] = count == np.repeat(count[first], np.diff(first, append=len(own)))
        return keep

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the ids per text."""
        return self.words.of([self.word.findall(text) for text in self.library.normalize(texts)])

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids) if ids else []


_codecs: dict[int, Codec] = {}


def text_chunks(column: pa.Array, most: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) of runs of rows that hold about ``most`` characters, one text at least."""
    texts, size, first = [], 0, 0
    for at, text in enumerate(column):
        texts.append(text.as_py())
        size += len(texts[-1])
        if size >= most or at == len(column) - 1:
            yield first, texts
            texts, size, first = [], 0, at + 1


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids (the pieces of the text) and decoded (the text they give back).

    The driver reads the model file and sends its bytes to the tasks.
    """
    with open(model_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _codecs:
            _codecs[key] = Codec(shared.value)
        codec = _codecs[key]
        for batch in batches:
            for first, texts in text_chunks(batch.column(1)):
                ids, sizes = codec.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                                 pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), lists, pa.array(codec.decode(lists.to_pylist()), pa.string())],
                    ["doc_id", "ids", "decoded"])
    return (docs.select(F.col("doc_id").cast("long"), text_of().alias("text"))
            .mapInArrow(run, "doc_id long, ids array<int>, decoded string"))


def encoding_digest(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_tokens and SHA-256 digests of the ids and of the decoded text."""
    return encode_and_decode(docs, model_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def standard_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoding_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    return encoding_digest(read(spark, data_dir, "documents"), standard_model())
