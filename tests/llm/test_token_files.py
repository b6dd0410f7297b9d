import random
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from examlake.llm import token_files
from examlake.llm.token_files import pack, read_token_files, standard_tokenizer, unpack, write_token_files
from tests.llm.rows import SCHEMA, documents

# Made-up texts: odd spaces, joined marks, special signs, a long run, names of special tokens.
TEXTS = ["Hello, world!  It's 2024", "b", "", None, " \t\n\x0b ", "Á é x y　z", "ΑΣ ΑΣ. İstanbul ß", "<|endoftext|> a<|startoftext|>b",
         "don't DON'T 'll '", "a\x1cb\x85c​d", "漢字かな交じり文", "x" * 3000, "word " * 5000, "\U0001f600\U0001f600 \x00\x7f", "́ ́", "a ̸b",
         "H̱ İ K", "x='S'Re'LL, (A-1)_b'", "ÄÖ³¼ª, ŉ'S µΣ ſŸÿ×÷ Ĳ-Ǆ İŁ", "a<|startoftext|>b c", "<|x|>A", "a\x1c b\x1f\x1ec\x85d\xa0e"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700), st.integers(0, 2 ** 64 - 1)), max_size=12))
def test_packing_is_an_exact_round_trip(runs):
    ids = np.array([top & ((1 << bits) - 1) for bits, length, top in runs for _ in range(length)], np.uint64)
    words, sizes = pack(ids)
    assert (unpack(words, sizes, len(ids)) == ids).all() and sizes.sum() == len(words)


def test_small_ids_take_few_words():
    assert len(pack(np.zeros(960, np.uint64))[0]) == 4 and len(pack(np.full(1024, 1 << 19, np.uint64))[0]) == 342


def test_files_hold_what_the_library_gives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "CHUNK", 2048)
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices(["the", "Tion", " ", "é", "'s", "\n", "9", "ǅ", "ͅ", "A", "'", "L", "-", "\x1d", "<|"], k=rng.randint(0, 60))) for _ in range(300)]
    rng.shuffle(texts)
    docs = documents(spark, texts).withColumn("tokens", F.lit("a column of a clashing name"))
    files = write_token_files(docs.repartition(5), standard_tokenizer(), str(tmp_path / "out"))
    library, start, want = Tokenizer.from_file(standard_tokenizer()), 0, []
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in read_token_files(files, str(tmp_path / "out")).orderBy("start").collect()] == want


def test_a_word_is_looked_up_once_however_often_it_occurs(monkeypatch):
    with open(standard_tokenizer(), encoding="utf-8") as file:
        tokenizer = token_files.WordTokenizer(file.read())
    asked, look_up = [], tokenizer.words.numbers_of
    monkeypatch.setattr(tokenizer.words, "numbers_of", lambda words: asked.extend(words) or look_up(words))
    ids, lengths = tokenizer.encode(pa.array(["to be or not to be", "", "be"]))
    assert sorted(asked) == ["", "be", "not", "or", "to"] and lengths.tolist() == [6, 0, 1] and ids[1] == ids[5] == ids[6]


def test_odd_ids_and_empty_table(spark, tmp_path):
    rows = [(None, "b c", None, None, 0), (3, "x", None, None, 0), (3, "x", None, None, 0), (3, None, None, None, 0)]
    for name, table, ids in (("a", rows, [None, 3, 3, 3]), ("b", [], [])):
        files = write_token_files(spark.createDataFrame(table, SCHEMA), standard_tokenizer(), str(tmp_path / name))
        found = read_token_files(files, str(tmp_path / name)).orderBy("start").collect()
        assert [r.doc_id for r in found] == ids and [r.n_tokens for r in found] == [3, 1, 2, 2][:len(ids)]
