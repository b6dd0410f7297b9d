import random

import numpy as np
import pytest
import sentencepiece

from examlake.llm.sentencepiece_codec import Codec, encode_and_decode, encoding_digest, standard_model
from tests.llm.rows import SCHEMA, documents

# Made-up texts: spaces, marks, bytes outside the vocabulary, control signs, long runs.
TEXTS = ["", " ", "  a  b ", "Hello, world!", "\t x\n\r\n", "▁▁a ▁", "é漢\U0001f600\x00 z", "<s> a</s> <0x41>",
         " " * 999, "a" * 5000, "ab " * 3000, "abcab" * 900, "the" * 40, "́é", " " * 15 + "x" + " " * 31]


@pytest.fixture(scope="module")
def codec():
    with open(standard_model(), "rb") as file:
        return Codec(file.read())


def test_equals_the_library(codec):
    random.seed(5)
    alphabet = ["the", "tion", "er", "a", "b", " ", "  ", "\n", "é", "ß", "漢", "0", "19", ".", ",", "-", "▁", "Qu", "\U0001f600"]
    texts = TEXTS + ["".join(random.choices(alphabet, k=random.randint(1, 120))) for _ in range(3000)]
    assert encoded(codec, texts) == codec.library.encode(texts)


def encoded(codec, texts):
    ids, sizes = codec.encode(texts)
    return [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]


def test_very_long_words(codec):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzABC0123456789+/", k=200_000)), "漢字かな" * 20_000, "a" * 99_999, "ab" * 50_000]
    assert encoded(codec, texts) == codec.library.encode(texts)


def test_remembered_words_are_bounded(codec):
    codec.words.forget()
    codec.words.kept, kept = 50, codec.words.kept
    for text in ["one two three four five six seven", "six seven eight nine ten eleven twelve", "one two nine"]:
        assert encoded(codec, [text, ""]) == codec.library.encode([text, ""])
        assert len(codec.words.numbers) < 15
    codec.words.kept = kept


def test_round_trip_of_a_table(spark):
    docs = documents(spark, [None, *TEXTS])
    library = sentencepiece.SentencePieceProcessor(model_file=standard_model())
    for row in encode_and_decode(docs, standard_model()).collect():
        text = [None, *TEXTS][row.doc_id] or ""
        assert row.ids == library.encode(text) and row.decoded == library.decode(row.ids)
        assert row.decoded == text.replace("▁", " ")
    assert encoding_digest(docs, standard_model()).where("doc_id = 0").first().n_tokens == 0
    assert encoding_digest(spark.createDataFrame([], SCHEMA), standard_model()).count() == 0
