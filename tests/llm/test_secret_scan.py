import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from examlake.llm.secret_scan import find_secrets, window_entropy
from tests.llm.rows import SCHEMA, documents

# All credentials here are made up for the test.
KEY = "x9Kq2Lm7Zp4Rt8Vb1Nc6Wd3F"
TEXTS = [None, "", 'password = "abc12"', "password: 'abc123' Token=zz.zz.zz", "é\U0001f600 api_key=0123456789abcdef01234567",
         "secret=token: abcdefgh", "AKIA" + "A1" * 8 + " AKIA" + "B" * 15 + " xAKIAZ" + "9" * 20,
         "0123456789abcdef0123456 0123456789abcdef01234567", f"see {KEY}, ok", "word" * 90_000, "thequickbrownfoxjumpsover",
         "123e4567-e89b-12d3-a456-426614174000", "=" * 300, KEY * 40, "z" * 300 + KEY]


def brute(text):
    text = text or ""
    spans = [(m.start(), 0, m.end(), "assign") for m in re.finditer(
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def test_known_formats_match_brute_force(spark):
    rows = {r.doc_id: r for r in find_secrets(documents(spark, TEXTS)).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert [tuple(s) for s in rows[i].base] == brute(text), text and text[:50]
    added = {i: [tuple(s)[1:] for s in r.added] for i, r in rows.items() if r.added}
    assert added == {7: [(0, 23)], 8: [(4, 28)], 13: [(0, 960)], 14: [(0, 324)]}


def test_entropy_equals_counting_every_window(spark):
    texts = [KEY, "ab" * 30, "a" * 19 + "b", KEY * 30, "abcdefghijklmnopqrstuvwxyz" * 20]
    got = [r[0] for r in spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
           .orderBy("i").select(window_entropy(F.col("t"))).collect()]
    for text, value in zip(texts, got):
        windows = [Counter(text[i:i + 20]).values() for i in range(len(text) - 19)]
        assert math.isclose(value, max(-sum(c / 20 * math.log2(c / 20) for c in w) for w in windows), abs_tol=1e-9)


def test_very_long_candidates(spark):
    rng = random.Random(4)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    texts = ["ab-" * 33_000 + "1", "Word_" * 100_000, "".join(rng.choices(signs, k=1_000_000))]
    assert [len(r.added) for r in find_secrets(documents(spark, texts)).orderBy("doc_id").collect()] == [0, 0, 1]


def test_empty_table(spark):
    assert find_secrets(spark.createDataFrame([], SCHEMA)).count() == 0
