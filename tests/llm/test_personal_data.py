import re

import numpy as np

from examlake.llm.personal_data import BoostedTrees, find_personal_data, known_formats, learn, luhn, valid
from tests.llm.rows import SCHEMA, documents

# All addresses and numbers are made up for the test.
TEXTS = [None, "", "a@b.c@d.e@f", "@x.y a@b.c..d e.f@g-h.i.", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.3.4", "4111 1111 1111 1111",
         "+1 (578) 555-6437 4111111111111111", "+1 (578) 555-6437, tel +49 30 1234567-", "é\U0001f600 x%y+z@mail0.example.com",
         "1" * 60_000, "a" * 60_000 + "@b", "+" * 500 + "12", "1.1.1", "12-34-56 7"]


def brute(text):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    return [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, text or "")
            if k == "email" or valid(k, m[0])]


def test_known_formats_match_the_plain_patterns():
    rng = np.random.default_rng(1)
    signs = list("aB1234567890@@...+-() %_é") + ["4111111111111111", "@a.b", "+4930", "10.0.0.1"]
    texts = [t for t in TEXTS if len(t or "") < 1000] + ["".join(rng.choice(signs, 60)) for _ in range(4000)]
    for text in texts:
        assert known_formats(text or "") == brute(text), text
    assert known_formats("1" * 60_000) == known_formats("a" * 60_000 + "@b") == []
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_trees_add_numbers_that_stand_side_by_side(spark):
    rng = np.random.default_rng(2)
    texts = list(TEXTS)
    for i in range(600):
        digits = "".join(map(str, rng.integers(0, 10, 15)))
        card = next(digits + str(d) for d in range(10) if luhn(digits + str(d)))
        wrong = card[:-1] + str((int(card[-1]) + 1) % 10)
        phone = f"+1 ({rng.integers(200, 999)}) 555-{rng.integers(1000, 9999)}"
        texts.append([f"card {card} end", f"call {phone} now", f"ref {wrong} or so", "no. 300.400.1.2"][i % 4])
    rows_of_numbers = {"write +1 (578) 555-6437 4111111111111111 today": ["+1 (578) 555-6437", "4111111111111111"]} | {
        f"write {phone} 4111 1111 1111 1111 today": [phone, "4111 1111 1111 1111"]
        for phone in ("+1 (578) 555-6437", "+33 1 23 45 67 89", "+44 20 7946 0958")}
    at = len(texts)
    texts += rows_of_numbers
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in find_personal_data(docs, learn(docs)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in rows[i].base] == brute(text) if len(text or "") < 1000 else not rows[i].base
    assert {("phone", 6, 23), ("card", 24, 40)} == {tuple(s) for s in rows[at].added}
    for i, (text, numbers) in enumerate(rows_of_numbers.items(), at):
        assert [text[s.start:s.end] for s in sorted(rows[i].added, key=lambda s: s.start)] == numbers


def test_digits_in_longer_tokens_are_no_phones(spark):
    rng = np.random.default_rng(5)
    texts = []
    for i in range(400):        # made-up phone numbers and hexadecimal tokens
        digits = "".join(map(str, rng.integers(0, 10, 12)))
        texts.append(f"call +1 ({digits[:3]}) 555-{digits[3:7]} now" if i % 2 else f"key {digits}af{digits[::-1]}e9 end")
    docs = documents(spark, texts)
    model = learn(docs)
    assert model is not None and "phone" in model.bounds
    assert not any(r.added for r in find_personal_data(docs, model).collect())


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert learn(empty) is None and find_personal_data(empty, None).count() == 0
    model = BoostedTrees.fit(np.array([[0.0], [1.0]] * 50), np.array([False, True] * 50), np.array(["ip"] * 100))
    assert model.odds([[1.0]])[0] > 0 > model.odds([[0.0]])[0]
