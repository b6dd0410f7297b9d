"""Personal data in texts: known formats, and candidates judged by boosted trees.

Known formats (email, IP address, payment card, phone) are found by pattern and
check, and always count.  They miss numbers that stand side by side, because a
phone number and a card number in a row form one match that fails its check.
Generators therefore propose every span that could be a phone, card or address,
overlaps included.  Gradient-boosted trees judge a candidate by its format (how
its digits are grouped, signs, brackets, checksum) and its context (neighbouring
characters, digits nearby).  They are trained on the candidates of a bounded
sample of documents: those that are known finds against those that break the
rules of their kind or, for phones, lie in longer tokens, cards or addresses.  A held-back third calibrates for each kind the score from
which PRECISION of the candidates are right; candidates above it that overlap no
other find are added, and so are phone numbers that start with a plus sign.

Positions count code points; ends are exclusive.  Null text is empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.common import per_batch, read, text_of

KINDS = ("email", "ip", "card", "phone")
SAMPLE_ROWS = 20_000             # documents whose candidates train the trees, about
PRECISION = 0.98
TREES, RATE, BINS = 40, 0.3, 16

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMBERS = {"ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
            "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]")}
# Spans that could be of a kind, as a lookahead so that they may overlap.
_GENERATORS = {
    "ip": re.compile(r"(?<![0-9.])(?=([0-9]{1,3}(?:\.[0-9]{1,3}){3})(?![0-9]))"),
    "card": re.compile(r"(?<![0-9])(?=([0-9]{16,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9]))"),
    "phone": re.compile(r"(?:(?=\+)|(?<![0-9+]))(?=(\+?[0-9]{1,15}(?:[ .()-]{1,2}[0-9]{1,15}){0,14})(?![0-9]))"),
}
_GROUP = re.compile("[0-9]+")
# Usual groupings of phone numbers; they tell where one ends that other digits follow.
_USUAL = re.compile(r"\+?[0-9]{1,3}[ .-]?(?:(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}|[0-9](?:[ .-][0-9]{2}){4})(?![0-9])")


def luhn(digits: str) -> bool:
    """Whether the digits pass the checksum of payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def valid(kind: str, found: str) -> bool:
    """Whether a match keeps the rules of its kind."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.split("."))
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def known_formats(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every known format, by kind and start."""
    spans, last = [], 0
    if "@" in text:
        for match in _DOMAIN.finditer(text):
            start = match.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < match.start():
                spans.append(("email", start, last := match.end()))
    for kind, pattern in _NUMBERS.items():
        spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return spans


def _features(text: str, start: int, end: int) -> list[float]:
    found, before, after = text[start:end], text[max(0, start - 12):start], text[end:end + 12]
    groups = [len(g) for g in re.findall("[0-9]+", found)]
    return [end - start, sum(groups), len(groups), max(groups), groups[-1], found.count("."), found.count("-"),
            found.count(" "), found.count("("), found.startswith("+"), luhn("".join(re.findall("[0-9]+", found))), before[-1:].isalnum(), before[-1:].isspace(),
            after[:1].isalnum(), sum(c.isdigit() for c in before), sum(c.isdigit() for c in after)]


def _spans(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in _GENERATORS.items():
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if kind != "phone":
                yield kind, start, end
                continue
            digits, ends = 0, []
            for group in _GROUP.finditer(text, start, end):
                digits += group.end() - group.start()
                if digits > 15:
                    break
                if digits >= 10 or digits >= 8 and text[start] == "+":
                    ends.append(group.end())
            usual = _USUAL.match(text, start)
            ends.sort(key=lambda end: (not usual or end != usual.end(), -end))
            yield from ((kind, start, end) for end in ends)


def candidates(text: str) -> list[tuple[str, int, int, list[float]]]:
    """Every proposed span with its features.

    A phone number may end after any group of digits: the end of a usual grouping
    comes first, then the longest.
    """
    return [(kind, start, end, _features(text, start, end)) for kind, start, end in _spans(text)]


@dataclass
class BoostedTrees:
    """Trees of depth two on binned features; bounds[kind] is the least score that counts."""
    cuts: np.ndarray
    trees: list[tuple]
    bounds: dict[str, float]

    @classmethod
    def fit(cls, values: np.ndarray, right: np.ndarray, kinds: np.ndarray) -> BoostedTrees:
        cuts = np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        model, odds = cls(cuts, [], {}), np.zeros(len(values))
        binned, apart = model._binned(values), np.arange(len(values)) % 3 == 0
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-odds))
            slope, curve = np.where(apart, 0.0, right - chance), np.where(apart, 0.0, chance * (1 - chance))

            def split(rows: np.ndarray) -> tuple[int, int, float, float]:
                best = (0.0, 0, BINS, 0.0, 0.0)
                for k in range(binned.shape[1]):
                    g, h = (np.cumsum(np.bincount(binned[rows, k], x[rows], BINS)) for x in (slope, curve))
                    gain = g ** 2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                    at = int(gain.argmax())
                    if gain[at] >= best[0]:
                        best = (gain[at], k, at, g[at] / (h[at] + 1), (g[-1] - g[at]) / (h[-1] - h[at] + 1))
                return best[1:]
            feature, at, *_ = split(np.ones(len(values), bool))
            low = binned[:, feature] <= at
            model.trees.append((feature, at, split(low), split(~low)))
            odds += model._tree(binned, model.trees[-1])
        for kind in np.unique(kinds):
            rows = np.flatnonzero(apart & (kinds == kind))
            order = rows[np.argsort(-odds[rows], kind="stable")]
            good = np.flatnonzero(np.cumsum(right[order]) / np.arange(1, len(order) + 1) >= PRECISION)
            if len(good):               # halfway to the next candidate, but never below even odds
                last = odds[order[good[-1]:good[-1] + 2]]
                model.bounds[str(kind)] = max(0.0, float(last.mean())) if len(last) == 2 else 0.0
        return model

    def _binned(self, values: np.ndarray) -> np.ndarray:
        return (values[:, None, :] > self.cuts[None]).sum(axis=1)

    @staticmethod
    def _tree(binned: np.ndarray, tree: tuple) -> np.ndarray:
        feature, at, *sides = tree
        low, high = (np.where(binned[:, k] <= cut, a, b) for k, cut, a, b in sides)
        return RATE * np.where(binned[:, feature] <= at, low, high)

    def odds(self, values: list[list[float]]) -> np.ndarray:
        binned = self._binned(np.array(values, float))
        return sum((self._tree(binned, tree) for tree in self.trees), np.zeros(len(values)))


def _wrong(text: str, kind: str, start: int, end: int, known: set[tuple[str, int, int]]) -> bool:
    """Whether a candidate is certainly not of its kind.

    Any 8 to 15 digits keep the rules of phones, so those count as wrong that lie
    in a longer token, such as a hexadecimal one, or in a known card or address.
    """
    if kind != "phone":
        return not valid(kind, text[start:end])
    return (text[start - 1:start].isalnum() or text[end:end + 1].isalnum()
            or any(k != "phone" and start < b and a < end for k, a, b in known))


def learn(docs: DataFrame) -> BoostedTrees | None:
    """Trees fitted on the candidates of about SAMPLE_ROWS documents."""
    def label(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        rows = []
        for text in batch.column(0).to_pylist():
            known = set(known_formats(text))
            for kind, start, end, values in candidates(text):
                if (kind, start, end) in known or _wrong(text, kind, start, end, known):
                    rows.append({"kind": kind, "known": (kind, start, end) in known, "values": [float(v) for v in values]})
        return pa.RecordBatch.from_pylist(rows) if rows else None
    share = SAMPLE_ROWS / max(1, docs.count())
    draw = F.pmod(F.xxhash64("doc_id", F.lit(31)), F.lit(1 << 30)) / float(1 << 30)
    rows = sorted(per_batch(docs.where(draw < share).select(text_of()), label,
                            "kind string, known boolean, values array<double>").collect())
    known = np.array([r.known for r in rows], bool)
    if not known.any() or known.all():
        return None
    order = np.random.default_rng(7).permutation(len(rows))
    return BoostedTrees.fit(np.array([r["values"] for r in rows])[order], known[order], np.array([r.kind for r in rows])[order])


def find_personal_data(docs: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """doc_id, base (spans of known formats) and added (spans chosen by the trees)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, base, added = shared.value, [], []
        for text in batch.column(1).to_pylist():
            known, more = known_formats(text), []
            proposed = candidates(text) if model else []
            if proposed:
                odds = model.odds([c[3] for c in proposed])
                taken = list(known)
                # Phones come last and as proposed, as no checksum proves where they end.
                phone = np.array([c[0] == "phone" for c in proposed])
                for i in np.lexsort((np.where(phone, 0, -odds), phone)):
                    kind, start, end, _ = proposed[i]
                    sure = kind == "phone" and text[start] == "+"       # a known format once it is cut from its row
                    if ((sure or odds[i] >= model.bounds.get(kind, np.inf)) and valid(kind, text[start:end])
                            and not any(start < b and a < end for _, a, b in taken)):
                        taken.append((kind, start, end))
                        more.append((kind, start, end))
            base.append([dict(zip(("kind", "start", "end"), s)) for s in known])
            added.append([dict(zip(("kind", "start", "end"), s)) for s in more])
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, spans), pa.array(added, spans)],
                                          ["doc_id", "base", "added"])
    return per_batch(docs.select(F.col("doc_id").cast("long"), text_of()), run,
                     "doc_id long, base array<struct<kind:string,start:int,end:int>>, "
                     "added array<struct<kind:string,start:int,end:int>>")


def _listed(spans: Column) -> Column:
    """kind:start:end of every span, by kind as in KINDS, then start."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("place"), s["start"].alias("start"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def personal_data_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    docs = read(spark, data_dir, "documents")
    return find_personal_data(docs, learn(docs)).select(
        "doc_id", *[_count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.concat("base", "added")).alias("spans"))
