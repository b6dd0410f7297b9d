"""Secrets in texts: known formats and strings of high entropy, in Spark SQL only.

Known formats are assignments to names such as password or api_key, access key
ids, and long runs of hex digits.  Besides them every long unbroken string is a
candidate.  A window of WINDOW characters slides over it and keeps a count of
every character; each step changes the counts of the one that enters and the one
that leaves, and with them the Shannon entropy.  The string is reported when some
window reaches the bound of its character class: random keys do, words and
repeated signs do not.  Plain words and numbers, paths of words and UUIDs are
suppressed, as are strings that a known format already covers.

Positions count code points; ends are exclusive.  Null text is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.llm.common import read, text_of

# Kind, pattern, group whose length counts, least length.
FORMATS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "(?<![0-9a-f])[0-9a-f]++", 0, 24),
)
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
WINDOW = 20
PIECE = 256                      # long strings are read in pieces that overlap by a window
# Character classes, from narrow to wide, with the entropy in bits that a window must reach.
CLASSES = (("^[0-9A-Fa-f]+$", 3.2), ("^[0-9A-Z]+$", 3.7), ("^[0-9a-z]+$", 3.7), ("^", 3.9))
SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"     # all that a candidate can hold
NUMBERS = "^[0-9+/_=-]+$"
UUID = "^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"
# Words, also joined by signs: no digit, and no capital but at the start of a part or all over it.
NOT_WORDS = "[0-9]|[a-z][A-Z]|[A-Z][A-Z][a-z]"
SPAN = "array<struct<kind:string,start:long,end:long>>"


def _spans(kind: str, gaps: Column, matches: Column, good) -> Column:
    """Places of the matches: the text is gap, match, gap, match ... gap."""
    step = F.transform(matches, lambda m, i: F.struct(F.length(F.get(gaps, i)).cast("long").alias("gap"),
                                                      F.length(m).cast("long").alias("size"), good(m, i).alias("good")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("found"))
    return F.aggregate(step, start, lambda state, m: F.struct(
        (state["at"] + m["gap"] + m["size"]).alias("at"),
        F.when(m["good"], F.concat(state["found"], F.array(F.struct(
            F.lit(kind).alias("kind"), (state["at"] + m["gap"]).alias("start"),
            (state["at"] + m["gap"] + m["size"]).alias("end"))))).otherwise(state["found"]).alias("found")))["found"]


def _weigh(count: Column) -> Column:
    """count * log2(count), 0 for 0."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def _slide(piece: Column) -> Column:
    """Highest entropy, in bits, of a window of WINDOW characters of a piece."""
    signs = F.transform(F.split(piece, ""), lambda sign: F.instr(F.lit(SIGNS), sign) - 1)
    before = F.concat(F.array_repeat(F.lit(-1), WINDOW), signs)     # the sign that leaves as the one beside it enters
    moves = F.filter(F.arrays_zip(signs.alias("new"), before.alias("old")), lambda move: move["new"].isNotNull())

    def step(state: Column, move: Column) -> Column:
        counts, new, old = state["counts"], move["new"], move["old"]
        enters, leaves = F.get(counts, new), F.coalesce(F.get(counts, old), F.lit(1))
        change = F.when(new == old, F.lit(0.0)).otherwise(
            _weigh(enters + 1) - _weigh(enters) + _weigh(leaves - 1) - _weigh(leaves))
        moved = F.transform(counts, lambda count, at: F.when(at == new, count + F.when(at == old, 0).otherwise(1))
                            .when(at == old, count - 1).otherwise(count))
        return F.struct(moved.alias("counts"), (state["sum"] + change).alias("sum"), (state["at"] + 1).alias("at"),
                        F.when(state["at"] >= WINDOW, F.least(state["least"], state["sum"] + change))
                        .otherwise(state["least"]).alias("least"))
    start = F.struct(F.array_repeat(F.lit(0), len(SIGNS)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(1).alias("at"),
                     F.lit(1e9).alias("least"))
    return F.log2(F.lit(float(WINDOW))) - F.aggregate(moves, start, step)["least"] / WINDOW


def _pieces(text: Column) -> Column:
    """Parts of PIECE characters that overlap so far that each window lies in one."""
    return F.regexp_extract_all(text, F.lit(f"(?=(.{{1,{PIECE}}})).{{1,{PIECE - WINDOW + 1}}}"), F.lit(1))


def window_entropy(text: Column) -> Column:
    """Highest Shannon entropy, in bits, of a window of WINDOW characters."""
    return F.array_max(F.transform(_pieces(text), _slide))


def _random_looking(text: Column) -> Column:
    allowed = text.rlike(NUMBERS) | text.rlike(UUID) | ~text.rlike(NOT_WORDS)
    bound = F.lit(99.0)
    for pattern, bits in reversed(CLASSES):
        bound = F.when(text.rlike(pattern), F.lit(bits)).otherwise(bound)
    # The first piece that reaches the bound ends the search.
    return F.when(allowed, F.lit(False)).otherwise(F.exists(_pieces(text), lambda piece: _slide(piece) >= bound))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, base (spans of known formats by start) and added (high-entropy spans)."""
    kinds = [(kind, pattern, group) for kind, pattern, group, _ in FORMATS] + [("entropy", CANDIDATE, 0)]
    found = docs.select("doc_id", text_of().alias("text")).withColumn("long", F.col("text").rlike(CANDIDATE))
    # A text is read for a kind only if it holds what every match needs: a long
    # hex run, for one, lies inside a candidate.
    text = F.col("text")
    needs = {"assign": text.contains("=") | text.contains(":"), "access": text.contains("AKIA"),
             "hex": F.col("long"), "entropy": F.col("long")}
    found = found.select("doc_id", *[F.when(needs[kind], text).otherwise("").alias(f"{kind}_text") for kind, *_ in kinds])
    found = found.select("doc_id", *[column for kind, pattern, group in kinds for column in (
        F.regexp_extract_all(f"{kind}_text", F.lit(pattern), F.lit(0)).alias(kind),
        F.split(f"{kind}_text", pattern, -1).alias(f"{kind}_gaps"),
        *([F.regexp_extract_all(f"{kind}_text", F.lit(pattern), F.lit(group)).alias(f"{kind}_part")] if group else []))])
    spans = []
    for order, (kind, _, group, least) in enumerate(FORMATS):
        part = F.col(f"{kind}_part" if group else kind)
        spans.append(_spans(kind, F.col(f"{kind}_gaps"), F.col(kind),
                            lambda m, i, part=part, least=least: F.length(F.get(part, i)) >= least))
    place = F.create_map(*[F.lit(x) for i, (kind, *_) in enumerate(FORMATS) for x in (kind, i)])
    first = F.array_sort(F.transform(F.concat(*spans), lambda s: F.struct(
        s["start"].alias("start"), place[s["kind"]].alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
    found = found.select("doc_id", F.transform(first, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("base"),
        _spans("entropy", F.col("entropy_gaps"), F.col("entropy"), lambda m, i: _random_looking(m)).alias("added"))
    return found.withColumn("added", F.filter("added", lambda a: ~F.exists(
        "base", lambda b: (b["start"] < a["end"]) & (a["start"] < b["end"]))))


def _count(kind: str) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    found = find_secrets(read(spark, data_dir, "documents"))
    ordered = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*[F.lit(k) for k, *_ in FORMATS], F.lit("entropy")), s["kind"])
        .alias("place"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select(
        "doc_id", *[_count(kind).alias(f"n_{kind}") for kind, *_ in FORMATS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(ordered).alias("spans"))
