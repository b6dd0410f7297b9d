"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of documents in a fixed random order.  A document's
virtual finish time is the number of words its source has served up to and
including it, divided by the source's target.  Taking documents from all queues
by finish time keeps every source at its share at any moment; the mix ends when
the total budget is used up.  A source whose target exceeds its size is queued
again, up to ``repeats`` times in all.

The random order is a hash of the id, so its values spread evenly: equal slices
of the hash range hold about equally many rows.  Running totals are therefore
taken per slice and shifted by the small table of slice totals, and no task
holds a whole source.  The same holds for slices of virtual time.

Null text has size 0, null sources form one source that sorts last.  Rows with
equal ids are taken or left together.  An empty table gives an empty mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.functions.joins import broadcast_if_small
from examlake.functions.ordering import positions
from examlake.llm.common import WORD, read, saved, shuffle_width, text_of


@dataclass(frozen=True)
class MixRule:
    """How much of each source a mix takes.

    weights: given to the sources in order of their names, repeating.
    budget: words of the mix as a share of all words.
    repeats: how often a document can be taken.
    """
    weights: tuple[int, ...] = (5, 2, 1)
    budget: float = 1.5
    repeats: int = 2
    seed: int = 17


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def _turn(rule: MixRule) -> Column:
    """Place of a document in the random order of its source."""
    return F.xxhash64("doc_id", F.lit(rule.seed))


def source_targets(sizes: DataFrame, rule: MixRule) -> DataFrame:
    """source, source_size and target, from rows of source and size.

    Sources share the budget by weight.  One that would get more than
    ``repeats`` times its size stops there, and the others share the rest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = positions(totals, [F.col("source").asc_nulls_last()], name="place")
    weights = F.array(*[F.lit(w) for w in rule.weights])
    weighted = saved(ranked.select(
        "source", "source_size", (F.col("source_size") * rule.repeats).alias("most"),
        F.element_at(weights, ((F.col("place") - 1) % len(rule.weights) + 1).cast("int")).alias("weight")))
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) > F.col("most")
        left = weighted.agg((F.sum("source_size") * rule.budget
                             - F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0))).alias("words"),
                            F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if not left.weight or left.words / left.weight <= level:
            break
        level = left.words / left.weight
    return weighted.select("source", "source_size",
                           F.least(F.col("most").cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def _running(rows: DataFrame, keys: list[str], part: str, order: list[str]) -> Column:
    """Running total of size within ``keys`` over the parts and the order inside them."""
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy(*keys, part).agg(F.sum("size").alias("_part"))
              .select(*keys, part, F.coalesce(F.sum("_part").over(before), F.lit(0)).alias("_before")))
    inside = rows.withColumn("_inside", F.sum("size").over(Window.partitionBy(*keys, part).orderBy(*order)))
    totals = totals.select(*[F.col(c).alias(f"_{c}") for c in [*keys, part]], "_before")
    same = [inside[c].eqNullSafe(totals[f"_{c}"]) for c in [*keys, part]]
    return (inside.join(broadcast_if_small(saved(totals)), same)
            .withColumn("served", F.col("_before") + F.col("_inside"))
            .drop("_before", "_inside", *[f"_{c}" for c in [*keys, part]]))


def mix_plan(sizes: DataFrame, rule: MixRule) -> DataFrame:
    """Per source its size, target and ``turns``: for each round through the
    queue, the last place in the random order that the mix still takes.

    ``sizes`` has source, turn and size and is read several times.
    """
    slices = 4 * shuffle_width(sizes.sparkSession)
    targets = source_targets(sizes, rule)
    share = F.col("turn").cast("double") / float(2 ** 64) + 0.5
    queued = _running(sizes.withColumn("slice", F.least(F.floor(share * slices), F.lit(slices - 1))),
                      ["source"], "slice", ["turn"])
    named = broadcast_if_small(targets.withColumnRenamed("source", "_source"))
    timed = (queued.join(named, queued.source.eqNullSafe(F.col("_source"))).where("target > 0")
             .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(rule.repeats - 1))))
             .select("source", "turn", "size", "round",
                     ((F.col("served") + F.col("round") * F.col("source_size")) / F.col("target")).alias("finish"))
             .withColumn("slice", F.floor(F.col("finish") * slices)))
    served = _running(saved(timed), [], "slice", ["finish", "source", "round", "turn"])
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    last = (served.where(F.col("served") <= F.lit(budget)).groupBy("source", "round").agg(F.max("turn").alias("last"))
            .groupBy(F.col("source").alias("_source")).agg(F.collect_list("last").alias("turns")))
    return (targets.join(last, targets.source.eqNullSafe(last._source), "left")
            .select("source", "source_size", "target",
                    F.coalesce("turns", F.array().cast("array<long>")).alias("turns")))


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and copies (how often the mix takes the row)."""
    named = broadcast_if_small(plan.withColumnRenamed("source", "_source"))
    return (rows.join(named, rows.source.eqNullSafe(F.col("_source")))
            .withColumn("copies", F.size(F.filter("turns", lambda last: F.col("turn") <= last)))
            .drop("_source", "turns"))


def _sizes(docs: DataFrame, rule: MixRule) -> DataFrame:
    return saved(docs.select("doc_id", "source", _turn(rule).alias("turn"), word_count(text_of()).alias("size")))


def mix_shares(docs: DataFrame, rule: MixRule = MixRule()) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target and taken words."""
    sizes = _sizes(docs, rule)
    return _with_plan(sizes, saved(mix_plan(sizes, rule))).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame, rule: MixRule = MixRule()) -> DataFrame:
    """The documents of the mix, each as often as it is taken, columns unchanged.

    The plan has one row per source, so texts are not shuffled.
    """
    plan = saved(mix_plan(_sizes(docs, rule), rule))
    rows = docs.select("source", _turn(rule).alias("turn"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return (_with_plan(rows, plan).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*"))


def mix_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of every document in the standard mix."""
    return mix_shares(read(spark, data_dir, "documents"))
