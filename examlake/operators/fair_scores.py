"""Scores that are comparable although every candidate was dealt other questions.

Each candidate of a sitting has an ability a, each question a difficulty d, and a
mark is right with chance 1 / (1 + exp(d - a)).  The fit maximises the
log-likelihood of all marks minus half the sum of all squared a and d.

The marks are grouped once, into one paper per candidate, and the papers then stay
where they are.  Each step solves every ability for the present difficulties, which
all tasks are sent, and sums the chances per question.  The difficulties then move by
Anderson acceleration: the last few steps are mixed with weights that come from a
small matrix of their products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions.joins import BROADCAST_ROW_LIMIT
from examlake.functions.metrics import percent
from examlake.operators.question_marks import CANDIDATE, every_mark
from examlake.session import checkpoint_dir

MIXED = 6            # steps mixed into the next one
EXACT = 1e-8         # the fit ends when no difficulty would move by more
MOST_STEPS = 500
FEW = BROADCAST_ROW_LIMIT    # difficulties that are sent to all tasks; more are joined


def abilities(hard: np.ndarray, size: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ability behind ``right`` correct marks on each paper; ``hard`` holds the
    difficulties of all papers, one after the other, and ``size`` their numbers."""
    starts = np.cumsum(size) - size
    low, high, ability = right - size, right.astype(float), np.zeros(len(size))
    while True:
        chance = 1 / (1 + np.exp(hard - np.repeat(ability, size)))
        excess = np.add.reduceat(chance, starts) + ability - right
        low, high = np.where(excess <= 0, ability, low), np.where(excess >= 0, ability, high)
        moved = ability - excess / (np.add.reduceat(chance * (1 - chance), starts) + 1)
        moved = np.where((moved < low) | (moved > high), (low + high) / 2, moved)
        if np.abs(moved - ability).max() < 1e-11:
            return moved.round(10)       # equal papers with equal marks get equal abilities
        ability = moved


def papers_of(marks: DataFrame) -> DataFrame:
    """Per candidate: paper (the ids of the questions, ascending), marks (whether each is right) and right (their number)."""
    paper = F.sort_array(F.collect_list(F.struct("ques_id", "right")))
    return (marks.where("ques_id IS NOT NULL").groupBy(*CANDIDATE).agg(paper.alias("p"), F.count_if("right").alias("right"))
            .select(*CANDIDATE, F.col("p.ques_id").alias("paper"), F.col("p.right").alias("marks"), "right"))


def solved(papers: DataFrame, difficulties: DataFrame, per_question: bool = False) -> DataFrame:
    """Per candidate: questions, right and the ability for these difficulties; or, summed
    ``per_question`` in parts, the chances of a right mark (expected) and their slope."""
    papers = papers.select(*CANDIDATE, "right", "paper")
    table = difficulties.limit(FEW + 1).toArrow().sort_by("ques_id")
    shared = None
    if len(table) <= FEW:
        shared = papers.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("ques_id", "difficulty")])
    else:
        paper = F.sort_array(F.collect_list(F.struct("ques_id", "difficulty")))
        papers = (papers.select(*CANDIDATE, "right", F.explode("paper").alias("ques_id")).join(difficulties, "ques_id")
                  .groupBy(*CANDIDATE, "right").agg(paper.alias("p"))
                  .select(*CANDIDATE, "right", F.col("p.ques_id").alias("paper"), F.col("p.difficulty").alias("hard")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            size, right = batch["paper"].value_lengths().to_numpy().astype(np.int64), batch["right"].to_numpy()
            asked, which = np.unique(batch["paper"].flatten().to_numpy(), return_inverse=True)
            if shared is None:
                hard = batch["hard"].flatten().to_numpy()
            else:
                questions, difficulty = shared.value
                hard = difficulty[np.searchsorted(questions, asked)][which]
            ability = abilities(hard, size, right)
            if per_question:
                chance = 1 / (1 + np.exp(hard - np.repeat(ability, size)))
                yield pa.RecordBatch.from_pydict({"ques_id": asked, "expected": np.bincount(which, chance),
                                                  "slope": np.bincount(which, chance * (1 - chance))})
            else:
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in CANDIDATE), pa.array(size), batch["right"], pa.array(ability)],
                                                 [*CANDIDATE, "questions", "right", "ability"])
    return papers.mapInArrow(run, "ques_id long, expected double, slope double" if per_question else
                             "sitting_id long, email string, questions long, right long, ability double")


def _chance(ability, difficulty):
    return 1 / (1 + F.exp(difficulty - ability))


def fit_difficulties(papers: DataFrame) -> DataFrame:
    """ques_id and difficulty of every question in ``papers``."""
    none = F.array().cast("array<double>")
    marks = papers.select(F.explode(F.arrays_zip("paper", "marks")).alias("m"))
    state = marks.groupBy(F.col("m.paper").alias("ques_id")).agg(F.count_if("m.marks").alias("got")).select(
        "ques_id", "got", F.lit(0.0).alias("difficulty"), none.alias("places"), none.alias("moves")).checkpoint()
    for _ in range(MOST_STEPS):
        sums = (solved(papers, state.select("ques_id", "difficulty"), per_question=True).groupBy("ques_id")
                .agg(F.sum("expected").alias("expected"), F.sum("slope").alias("slope")))
        move = (F.col("expected") - F.col("got") - F.col("difficulty")) / (F.col("slope") + 1)
        move = F.greatest(F.lit(-2.0), F.least(F.lit(2.0), move))
        state = state.join(sums, "ques_id").select(
            "ques_id", "got", "difficulty", F.slice(F.concat(F.array("difficulty"), "places"), 1, MIXED).alias("places"),
            F.slice(F.concat(F.array(move), "moves"), 1, MIXED).alias("moves")).checkpoint()
        pairs = [F.sum(F.get("moves", F.lit(i)) * F.get("moves", F.lit(j))) for i in range(MIXED) for j in range(MIXED)]
        largest, *products = state.agg(F.max(F.abs(F.get("moves", F.lit(0)))), *pairs).first()
        if largest is None or largest < EXACT:
            return state.select("ques_id", "difficulty")
        known = sum(p is not None for p in products[:MIXED])
        matrix = np.array(products, dtype=float).reshape(MIXED, MIXED)[:known, :known]
        weights = np.linalg.lstsq(matrix / np.trace(matrix) + 1e-14 * np.eye(known), np.ones(known), rcond=None)[0]
        mixed = sum(F.lit(float(w)) * (F.get("places", F.lit(i)) + F.get("moves", F.lit(i)))
                    for i, w in enumerate(weights / weights.sum()))
        state = state.withColumn("difficulty", mixed)
    raise RuntimeError(f"difficulties still move by {largest} after {MOST_STEPS} steps")


def fair_scores(answers: DataFrame, results: DataFrame) -> DataFrame:
    """Per candidate and sitting the percentage reached and the one to expect
    had the candidate answered every question dealt in that sitting."""
    checkpoint_dir(answers.sparkSession)
    papers = papers_of(every_mark(answers, results)).checkpoint()
    difficulties = fit_difficulties(papers)
    banks = (papers.select("sitting_id", F.explode("paper").alias("ques_id")).distinct().join(difficulties, "ques_id")
             .groupBy("sitting_id").agg(F.sort_array(F.collect_list("difficulty")).alias("bank")))
    expected = F.aggregate("bank", F.lit(0.0), lambda total, d: total + _chance(F.col("ability"), d))
    return solved(papers, difficulties).join(banks, "sitting_id").select(
        F.col("sitting_id").alias("sitting_id"), "email", "questions",
        percent(F.col("right"), F.col("questions")).alias("percentage"),
        (100 * expected / F.size("bank")).alias("fair_percentage"))
