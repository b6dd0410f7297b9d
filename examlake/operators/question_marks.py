"""Questions judged by their marks, and marks judged by corrected keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions.metrics import percent

CANDIDATE = ["sitting_id", "email"]
MARK = [*CANDIDATE, "pool_id", "ques_index"]


def every_mark(answers: DataFrame, results: DataFrame, *more: str) -> DataFrame:
    """One row per dealt question from both stores: the live row if there is
    one, then the latest update, then the highest ids.  ``more`` columns are kept.

    A candidate's marks lie together, so grouping them by candidate moves no rows again."""
    chosen = ["_live", "updated_at", "ques_id", "marked_id", "answer_id", *more]
    both = (answers.select(*MARK, *chosen[1:], F.lit(1).alias("_live"))
            .unionByName(results.select(*MARK, *chosen[1:], F.lit(0).alias("_live"))))
    return (both.repartition(*CANDIDATE).groupBy(*MARK).agg(F.max(F.struct(*chosen)).alias("m"))
            .select(*MARK, "m.ques_id", "m.marked_id", "m.answer_id", *[f"m.{column}" for column in more],
                    F.coalesce(F.col("m.marked_id") == F.col("m.answer_id"), F.lit(False)).alias("right")))


def question_statistics(questions: DataFrame, answers: DataFrame, results: DataFrame) -> DataFrame:
    """Per question how often it was dealt, tried and answered right, how well
    those who got it right and the others did on their other questions, and the
    wrong option chosen most."""
    marks = every_mark(answers, results)
    totals = marks.groupBy(*CANDIDATE).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("right")).alias("c"))
    rest = F.when(F.col("n") > 1, F.lit(100.0) * (F.col("c") - F.col("right").cast("int")) / (F.col("n") - 1))
    scored = marks.join(totals, CANDIDATE).withColumn("rest", rest)
    wrong = (F.col("marked_id") > 0) & ~F.col("right")
    # First per question and option, so that a question dealt very often is summed in parts.
    options = scored.groupBy("ques_id", "marked_id").agg(
        F.count(F.lit(1)).alias("dealt"), F.count_if(F.col("marked_id") > 0).alias("attempted"),
        F.count_if(F.col("right")).alias("correct"), F.count_if(wrong).alias("wrong"),
        *[f(F.when(side, F.col("rest"))).alias(name) for side, tag in ((F.col("right"), "right"), (~F.col("right"), "other"))
          for f, name in ((F.sum, f"{tag}_sum"), (F.count, f"{tag}_n"))])
    top = F.max(F.when(F.col("wrong") > 0, F.struct("wrong", (-F.col("marked_id")).alias("option"))))
    found = options.groupBy(F.col("ques_id").alias("question_id")).agg(
        *[F.sum(c).alias(c) for c in ("dealt", "attempted", "correct", "right_sum", "right_n", "other_sum", "other_n")],
        top.alias("top"))
    count = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("dealt", "attempted", "correct")}
    return (questions.select(F.col("id").alias("question_id"), "pool_id").join(found, "question_id", "left").select(
        "question_id", "pool_id", *[column.alias(name) for name, column in count.items()],
        percent(count["correct"], count["attempted"]).alias("accuracy"),
        F.when(F.col("right_n") > 0, F.col("right_sum") / F.col("right_n")).alias("rest_if_correct"),
        F.when(F.col("other_n") > 0, F.col("other_sum") / F.col("other_n")).alias("rest_if_not"),
        (-F.col("top.option")).alias("top_wrong_option"), F.coalesce("top.wrong", F.lit(0)).cast("long").alias("top_wrong_marks")))


def leaked_questions(answers: DataFrame, results: DataFrame, since: str = "2024-04-01 00:00:00") -> DataFrame:
    """Per question how much easier it became for equally strong candidates from ``since`` on (UTC).

    A candidate's strength is the share of right marks among their other marks of the
    sitting, in five bands.  ``odds_ratio`` compares late with early marks within the
    bands (Mantel-Haenszel): well above 1, the question has probably leaked.  It is null
    where no band tells the two times apart.
    """
    marks = every_mark(answers, results, "created_at")
    totals = marks.groupBy(*CANDIDATE).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("right")).alias("c"))
    others = F.col("c") - F.col("right").cast("int")
    banded = (marks.join(totals.where("n > 1"), CANDIDATE).select(
        "ques_id", "right", (F.col("created_at") >= F.lit(since).cast("timestamp")).alias("late"),
        F.least(F.floor(5 * others / (F.col("n") - 1)), F.lit(4)).alias("band")))
    late, right = F.col("late"), F.col("right")
    cells = {"late_right": late & right, "late_wrong": late & ~right, "early_right": ~late & right, "early_wrong": ~late & ~right}
    per_band = banded.groupBy("ques_id", "band").agg(F.count(F.lit(1)).alias("n"),
                                                     *[F.count_if(cell).alias(name) for name, cell in cells.items()])
    found = per_band.groupBy(F.col("ques_id").alias("question_id")).agg(
        *[F.sum(name).alias(name) for name in cells],
        F.sum(F.col("late_right") * F.col("early_wrong") / F.col("n")).alias("easier"),
        F.sum(F.col("late_wrong") * F.col("early_right") / F.col("n")).alias("harder"))
    early, after = F.col("early_right") + F.col("early_wrong"), F.col("late_right") + F.col("late_wrong")
    return found.select("question_id", early.alias("early_marks"), after.alias("late_marks"),
                        F.when(early > 0, 100 * F.col("early_right") / early).alias("early_accuracy"),
                        F.when(after > 0, 100 * F.col("late_right") / after).alias("late_accuracy"),
                        F.when(F.col("harder") > 0, F.col("easier") / F.col("harder")).alias("odds_ratio"))


LEAKED_QUESTIONS_SQL = """
WITH m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY email, sitting_id, pool_id, ques_index ORDER BY live DESC, updated_at DESC NULLS LAST,
      ques_id DESC, marked_id DESC NULLS LAST, answer_id DESC, created_at DESC) AS place
    FROM (SELECT *, 1 AS live FROM answers UNION ALL SELECT *, 0 FROM results))
  WHERE place = 1),
r AS (SELECT *, coalesce(marked_id = answer_id, false) AS good, created_at >= TIMESTAMP '2024-04-01' AS late FROM m),
s AS (
  SELECT *, (sum(CAST(good AS INT)) OVER w - CAST(good AS INT)) * 100.0 / nullif(count(*) OVER w - 1, 0) AS rest
  FROM r WINDOW w AS (PARTITION BY email, sitting_id)),
b AS (
  SELECT ques_id, least(floor(rest / 20), 4) AS band, count(*) AS n, count(*) FILTER (late) AS ln, count(*) FILTER (late AND good) AS lg,
         count(*) FILTER (NOT late) AS en, count(*) FILTER (NOT late AND good) AS eg
  FROM s WHERE rest IS NOT NULL GROUP BY ALL)
SELECT ques_id AS question_id, CAST(sum(en) AS BIGINT) AS early_marks, CAST(sum(ln) AS BIGINT) AS late_marks,
       100 * sum(eg) / nullif(sum(en), 0) AS early_accuracy, 100 * sum(lg) / nullif(sum(ln), 0) AS late_accuracy,
       sum(lg * (en - eg) / n) / nullif(sum((ln - lg) * eg / n), 0) AS odds_ratio
FROM b GROUP BY ques_id
"""


def current_keys(question_options: DataFrame) -> DataFrame:
    """ques_id and key of the questions with exactly one correct option."""
    return (question_options.where("is_correct").groupBy("ques_id")
            .agg(F.min("id").alias("key"), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n"))


def rekeyed(marks: DataFrame, question_options: DataFrame) -> DataFrame:
    """A mark store with every answer_id set to the question's current key; all rows stay."""
    return (marks.join(current_keys(question_options), "ques_id", "left")
            .withColumn("answer_id", F.coalesce("key", "answer_id")).select(*marks.columns))


def regrade_marks(answers: DataFrame, results: DataFrame, question_options: DataFrame) -> DataFrame:
    """Per candidate and sitting the right marks before and after the keys were corrected."""
    key = F.coalesce("key", "answer_id")
    return (every_mark(answers, results).join(current_keys(question_options), "ques_id", "left")
            .groupBy(F.col("sitting_id").alias("sitting_id"), "email").agg(
                F.count(F.lit(1)).alias("questions"), F.count_if(key != F.col("answer_id")).alias("rekeyed"),
                F.count_if(F.col("right")).alias("correct_before"), F.count_if(F.col("marked_id") == key).alias("correct_after")))
