"""Pairs of candidates who probably copied from each other.

Comparing every candidate of a sitting with every other would not end in a large
one.  Two candidates are compared only if they share a pair of wrong answers:

1. A candidate's wrong answers are put in one order, the rarest of the sitting first.
   Those that nobody else of the sitting gave cannot be shared and are left out.
2. Each candidate gets a key for every two of them, leaving out those at the end that
   cannot be the first two of ``min_wrong`` shared ones.  Mistakes that nearly everyone
   makes therefore rarely become keys.
3. Two candidates with equal keys meet where the key is the first two answers that they
   share, so each pair is found once, however much it has in common.
4. The pairs found are judged by their whole papers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlake.operators.question_marks import CANDIDATE, every_mark
from examlake.session import checkpoint_dir


def _papers(answers: DataFrame, results: DataFrame) -> DataFrame:
    """Per candidate the right and the wrong choices, each as 'question:option'."""
    choice = F.concat_ws(":", "ques_id", "marked_id")
    return (every_mark(answers, results).where("marked_id > 0").groupBy(*CANDIDATE)
            .agg(F.collect_set(F.when(F.col("right"), choice)).alias("right"),
                 F.collect_set(F.when(~F.col("right"), choice)).alias("wrong")))


def _places(papers: DataFrame) -> DataFrame:
    """Per candidate the places of the wrong choices among all of the sitting, the rarest first.

    A choice that only one candidate made has no place.  A number takes far less room than
    the choice in the keys, which repeat the list many times.
    """
    made = papers.select(*CANDIDATE, F.explode("wrong").alias("choice"))
    rarest = Window.partitionBy("sitting_id").orderBy("made", "choice")
    order = (made.groupBy("sitting_id", "choice").agg(F.count(F.lit(1)).alias("made")).where("made > 1")
             .select("sitting_id", "choice", F.row_number().over(rarest).alias("place")))
    return (made.join(order, ["sitting_id", "choice"]).groupBy(*CANDIDATE)
            .agg(F.sort_array(F.collect_list("place")).alias("places")))


def copied_answers(answers: DataFrame, results: DataFrame, min_wrong: int = 3, min_share: float = 0.8) -> DataFrame:
    """Pairs of candidates of one sitting who made at least ``min_wrong`` equal mistakes and
    answered alike at least ``min_share`` of the questions that both answered.

    Every question counts once; of one dealt twice to a candidate, either answer may agree.
    ``min_wrong`` is at least 2.  In a sitting where very many candidates share the same
    two mistakes and a third, all of these are compared with each other.
    """
    if min_wrong < 2:
        raise ValueError("min_wrong must be at least 2")
    checkpoint_dir(answers.sparkSession)
    papers = _papers(answers, results).where(F.size("wrong") >= min_wrong).checkpoint()
    keys = _places(papers).where(F.size("places") >= min_wrong).select(*CANDIDATE, "places", F.inline(F.expr(
        f"""flatten(transform(slice(places, 1, size(places) - {min_wrong - 1}),
                              (x, i) -> transform(slice(places, i + 2, size(places) - i - {min_wrong - 1}),
                                                  y -> struct(x AS first, y AS second))))""")))
    a, b = keys.alias("a"), keys.alias("b")
    shared = F.array_intersect("a.places", "b.places")
    pairs = (a.join(b, (F.col("a.sitting_id") == F.col("b.sitting_id")) & (F.col("a.first") == F.col("b.first"))
                    & (F.col("a.second") == F.col("b.second")) & (F.col("a.email") < F.col("b.email"))
                    & (F.size(shared) >= min_wrong) & (F.slice(shared, 1, 2) == F.array("a.first", "a.second")))
             .select("a.sitting_id", F.col("a.email").alias("email_a"), F.col("b.email").alias("email_b")))
    for side in ("a", "b"):
        paper = papers.select("sitting_id", F.col("email").alias(f"email_{side}"), F.struct("right", "wrong").alias(side))
        pairs = pairs.join(paper, ["sitting_id", f"email_{side}"])

    def questions(choices):
        return F.array_distinct(F.transform(choices, lambda c: F.substring_index(c, ":", 1)))

    def answered(choices):
        """The questions of the choices; a choice without a question has no colon."""
        return questions(F.filter(choices, lambda c: c.contains(":")))
    a, b = (F.array_union(f"{side}.right", f"{side}.wrong") for side in ("a", "b"))
    return (pairs.select("sitting_id", "email_a", "email_b",
                         F.size(F.array_intersect(answered(a), answered(b))).cast("long").alias("both_answered"),
                         F.size(questions(F.array_intersect(a, b))).cast("long").alias("same_answers"),
                         F.size(questions(F.array_intersect("a.wrong", "b.wrong"))).cast("long").alias("same_wrong"))
            .where((F.col("same_wrong") >= min_wrong)
                   & (F.col("same_answers") >= F.lit(Decimal(str(min_share))) * F.col("both_answered"))))


COPIED_ANSWERS_SQL = """
WITH m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY email, sitting_id, pool_id, ques_index ORDER BY live DESC, updated_at DESC NULLS LAST,
      ques_id DESC, marked_id DESC NULLS LAST, answer_id DESC) AS place
    FROM (SELECT *, 1 AS live FROM answers UNION ALL SELECT *, 0 FROM results))
  WHERE place = 1),
a AS (SELECT DISTINCT sitting_id, email, ques_id, marked_id, marked_id <> answer_id AS wrong FROM m WHERE marked_id > 0)
SELECT x.sitting_id, x.email AS email_a, y.email AS email_b, count(DISTINCT x.ques_id) AS both_answered,
       count(DISTINCT x.ques_id) FILTER (x.marked_id = y.marked_id) AS same_answers,
       count(DISTINCT x.ques_id) FILTER (x.marked_id = y.marked_id AND x.wrong AND y.wrong) AS same_wrong
FROM a x JOIN a y ON x.sitting_id = y.sitting_id AND x.ques_id = y.ques_id AND x.email < y.email
GROUP BY ALL HAVING same_wrong >= 3 AND same_answers >= 0.8 * both_answered
"""
