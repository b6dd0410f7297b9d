"""Candidate scores, the live/archive preference and the sitting scorecard.

Marks live in two stores with the same columns: ``answers`` (sittings still
open at the last archive run, plus late rows) and ``results`` (the archive).
Every candidate is scored from exactly one store: the live rows when there
are any, else the archive.  All work is keyed by (sitting_id, email) so the
aggregations, the preference and the joins share one hash partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions.metrics import percent, session_status
from examlake.functions.ordering import page_of, positions
from examlake.functions.text import strip_space

CANDIDATE = ["sitting_id", "email"]


def score_columns(marked: str = "marked_id", key: str = "answer_id") -> list:
    """total, attempted (mark > 0), not_attempted (mark <= 0), correct
    (mark equals the key) and wrong (attempted and not the key)."""
    m, k = F.col(marked), F.col(key)
    return [F.count("ques_id").alias("total"),
            F.count_if(m > 0).alias("attempted"),
            F.count_if(m <= 0).alias("not_attempted"),
            F.count_if(m == k).alias("correct"),
            F.count_if((m > 0) & (m != k)).alias("wrong")]


def candidate_scores(marks: DataFrame) -> DataFrame:
    """Scores per (sitting_id, email) of one mark store."""
    return marks.groupBy(*CANDIDATE).agg(*score_columns())


def candidate_pool_scores(marks: DataFrame) -> DataFrame:
    """Scores per (sitting_id, email, pool_id) of one mark store."""
    return marks.groupBy(*CANDIDATE, "pool_id").agg(*score_columns())


def prefer_live(live: DataFrame, archive: DataFrame, keys: Sequence[str],
                source: str = "source") -> DataFrame:
    """Rows of ``live`` for a key, else rows of ``archive`` - never both.

    ``source`` records which store each row came from.
    """
    keys = list(keys)
    fallback = archive.join(live.select(*keys).distinct(), on=keys, how="left_anti")
    return (live.withColumn(source, F.lit("live"))
            .unionByName(fallback.withColumn(source, F.lit("archive"))))


def one_session(user_sessions: DataFrame) -> DataFrame:
    """One session per (sitting_id, email): the one expiring last (then the
    latest start, longest time, most restarts and switches), with the
    number of stored copies."""
    best = F.max(F.struct("expire", "start", "time_taken", "restart", "browser"))
    return (user_sessions.groupBy(*CANDIDATE)
            .agg(best.alias("s"), F.count(F.lit(1)).alias("session_rows"))
            .select(*CANDIDATE, "s.expire", "s.start", "s.time_taken", "s.restart", "s.browser",
                    "session_rows"))


def roster(rosters: DataFrame) -> DataFrame:
    """Enrolments as (sitting_id, email): trimmed, lower-cased, blank
    addresses dropped and repeats removed, as the enrolment path stores
    them."""
    email = F.lower(strip_space(F.col("user_email")))
    return (rosters.select("sitting_id", email.alias("email"))
            .where(F.col("email") != "").dropDuplicates(CANDIDATE))


def sitting_result_gate(sittings: DataFrame, user_sessions: DataFrame, as_of: int) -> DataFrame:
    """Classify each sitting: 'no_sessions', 'ongoing' (a session expires
    after as_of) or 'finished'.  Scorecards are released for 'finished'."""
    latest = user_sessions.groupBy("sitting_id").agg(F.max("expire").alias("last_expire"),
                                                    F.count(F.lit(1)).alias("sessions"))
    gate = (F.when(F.col("sessions").isNull(), "no_sessions")
            .when(F.col("last_expire") > F.lit(as_of), "ongoing").otherwise("finished"))
    return (sittings.select(F.col("id").alias("sitting_id"))
            .join(latest, on="sitting_id", how="left")
            .select("sitting_id", gate.alias("gate"),
                    F.coalesce(F.col("sessions"), F.lit(0)).alias("sessions"), "last_expire"))


def roster_status(rosters: DataFrame, user_sessions: DataFrame, as_of: int,
                  page: int = 0, page_size: int = 10) -> DataFrame:
    """Enrolled candidates with their status and the roster size, by email
    within each sitting.  ``page`` > 0 keeps that page of every sitting."""
    r = roster(rosters)
    s = one_session(user_sessions).select(*CANDIDATE, "expire")
    out = (r.join(s, on=CANDIDATE, how="left")
           .select(*CANDIDATE, session_status(F.col("expire"), as_of).alias("status")))
    numbered = positions(out, [F.col("email").asc()], keys=["sitting_id"], size_name="roster_size")
    numbered = numbered.withColumn("page", page_of(F.col("position"), page_size))
    if page > 0:
        numbered = numbered.where(F.col("page") == page)
    return numbered.select("sitting_id", "email", "status", "position", "page",
                           F.col("roster_size").cast("bigint").alias("roster_size"))


def sitting_scorecard(sittings: DataFrame, rosters: DataFrame, user_sessions: DataFrame,
                    answers: DataFrame, results: DataFrame, as_of: int) -> DataFrame:
    """Every enrolled candidate of every finished sitting with total,
    attempted, correct, wrong (attempted - correct), percentage, accuracy,
    status, time taken, restarts and browser switches.

    Scores come from the live store when the candidate has live rows, else
    from the archive, else they are zero (``source`` says which).
    """
    finished = sitting_result_gate(sittings, user_sessions, as_of).where(F.col("gate") == "finished")
    r = roster(rosters).join(finished.select("sitting_id"), on="sitting_id", how="left_semi")
    scores = prefer_live(candidate_scores(answers), candidate_scores(results), CANDIDATE)
    sess = one_session(user_sessions)
    zero = F.lit(0).cast("bigint")
    out = (r.join(scores, on=CANDIDATE, how="left").join(sess, on=CANDIDATE, how="left"))
    total = F.coalesce(F.col("total"), zero)
    attempted = F.coalesce(F.col("attempted"), zero)
    correct = F.coalesce(F.col("correct"), zero)
    return out.select(
        "sitting_id", "email",
        F.coalesce(F.col("source"), F.lit("none")).alias("source"),
        session_status(F.col("expire"), as_of).alias("status"),
        total.alias("total"), attempted.alias("attempted"), correct.alias("correct"),
        (attempted - correct).alias("wrong"),
        percent(correct, total).alias("percentage"),
        percent(correct, attempted).alias("accuracy"),
        F.coalesce(F.col("time_taken"), zero).alias("time_taken"),
        F.coalesce(F.col("restart"), F.lit(0)).alias("restart"),
        F.coalesce(F.col("browser"), F.lit(0)).alias("browser"))


def _summed(per_pool: DataFrame) -> DataFrame:
    """Scores per candidate from those per pool."""
    return per_pool.groupBy(*CANDIDATE).agg(*[F.sum(c).alias(c) for c in ("total", "attempted", "not_attempted", "correct", "wrong")])


def candidate_pool_breakdown(sittings: DataFrame, test_pools: DataFrame, pools: DataFrame,
                             user_sessions: DataFrame, answers: DataFrame, results: DataFrame,
                             as_of: int, archived: bool = False) -> DataFrame:
    """Per candidate with marks, one row per pool of the sitting's test plus
    an overall row (pool_id null).  A pool's total is the configured quota;
    wrong = attempted - correct.  Live sittings are left out unless
    ``archived``, which reads only the archive."""
    gate = sitting_result_gate(sittings, user_sessions, as_of)
    if archived:
        per_pool = candidate_pool_scores(results).withColumn("source", F.lit("archive"))
        overall = _summed(per_pool).withColumn("source", F.lit("archive"))
        allowed = gate
    else:
        live, archive = candidate_pool_scores(answers), candidate_pool_scores(results)
        per_pool = prefer_live(live, archive, CANDIDATE + ["pool_id"])
        overall = prefer_live(_summed(live), _summed(archive), CANDIDATE)
        allowed = gate.where(F.col("gate") != "ongoing")
    candidates = overall.select(*CANDIDATE).join(allowed.select("sitting_id"), on="sitting_id",
                                                 how="left_semi")
    layout = (sittings.select(F.col("id").alias("sitting_id"), "test_id")
              .join(test_pools.select("test_id", "pool_id", F.col("no_of_questions").alias("quota")),
                    on="test_id")
              .join(pools.select(F.col("id").alias("pool_id"), F.col("name").alias("pool_name")),
                    on="pool_id", how="left"))
    rows = (candidates.join(layout, on="sitting_id")
            .join(per_pool.select(*CANDIDATE, "pool_id", "attempted", "correct"),
                  on=CANDIDATE + ["pool_id"], how="left"))
    zero = F.lit(0).cast("bigint")
    pool_rows = rows.select(
        *CANDIDATE, "pool_id", F.coalesce(F.col("pool_name"), F.lit("")).alias("pool_name"),
        F.col("quota").cast("bigint").alias("total"),
        F.coalesce(F.col("attempted"), zero).alias("attempted"),
        F.coalesce(F.col("correct"), zero).alias("correct"))
    overall_rows = (overall.join(candidates, on=CANDIDATE, how="left_semi")
                    .select(*CANDIDATE, F.lit(None).cast("string").alias("pool_id"),
                            F.lit(None).cast("string").alias("pool_name"),
                            "total", "attempted", "correct"))
    return (pool_rows.unionByName(overall_rows)
            .withColumn("wrong", F.col("attempted") - F.col("correct"))
            .withColumn("percentage", percent(F.col("correct"), F.col("total")))
            .withColumn("accuracy", percent(F.col("correct"), F.col("attempted"))))


SITTING_SCORECARD_SQL = """
WITH r AS (SELECT DISTINCT sitting_id, lower(regexp_replace(user_email, '^\\s+|\\s+$', '', 'g')) AS email
           FROM rosters),
r2 AS (SELECT * FROM r WHERE email <> ''),
g AS (SELECT d.id AS sitting_id FROM sittings d JOIN user_sessions s ON s.sitting_id = d.id
      GROUP BY d.id HAVING max(s.expire) <= {as_of}),
live AS (SELECT DISTINCT sitting_id FROM user_sessions WHERE expire > {as_of}),
mark AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY email, sitting_id, pool_id, ques_index, source ORDER BY incoming DESC,
    updated_at DESC NULLS LAST, created_at DESC NULLS LAST, marked_id DESC NULLS LAST, ques_id DESC, answer_id DESC) AS n
  FROM (SELECT *, 0 AS incoming, 'archive' AS source FROM results
        UNION ALL SELECT *, 1, CASE WHEN sitting_id IN (SELECT sitting_id FROM live) THEN 'live' ELSE 'archive' END FROM answers))
  WHERE n = 1),
score AS (
  SELECT sitting_id, email, count(ques_id) AS total, count(*) FILTER (WHERE marked_id > 0) AS attempted,
         count(*) FILTER (WHERE marked_id = answer_id) AS correct, source
  FROM mark m WHERE source = 'live' OR NOT EXISTS (
    SELECT 1 FROM mark a WHERE a.source = 'live' AND a.sitting_id = m.sitting_id AND a.email = m.email)
  GROUP BY sitting_id, email, source),
sess AS (SELECT sitting_id, email,
                max({'expire': expire, 'start': start, 'time_taken': time_taken, 'restart': restart,
                     'browser': browser}) AS s
         FROM user_sessions GROUP BY sitting_id, email)
SELECT r2.sitting_id, r2.email, coalesce(score.source, 'none') AS source,
       CASE WHEN sess.s IS NULL THEN 'Not Started' WHEN sess.s.expire < {as_of} THEN 'Completed'
            ELSE 'Ongoing' END,
       CAST(coalesce(total, 0) AS BIGINT), CAST(coalesce(attempted, 0) AS BIGINT),
       CAST(coalesce(correct, 0) AS BIGINT), CAST(coalesce(attempted, 0) - coalesce(correct, 0) AS BIGINT),
       CAST(coalesce(correct, 0) AS DOUBLE) * 100 / greatest(coalesce(total, 0), 1),
       CAST(coalesce(correct, 0) AS DOUBLE) * 100 / greatest(coalesce(attempted, 0), 1),
       coalesce(sess.s.time_taken, 0), coalesce(sess.s.restart, 0), coalesce(sess.s.browser, 0)
FROM r2 JOIN g ON g.sitting_id = r2.sitting_id
LEFT JOIN score ON score.sitting_id = r2.sitting_id AND score.email = r2.email
LEFT JOIN sess ON sess.sitting_id = r2.sitting_id AND sess.email = r2.email
"""
