"""Validators: each row gets the first rule it breaks, in a fixed order.

Rules that look at a list (a question's options, a test's pools) are
evaluated per element with a window over a small group (one question or
one test), then the first failing element is picked with ``min`` over a
struct that leads with the element's id - an ordinary partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions.text import is_valid_email, slug
from examlake.operators.catalog import bank_sizes


def validate_questions(questions: DataFrame, question_options: DataFrame) -> DataFrame:
    """One row per question: valid, the first failing rule and the option
    that broke it.

    Rules in order: an 'images' question needs an image URL; then, option by
    option in id order, an 'images' option needs a URL and any other option
    must not repeat the value of an earlier one of these (exact comparison); last,
    exactly one option is marked correct.
    """
    text = F.col("type") != "images"
    same_value = Window.partitionBy("ques_id", "value")
    opts = (question_options
            .select("id", "ques_id", "type", "value", "image_url", "is_correct")
            .withColumn("first_with_value", F.min(F.when(text, F.col("id"))).over(same_value))
            .withColumn("fail", F.when((F.col("type") == "images") & (F.col("image_url") == ""),
                                       "option_image_missing")
                        .when((F.col("type") != "images") & (F.col("first_with_value") < F.col("id")),
                              "duplicate_value")))
    per_question = opts.groupBy("ques_id").agg(
        F.min(F.when(F.col("fail").isNotNull(), F.struct("id", "fail"))).alias("first_fail"),
        F.count_if(F.col("is_correct")).alias("correct"))
    q = questions.select(F.col("id").alias("question_id"), "type", "image_url")
    joined = q.join(per_question.withColumnRenamed("ques_id", "question_id"), on="question_id", how="left")
    question_rule = (F.col("type") == "images") & (F.col("image_url") == "")
    reason = (F.when(question_rule, "question_image_missing")
              .when(F.col("first_fail").isNotNull(), F.col("first_fail.fail"))
              .when(F.coalesce(F.col("correct"), F.lit(0)) != 1, "correct_count"))
    option_id = F.when(~question_rule, F.col("first_fail.id"))
    return (joined.select("question_id", reason.alias("reason"), option_id.alias("option_id"))
            .select("question_id", F.col("reason").isNull().alias("valid"), "reason", "option_id"))


def clean_emails(rosters: DataFrame) -> DataFrame:
    """Every roster row with its lower-cased address and an outcome: 'blank', 'invalid',
    'repeated' (all but the first row of an address in its sitting) or 'ok'.

    Outer spaces are not removed first, so an address with any is invalid.
    """
    rows = rosters.select("sitting_id", "user_email", F.lower("user_email").alias("email"), "created_at")
    place = F.row_number().over(Window.partitionBy("sitting_id", "email").orderBy("created_at", "user_email"))
    outcome = (F.when(F.coalesce(F.col("email"), F.lit("")) == "", "blank").when(~is_valid_email(F.col("email")), "invalid")
               .when(F.col("_place") > 1, "repeated").otherwise("ok"))
    return rows.withColumn("_place", place).select("sitting_id", "user_email", "email", outcome.alias("outcome"))


def validate_tests(tests: DataFrame, test_pools: DataFrame, pools: DataFrame,
                   questions: DataFrame) -> DataFrame:
    """One row per test: the first failing rule over its pool rows (in id
    order: pool missing, bank smaller than the quota, pool listed earlier),
    then 'empty_slug' when the name has no ASCII letter or digit."""
    known = pools.select(F.col("id").alias("pool_id"), F.lit(True).alias("known"))
    same_pool = Window.partitionBy("test_id", "pool_id")
    rows = (test_pools.select("id", "test_id", "pool_id", "no_of_questions")
            .join(known, on="pool_id", how="left")
            .join(bank_sizes(questions), on="pool_id", how="left")
            .withColumn("first_listing", F.min("id").over(same_pool))
            .withColumn("fail", F.when(F.col("known").isNull(), "pool_missing")
                        .when(F.coalesce(F.col("bank_size"), F.lit(0)) < F.col("no_of_questions"),
                              "pool_too_small")
                        .when(F.col("first_listing") < F.col("id"), "pool_repeated")))
    per_test = rows.groupBy("test_id").agg(
        F.min(F.when(F.col("fail").isNotNull(), F.struct("id", "fail", "pool_id"))).alias("first_fail"))
    t = tests.select(F.col("id").alias("test_id"), "name")
    joined = t.join(per_test, on="test_id", how="left")
    reason = F.coalesce(F.col("first_fail.fail"), F.when(slug(F.col("name")) == "", F.lit("empty_slug")))
    return joined.select("test_id", reason.isNull().alias("valid"), reason.alias("reason"),
                         F.col("first_fail.pool_id").alias("pool_id"))


def slug_keys(pools: DataFrame, tests: DataFrame, colleges: DataFrame) -> DataFrame:
    """Slug of each pool, test and college (name + '-' + location) with
    flags for empty slugs, slugs shared within a kind, and ids that differ
    from their slug."""
    keyed = (pools.select(F.lit("pool").alias("kind"), "id", slug(F.col("name")).alias("slug"))
             .unionByName(tests.select(F.lit("test").alias("kind"), "id", slug(F.col("name")).alias("slug")))
             .unionByName(colleges.select(F.lit("college").alias("kind"), "id",
                                          slug(F.concat_ws("-", "name", "location")).alias("slug"))))
    per_slug = Window.partitionBy("kind", "slug")
    return keyed.select(
        "kind", "id", "slug", (F.col("slug") == "").alias("empty"),
        ((F.col("slug") != "") & (F.count(F.lit(1)).over(per_slug) > 1)).alias("collides"),
        (F.col("slug") == F.col("id")).alias("matches_id"))


VALIDATE_QUESTIONS_SQL = """
WITH o AS (
  SELECT id, ques_id, is_correct,
         CASE WHEN type = 'images' AND image_url = '' THEN 'option_image_missing'
              WHEN type <> 'images' AND min(id) FILTER (WHERE type <> 'images') OVER (PARTITION BY ques_id, value) < id
                THEN 'duplicate_value' END AS fail
  FROM question_options),
per AS (
  SELECT ques_id, min(CASE WHEN fail IS NOT NULL THEN id END) AS fail_id,
         arg_min(fail, CASE WHEN fail IS NOT NULL THEN id END) AS fail_reason,
         count(*) FILTER (WHERE is_correct) AS correct
  FROM o GROUP BY ques_id),
r AS (
  SELECT q.id AS question_id,
         CASE WHEN q.type = 'images' AND q.image_url = '' THEN 'question_image_missing'
              WHEN per.fail_id IS NOT NULL THEN per.fail_reason
              WHEN coalesce(per.correct, 0) <> 1 THEN 'correct_count' END AS reason,
         CASE WHEN NOT (q.type = 'images' AND q.image_url = '') THEN per.fail_id END AS option_id
  FROM questions q LEFT JOIN per ON per.ques_id = q.id)
SELECT question_id, reason IS NULL AS valid, reason, option_id FROM r
"""

VALIDATE_TESTS_SQL = """
WITH bank AS (SELECT pool_id, count(*) AS n FROM questions GROUP BY pool_id),
rows AS (
  SELECT tp.id, tp.test_id, tp.pool_id,
         CASE WHEN p.id IS NULL THEN 'pool_missing'
              WHEN coalesce(bank.n, 0) < tp.no_of_questions THEN 'pool_too_small'
              WHEN min(tp.id) OVER (PARTITION BY tp.test_id, tp.pool_id) < tp.id THEN 'pool_repeated'
         END AS fail
  FROM test_pools tp LEFT JOIN pools p ON p.id = tp.pool_id LEFT JOIN bank ON bank.pool_id = tp.pool_id),
first AS (
  SELECT test_id, arg_min(fail, id) AS fail, arg_min(pool_id, id) AS pool_id
  FROM rows WHERE fail IS NOT NULL GROUP BY test_id),
r AS (
  SELECT t.id AS test_id,
         coalesce(f.fail, CASE WHEN NOT regexp_matches(t.name, '[A-Za-z0-9]') THEN 'empty_slug' END) AS reason,
         f.pool_id
  FROM tests t LEFT JOIN first f ON f.test_id = t.id)
SELECT test_id, reason IS NULL AS valid, reason, pool_id FROM r
"""

SLUG_KEYS_SQL = """
WITH k AS (
  SELECT 'pool' AS kind, id, name AS src FROM pools
  UNION ALL SELECT 'test', id, name FROM tests
  UNION ALL SELECT 'college', id, name || '-' || location FROM colleges),
s AS (
  SELECT kind, id,
         lower(regexp_replace(regexp_replace(src, '[^A-Za-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g')) AS slug
  FROM k)
SELECT kind, id, slug, slug = '' AS empty,
       slug <> '' AND count(*) OVER (PARTITION BY kind, slug) > 1 AS collides,
       slug = id AS matches_id
FROM s
"""
