"""Catalog views: pools, tests, questions, colleges, jobs and their details.

All are joins of a small dimension with a pre-aggregated fact: the fact side
is reduced with a partial (map-side) aggregate before the shuffle, so the
join only sees one row per key; Spark broadcasts that side when its
statistics are under the broadcast threshold and sort-merges otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions.ordering import page_of, positions


def bank_sizes(questions: DataFrame) -> DataFrame:
    """Number of questions per pool_id (pool_id, bank_size)."""
    return questions.groupBy("pool_id").agg(F.count(F.lit(1)).alias("bank_size"))


def pool_list(pools: DataFrame, questions: DataFrame) -> DataFrame:
    """Every pool with the number of questions that name it, zero included."""
    counts = bank_sizes(questions)
    return (pools.select(F.col("id").alias("pool_id"), "name", "date")
            .join(counts, on="pool_id", how="left")
            .select("pool_id", "name", "date",
                    F.coalesce(F.col("bank_size"), F.lit(0)).cast("bigint").alias("questions")))


def test_list(tests: DataFrame, test_pools: DataFrame, pools: DataFrame) -> DataFrame:
    """Tests with whole minutes, summed quota and the names of their pools.

    The quota sum counts pool rows whose pool no longer exists; the name list
    only holds existing pools, one entry per pool row, ordered by pool id and
    then by the pool row's id.  Newest update first.
    """
    names = pools.select(F.col("id").alias("pool_id"), F.col("name").alias("pool_name"))
    rows = (test_pools.select("test_id", "pool_id", F.col("id").alias("row_id"), "no_of_questions")
            .join(names, on="pool_id", how="left"))
    per_test = rows.groupBy("test_id").agg(
        F.sum("no_of_questions").alias("total_questions"),
        F.sort_array(F.collect_list(
            F.when(F.col("pool_name").isNotNull(), F.struct("pool_id", "row_id", "pool_name"))))
        .alias("named"))
    return (tests.select(F.col("id").alias("test_id"), "name", "duration", "updated_at")
            .join(per_test, on="test_id", how="left")
            .select("test_id", "name",
                    F.expr("duration div 60").cast("bigint").alias("minutes"),
                    F.coalesce(F.col("total_questions"), F.lit(0)).cast("bigint").alias("total_questions"),
                    F.coalesce(F.transform("named", lambda s: s["pool_name"]),
                               F.array().cast("array<string>")).alias("pool_names"),
                    "updated_at")
            .orderBy(F.col("updated_at").desc(), F.col("test_id")))


_OPTION = "struct<option_id:bigint,value:string,type:string,is_correct:boolean,image_url:string>"


def options_by_question(question_options: DataFrame) -> DataFrame:
    """(ques_id, options): each question's options as a list ordered by id."""
    return (question_options.groupBy("ques_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("id").alias("option_id"), "value", "type", "is_correct", "image_url")))
        .alias("options")))


def question_details(questions: DataFrame, question_options: DataFrame) -> DataFrame:
    """Every question with its nested, id-ordered list of options."""
    opts = options_by_question(question_options)
    return (questions.select(F.col("id").alias("question_id"), "pool_id", "title", "type",
                             "image_url", "answer_id")
            .join(opts.withColumnRenamed("ques_id", "question_id"), on="question_id", how="left")
            .withColumn("options", F.coalesce(F.col("options"), F.array().cast(f"array<{_OPTION}>"))))


def test_details(tests: DataFrame, test_pools: DataFrame, pools: DataFrame,
                 questions: DataFrame) -> DataFrame:
    """One row per configured pool of each test, with the pool's name and
    bank size; a test without pool rows still gets one row."""
    tp = test_pools.select("test_id", F.col("id").alias("test_pool_id"), "pool_id",
                           F.col("no_of_questions").alias("quota"))
    t = tests.select(F.col("id").alias("test_id"), F.col("name").alias("test_name"), "duration")
    rows = (t.join(tp, on="test_id", how="left")
            .join(pools.select(F.col("id").alias("pool_id"), F.col("name").alias("pool_name")),
                  on="pool_id", how="left")
            .join(bank_sizes(questions), on="pool_id", how="left"))
    totals = tp.groupBy("test_id").agg(F.sum("quota").alias("total_questions"))
    has_row = F.col("test_pool_id").isNotNull()
    return (rows.join(totals, on="test_id", how="left")
            .select("test_id", "test_name",
                    F.expr("duration div 60").cast("bigint").alias("minutes"),
                    F.coalesce(F.col("total_questions"), F.lit(0)).cast("bigint").alias("total_questions"),
                    "test_pool_id", "pool_id",
                    F.when(has_row, F.coalesce(F.col("pool_name"), F.lit(""))).alias("pool_name"),
                    "quota",
                    F.when(has_row, F.coalesce(F.col("bank_size"), F.lit(0))).cast("bigint")
                    .alias("bank_size")))


def search_colleges(colleges: DataFrame, text: str = "institute TECH", page_size: int = 10) -> DataFrame:
    """Colleges whose name contains every space-separated word of ``text``,
    ignoring case; '%' and '_' in a word act as LIKE wildcards.  Numbered by
    name (binary order, ties by id) with their page and the match count.

    The words are passed to Spark as literals, never spliced into SQL.
    """
    tokens = [t for t in text.split(" ") if t != ""]
    cond = F.lit(True)
    for tok in tokens:
        cond = cond & F.col("name").ilike(f"%{tok}%")
    found = colleges.where(cond).select(F.col("id").alias("college_id"), "name", "location")
    numbered = positions(found, [F.col("name").asc(), F.col("college_id").asc()],
                         size_name="matches")
    return (numbered.select("college_id", "name", "location", "position",
                    page_of(F.col("position"), page_size).alias("page"), "matches"))


def jobs_by_team(job_teams: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every team, even one without jobs, with its postings (id, name,
    summary, location, skills) ordered by job id."""
    listed = jobs.groupBy("team_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("id").alias("job_id"), "name", "summary", "location",
        F.coalesce(F.col("skills"), F.array().cast("array<string>")).alias("skills"))))
        .alias("jobs"))
    empty = "array<struct<job_id:string,name:string,summary:string,location:string,skills:array<string>>>"
    return (job_teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_name"),
                             "description")
            .join(listed, on="team_id", how="left")
            .withColumn("jobs", F.coalesce(F.col("jobs"), F.array().cast(empty)))
            .withColumn("job_count", F.size("jobs").cast("bigint")))


def job_details(jobs: DataFrame, job_teams: DataFrame) -> DataFrame:
    """Each posting with body and skills, and the team's current name (not
    the copy stored on the job row); blank when the team is gone."""
    teams = job_teams.select(F.col("id").alias("team_id"), F.col("name").alias("current_team_name"))
    return (jobs.join(teams, on="team_id", how="left")
            .select(F.col("id").alias("job_id"), "name", "summary", "location", "body", "team_id",
                    F.coalesce(F.col("current_team_name"), F.lit("")).alias("team_name"),
                    F.coalesce(F.col("skills"), F.array().cast("array<string>")).alias("skills")))


# Reference SQL (DuckDB dialect) stating what the catalog views return, used
# by the test suite to cross-check the DataFrame plans.

POOL_LIST_SQL = """
SELECT p.id AS pool_id, p.name, p.date, CAST(coalesce(q.n, 0) AS BIGINT) AS questions
FROM pools p LEFT JOIN (SELECT pool_id, count(*) AS n FROM questions GROUP BY pool_id) q
  ON q.pool_id = p.id
"""

TEST_LIST_SQL = """
SELECT t.id AS test_id, t.name, CAST(t.duration // 60 AS BIGINT) AS minutes,
       CAST(coalesce((SELECT sum(no_of_questions) FROM test_pools tp WHERE tp.test_id = t.id), 0) AS BIGINT)
         AS total_questions,
       coalesce((SELECT list(p.name ORDER BY tp.pool_id, tp.id)
                 FROM test_pools tp JOIN pools p ON p.id = tp.pool_id WHERE tp.test_id = t.id),
                []::VARCHAR[]) AS pool_names,
       t.updated_at
FROM tests t
"""

QUESTION_DETAILS_SQL = """
SELECT q.id AS question_id, q.pool_id, q.title, q.type, q.image_url, q.answer_id,
       coalesce((SELECT list({'option_id': o.id, 'value': o.value, 'type': o.type,
                              'is_correct': o.is_correct, 'image_url': o.image_url} ORDER BY o.id)
                 FROM question_options o WHERE o.ques_id = q.id), []) AS options
FROM questions q
"""

TEST_DETAILS_SQL = """
WITH bank AS (SELECT pool_id, count(*) AS n FROM questions GROUP BY pool_id),
     tot AS (SELECT test_id, sum(no_of_questions) AS s FROM test_pools GROUP BY test_id)
SELECT t.id AS test_id, t.name AS test_name, CAST(t.duration // 60 AS BIGINT) AS minutes,
       CAST(coalesce(tot.s, 0) AS BIGINT) AS total_questions, tp.id AS test_pool_id, tp.pool_id,
       CASE WHEN tp.id IS NOT NULL THEN coalesce(p.name, '') END AS pool_name,
       tp.no_of_questions AS quota,
       CAST(CASE WHEN tp.id IS NOT NULL THEN coalesce(bank.n, 0) END AS BIGINT) AS bank_size
FROM tests t LEFT JOIN test_pools tp ON tp.test_id = t.id
LEFT JOIN pools p ON p.id = tp.pool_id
LEFT JOIN bank ON bank.pool_id = tp.pool_id
LEFT JOIN tot ON tot.test_id = t.id
"""

SEARCH_COLLEGES_SQL = """
WITH m AS (SELECT id, name, location FROM colleges
           WHERE name ILIKE '%institute%' AND name ILIKE '%TECH%')
SELECT id AS college_id, name, location,
       CAST(row_number() OVER (ORDER BY name COLLATE "C", id COLLATE "C") AS INTEGER) AS position,
       CAST(ceil(row_number() OVER (ORDER BY name COLLATE "C", id COLLATE "C") / 10) AS INTEGER) AS page,
       CAST(count(*) OVER () AS BIGINT) AS matches
FROM m
"""
