"""Batch change sets: inserts, upserts, enrolments and sitting edits.

A request of the original service changed one record; here a batch of
requests is one DataFrame with a ``row`` column (its order).  Each function
returns the report (one row per request with its outcome) and the next
state of the tables it changes, computed with anti joins and unions - the
caller writes them to new locations.  New ids continue after the current
maximum in request order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions.ordering import positions
from examlake.functions.text import is_integer_text, slug, strip_space
from examlake.operators.catalog import bank_sizes
from examlake.operators.scoring import roster

OK = "ok"


def _max_id(df: DataFrame) -> int:
    """Current largest id of a table (a single scalar)."""
    return int(df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])


def claim_slugs(batch: DataFrame, source: Column, existing: DataFrame, failed: Column | None = None) -> DataFrame:
    """Add ``id`` = slug of ``source`` and ``claim``: 'empty_slug', 'taken'
    (an existing row or an earlier request has it) or null.  Requests that
    ``failed`` another check claim nothing."""
    keyed = batch.withColumn("id", slug(source))
    first = Window.partitionBy("id").orderBy(F.lit(False) if failed is None else failed, "row")
    keyed = (keyed.withColumn("_n", F.row_number().over(first))
             .join(existing.select("id").distinct().withColumn("_exists", F.lit(True)), on="id", how="left"))
    claim = (F.when(F.col("id") == "", "empty_slug")
             .when(F.col("_exists").isNotNull() | (F.col("_n") > 1), "taken"))
    return keyed.withColumn("claim", claim).drop("_n", "_exists")


def _stamp(df: DataFrame) -> DataFrame:
    ts = F.current_timestamp()
    return df.withColumn("created_at", ts).withColumn("updated_at", ts)


def insert_pools(pools: DataFrame, batch: DataFrame, as_of: int) -> dict[str, DataFrame]:
    """Add pools (``row``, ``name``) under the slug of their name."""
    claimed = claim_slugs(batch, F.col("name"), pools)
    report = claimed.select("row", "id", "name", F.coalesce("claim", F.lit(OK)).alias("outcome"))
    new = _stamp(report.where(F.col("outcome") == OK).select("id", "name", F.lit(as_of).cast("bigint").alias("date")))
    return {"report": report, "pools": pools.unionByName(new)}


def insert_colleges(colleges: DataFrame, batch: DataFrame) -> dict[str, DataFrame]:
    """Add colleges (``row``, ``name``, ``location``) under the slug of
    name + '-' + location."""
    claimed = claim_slugs(batch, F.concat_ws("-", "name", "location"), colleges)
    report = claimed.select("row", "id", "name", F.coalesce("claim", F.lit(OK)).alias("outcome"))
    new = _stamp(claimed.where(F.col("claim").isNull()).select("id", "name", "location"))
    return {"report": report, "colleges": colleges.unionByName(new)}


def insert_teams(job_teams: DataFrame, batch: DataFrame) -> dict[str, DataFrame]:
    """Add job teams (``row``, ``name``, ``description``)."""
    claimed = claim_slugs(batch, F.col("name"), job_teams)
    report = claimed.select("row", "id", "name", F.coalesce("claim", F.lit(OK)).alias("outcome"))
    new = _stamp(claimed.where(F.col("claim").isNull()).select("id", "name", "description"))
    return {"report": report, "job_teams": job_teams.unionByName(new)}


def insert_jobs(jobs: DataFrame, job_teams: DataFrame, batch: DataFrame) -> dict[str, DataFrame]:
    """Add postings (``row``, name, summary, location, body, team_id,
    team_name, skills); the team must exist."""
    teams = job_teams.select(F.col("id").alias("team_id")).distinct().withColumn("_team", F.lit(True))
    claimed = claim_slugs(batch.join(teams, on="team_id", how="left"), F.col("name"), jobs, F.col("_team").isNull())
    outcome = F.when(F.col("_team").isNull(), "team_missing").when(F.col("claim").isNotNull(), F.col("claim")) \
        .otherwise(OK)
    claimed = claimed.withColumn("outcome", outcome)
    report = claimed.select("row", "id", "name", "outcome")
    new = _stamp(claimed.where(F.col("outcome") == OK).select(
        "id", "name", "summary", "location", "body", "team_id", "team_name",
        F.coalesce("skills", F.array().cast("array<string>")).alias("skills")))
    return {"report": report, "jobs": jobs.unionByName(new)}


def insert_tests(tests: DataFrame, test_pools: DataFrame, pools: DataFrame, questions: DataFrame,
                 batch: DataFrame, as_of: int) -> dict[str, DataFrame]:
    """Add tests (``row``, ``name``, ``duration`` in minutes as text,
    ``pools`` array<struct<poolId, noOfQuestions>>).

    Checks in order: pool by pool, the pool exists, its bank holds the
    quota and it is not listed twice; then the name has a usable slug; then
    the duration is an integer; then the slug is free.  A test is stored
    with the duration in seconds and fans out to one pool row per entry.
    """
    entries = batch.select("row", F.posexplode("pools").alias("pos", "p")).select(
        "row", "pos", F.col("p.poolId").alias("pool_id"), F.col("p.noOfQuestions").alias("quota"))
    known = pools.select(F.col("id").alias("pool_id")).withColumn("_known", F.lit(True))
    same = Window.partitionBy("row", "pool_id")
    checked = (entries.join(known, on="pool_id", how="left").join(bank_sizes(questions), on="pool_id", how="left")
               .withColumn("_first", F.min("pos").over(same))
               .withColumn("fail", F.when(F.col("_known").isNull(), "pool_missing")
                           .when(F.coalesce("bank_size", F.lit(0)) < F.col("quota"), "pool_too_small")
                           .when(F.col("_first") < F.col("pos"), "pool_repeated")))
    first_fail = checked.groupBy("row").agg(
        F.min(F.when(F.col("fail").isNotNull(), F.struct("pos", "fail"))).alias("ff"))
    failed = F.col("ff").isNotNull() | ~is_integer_text(F.col("duration"))
    claimed = claim_slugs(batch.join(first_fail, on="row", how="left"), F.col("name"), tests, failed)
    outcome = (F.coalesce(F.col("ff.fail"),
                          F.when(F.col("id") == "", "empty_slug"),
                          F.when(~is_integer_text(F.col("duration")), "bad_duration"),
                          F.col("claim"), F.lit(OK)))
    claimed = claimed.withColumn("outcome", outcome)
    report = claimed.select("row", "id", "name", "outcome")
    good = claimed.where(F.col("outcome") == OK)
    new_tests = _stamp(good.select("id", "name", F.lit(as_of).cast("bigint").alias("date"),
                                   (F.col("duration").cast("bigint") * 60).alias("duration")))
    fan = (checked.join(good.select("row", F.col("id").alias("test_id")), on="row")
           .select("row", "pos", "test_id", "pool_id", F.col("quota").cast("int").alias("no_of_questions")))
    base = _max_id(test_pools)
    fan = positions(fan, [F.col("row").asc(), F.col("pos").asc()], name="ordinal")
    new_rows = _stamp(fan.select((F.lit(base) + F.col("ordinal")).alias("id"), "test_id", "pool_id",
                                 "no_of_questions"))
    return {"report": report, "tests": tests.unionByName(new_tests),
            "test_pools": test_pools.unionByName(new_rows)}


# -- questions --------------------------------------------------------------

def option_failure(options: Column) -> Column:
    """First failing option of an options array as struct(pos, reason):
    an 'images' option without URL, or another option repeating the value
    of an earlier option; null when none fails."""
    indexed = F.transform(options, lambda o, i: F.struct(i.alias("pos"), o.alias("o")))

    def fails(e):
        o = e["o"]
        earlier = F.slice(options, 1, e["pos"])
        dup = F.exists(earlier, lambda p: (p["value"] == o["value"]) & (p["type"] != "images")) & (e["pos"] > 0)
        return (F.when((o["type"] == "images") & (F.coalesce(o["image_url"], F.lit("")) == ""),
                       "option_image_missing")
                .when((o["type"] != "images") & dup, "duplicate_value"))
    failing = F.filter(F.transform(indexed, lambda e: F.struct(e["pos"].alias("pos"), fails(e).alias("reason"))),
                       lambda r: r["reason"].isNotNull())
    return F.get(failing, 0)


def question_failure(q_type: Column, image_url: Column, options: Column) -> Column:
    """First failing rule of a question with nested options, or null."""
    correct = F.size(F.filter(options, lambda o: F.coalesce(o["is_correct"], F.lit(False))))
    return (F.when((q_type == "images") & (F.coalesce(image_url, F.lit("")) == ""), "question_image_missing")
            .when(option_failure(options).isNotNull(), option_failure(options)["reason"])
            .when(correct != 1, "correct_count"))


def _last_edit_wins(checked: DataFrame, key: str) -> DataFrame:
    """Mark accepted edits that a later accepted edit of the same row replaces."""
    later = Window.partitionBy(F.coalesce(F.col(key), -F.col("row").cast("bigint")), F.col(key).isNull(), "outcome")
    return checked.withColumn("_last", F.max("row").over(later)).withColumn("outcome", F.when(
        (F.col("outcome") == OK) & (F.col("row") < F.col("_last")), "superseded").otherwise(F.col("outcome"))).drop("_last")


def upsert_questions(questions: DataFrame, question_options: DataFrame, pools: DataFrame,
                     batch: DataFrame) -> dict[str, DataFrame]:
    """Add or edit questions.

    ``batch``: row, question_id (null to add), pool_id, title, type,
    image_url, options array<struct<value, type, image_url, is_correct>>.
    A request is checked like an interactive edit (image links, distinct
    option values, exactly one correct option); an edit must name an
    existing question of that pool, an add an existing pool.  Accepted
    requests replace all options of the question with fresh ids, and
    ``answer_id`` points at the new correct option.  Answers already dealt
    keep the key they were dealt with.  Of several good edits of one question
    the last wins; the others are reported as 'superseded'.
    """
    known_pool = pools.select(F.col("id").alias("pool_id")).withColumn("_pool", F.lit(True))
    current = questions.select(F.col("id").alias("question_id"), "pool_id").withColumn("_exists", F.lit(True))
    b = (batch.join(known_pool, on="pool_id", how="left")
         .join(current, on=["question_id", "pool_id"], how="left"))
    is_edit = F.col("question_id").isNotNull()
    outcome = F.coalesce(
        F.when(is_edit & F.col("_exists").isNull(), "no_question"),
        F.when(~is_edit & F.col("_pool").isNull(), "pool_missing"),
        question_failure(F.col("type"), F.col("image_url"), F.col("options")),
        F.lit(OK))
    b = _last_edit_wins(b.withColumn("outcome", outcome), "question_id")
    accepted = b.where(F.col("outcome") == OK)
    q_base, o_base = _max_id(questions), _max_id(question_options)
    adds = positions(accepted.where(F.col("question_id").isNull()), [F.col("row").asc()], name="ordinal")
    ids = (adds.select("row", (F.lit(q_base) + F.col("ordinal")).alias("new_id"))
           .unionByName(accepted.where(F.col("question_id").isNotNull())
                        .select("row", F.col("question_id").alias("new_id"))))
    accepted = accepted.join(ids, on="row")
    opts = accepted.select("row", "new_id", F.posexplode("options").alias("k", "o"))
    opts = positions(opts, [F.col("row").asc(), F.col("k").asc()], name="ordinal")
    new_opts = _stamp(opts.select(
        (F.lit(o_base) + F.col("ordinal")).alias("id"), F.col("o.type").alias("type"),
        F.col("new_id").alias("ques_id"), F.col("o.value").alias("value"),
        F.coalesce(F.col("o.is_correct"), F.lit(False)).alias("is_correct"),
        F.coalesce(F.col("o.image_url"), F.lit("")).alias("image_url")))
    keys = new_opts.where("is_correct").select(F.col("ques_id").alias("new_id"), F.col("id").alias("answer_id"))
    new_q = (accepted.join(keys, on="new_id", how="left")
             .select(F.col("new_id").alias("id"), "title", "type", "pool_id",
                     F.coalesce("answer_id", F.lit(0).cast("bigint")).alias("answer_id"),
                     F.coalesce("image_url", F.lit("")).alias("image_url")))
    new_q = _stamp(new_q)
    touched = accepted.select(F.col("new_id").alias("id"))
    next_questions = questions.join(touched, on="id", how="left_anti").unionByName(new_q)
    next_options = (question_options.join(touched.withColumnRenamed("id", "ques_id"), on="ques_id", how="left_anti")
                    .unionByName(new_opts))
    report = (b.join(accepted.select("row", "new_id"), on="row", how="left")
              .join(new_q.select(F.col("id").alias("new_id"), "answer_id"), on="new_id", how="left")
              .select("row", F.col("new_id").alias("question_id"), "pool_id",
                      F.when(F.col("question_id").isNull(), "add").otherwise("edit").alias("action"),
                      "outcome", "answer_id"))
    return {"report": report, "questions": next_questions, "question_options": next_options}


# -- sittings and rosters -----------------------------------------------------

SITTING_TYPES = ["open", "college"]


def validate_sittings(batch: DataFrame, tests: DataFrame, colleges: DataFrame) -> DataFrame:
    """Check sitting requests (type, name, test_id, start, end, college_id as
    text): type 'open' clears the college, 'college' needs an existing one,
    other types fail; the test exists; start and end are integers; start <=
    end.  Adds ``reason`` (null when valid) and typed start_time/end_time."""
    t = tests.select(F.col("id").alias("test_id")).distinct().withColumn("_test", F.lit(True))
    c = colleges.select(F.col("id").alias("college_id")).distinct().withColumn("_college", F.lit(True))
    b = batch.join(t, on="test_id", how="left").join(c, on="college_id", how="left")
    start_ok, end_ok = is_integer_text(F.col("start")), is_integer_text(F.col("end"))
    start_v = F.when(start_ok, F.col("start").cast("bigint"))
    end_v = F.when(end_ok, F.col("end").cast("bigint"))
    reason = (F.when(~F.col("type").isin(SITTING_TYPES), "bad_type")
              .when((F.col("type") == "college") & F.col("_college").isNull(), "college_missing")
              .when(F.col("_test").isNull(), "test_missing")
              .when(~start_ok | ~end_ok, "bad_time")
              .when(start_v > end_v, "start_after_end"))
    return (b.withColumn("reason", reason)
            .withColumn("college_id", F.when(F.col("type") == "open", F.lit("")).otherwise(F.col("college_id")))
            .withColumn("start_time", start_v).withColumn("end_time", end_v)
            .drop("_test", "_college"))


def upsert_sittings(sittings: DataFrame, batch: DataFrame, tests: DataFrame, colleges: DataFrame) -> dict[str, DataFrame]:
    """Add sittings (``sitting_id`` null) or replace existing ones after
    ``validate_sittings``; a name used by another sitting is rejected.  Of several
    good edits of one sitting the last wins; among the rest the first request for
    a name gets it."""
    v = validate_sittings(batch, tests, colleges)
    owners = sittings.groupBy("name").agg(F.min("id").alias("_first"), F.max("id").alias("_last_owner"))
    exists = sittings.select(F.col("id").alias("sitting_id")).withColumn("_exists", F.lit(True))
    v = v.join(owners, on="name", how="left").join(exists, on="sitting_id", how="left")
    others = F.col("_first").isNotNull() & (F.col("sitting_id").isNull() | (F.col("_first") != F.col("sitting_id"))
                                            | (F.col("_last_owner") != F.col("sitting_id")))
    outcome = F.coalesce(F.col("reason"),
                         F.when(F.col("sitting_id").isNotNull() & F.col("_exists").isNull(), "no_sitting"),
                         F.when(others, "name_taken"), F.lit(OK))
    v = _last_edit_wins(v.withColumn("outcome", outcome), "sitting_id")
    first = F.min("row").over(Window.partitionBy("name", "outcome"))
    v = v.withColumn("_winner", first).withColumn("outcome", F.when(
        (F.col("outcome") == OK) & (F.col("row") > F.col("_winner")), "name_taken").otherwise(F.col("outcome")))
    good = v.where(F.col("outcome") == OK)
    base = _max_id(sittings)
    adds = positions(good.where(F.col("sitting_id").isNull()), [F.col("row").asc()], name="ordinal")
    ids = (adds.select("row", (F.lit(base) + F.col("ordinal")).alias("id"))
           .unionByName(good.where(F.col("sitting_id").isNotNull()).select("row", F.col("sitting_id").alias("id"))))
    rows = _stamp(good.join(ids, on="row").select(
        "id", "name", "type", "test_id", F.coalesce("college_id", F.lit("")).alias("college_id"),
        "start_time", "end_time", F.coalesce("start_str", F.lit("")).alias("start_str"),
        F.coalesce("end_str", F.lit("")).alias("end_str")))
    next_sittings = sittings.join(rows.select("id"), on="id", how="left_anti").unionByName(rows)
    report = v.join(ids, on="row", how="left").select("row", "id", "name", "outcome")
    return {"report": report, "sittings": next_sittings}


def enroll_candidates(rosters: DataFrame, sittings: DataFrame, batch: DataFrame) -> dict[str, DataFrame]:
    """Enrol (``row``, ``sitting_id``, ``email``): the email is trimmed and
    lower-cased; the sitting must exist; an enrolment already present (or
    earlier in the batch) is rejected.  No format check on this path."""
    b = batch.withColumn("email", F.lower(strip_space(F.col("email"))))
    d = sittings.select(F.col("id").alias("sitting_id")).withColumn("_sitting", F.lit(True))
    have = roster(rosters).withColumn("_have", F.lit(True))
    b = (b.join(d, on="sitting_id", how="left").join(have, on=["sitting_id", "email"], how="left")
         .withColumn("_n", F.row_number().over(Window.partitionBy("sitting_id", "email").orderBy("row"))))
    outcome = (F.when(F.col("_sitting").isNull(), "sitting_missing")
               .when(F.col("_have").isNotNull() | (F.col("_n") > 1), "duplicate").otherwise(OK))
    b = b.withColumn("outcome", outcome)
    new = _stamp(b.where(F.col("outcome") == OK).select("sitting_id", F.col("email").alias("user_email")))
    return {"report": b.select("row", "sitting_id", "email", "outcome"), "rosters": rosters.unionByName(new)}


# -- erasure ----------------------------------------------------------------

CANDIDATE_TABLES = ["rosters", "user_sessions", "answers", "results", "pool_analytical", "sitting_analytical"]


def remove_candidates(requests: DataFrame, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Erase candidates from every candidate-level table.

    ``requests`` has scope ('enrolment', 'roster' or 'email'), sitting_id and
    email: one enrolment, a whole sitting's roster, or an address everywhere.
    ``tables`` maps the names in CANDIDATE_TABLES to DataFrames; each is
    returned without the erased rows (the roster's email column is
    ``user_email``).  Emails are compared trimmed and lower-cased.
    """
    req = requests.withColumn("email", F.lower(strip_space(F.col("email"))))
    pairs = req.where(F.col("scope") == "enrolment").select("sitting_id", "email").distinct()
    sittings = req.where(F.col("scope") == "roster").select("sitting_id").distinct()
    emails = req.where(F.col("scope") == "email").select("email").distinct()
    out = {}
    for name in CANDIDATE_TABLES:
        if name not in tables:
            continue
        df = tables[name]
        col = "user_email" if name == "rosters" else "email"
        keyed = df.withColumn("_email", F.lower(strip_space(F.col(col))))
        keyed = (keyed.join(pairs.withColumnRenamed("email", "_email"), on=["sitting_id", "_email"], how="left_anti")
                 .join(sittings, on="sitting_id", how="left_anti")
                 .join(emails.withColumnRenamed("email", "_email"), on="_email", how="left_anti"))
        out[name] = keyed.select(*df.columns)
    return out
