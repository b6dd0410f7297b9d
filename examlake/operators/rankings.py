"""Rankings, rank trends, top-k lists and candidate pages.

Top-k per group uses ``row_number``/``rank`` with a literal bound, which
Spark plans as a ``WindowGroupLimit`` before the shuffle: each task keeps at
most k rows per group, so a huge group never travels whole.  Paging uses
the skew-safe ``positions`` helper instead of one window per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examlake.functions.metrics import percent, per_each
from examlake.functions.ordering import page_of, positions
from examlake.operators.rollups import answer_mix, entity_totals
from examlake.operators.scoring import candidate_pool_scores, one_session


def entity_rank(pool_analytical: DataFrame, key: str, by: tuple = ()) -> DataFrame:
    """Rank of each sitting or pool by accuracy over the rollup, descending;
    ties share a rank and leave gaps.  Ranks are taken within bands of a
    tenth of a percent and moved on by the size of the bands above, so no
    task sorts all sittings."""
    acc = pool_analytical.groupBy(*by, key).agg(
        percent(F.sum("pool_total_correct"), F.sum("pool_total_attempted")).alias("accuracy"))
    acc = acc.withColumn("band", F.floor(F.col("accuracy") * 10))
    above = Window.partitionBy(*by).orderBy(F.col("band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bands = acc.groupBy(*by, "band").count().select(
        *by, "band", F.coalesce(F.sum("count").over(above), F.lit(0)).alias("above"))
    within = F.rank().over(Window.partitionBy(*by, "band").orderBy(F.col("accuracy").desc()))
    return (acc.withColumn("ranking", within).join(bands, [*by, "band"])
            .select(*by, key, (F.col("ranking") + F.col("above")).cast("bigint").alias("ranking")))


def sitting_rank(pool_analytical: DataFrame, by: tuple = ()) -> DataFrame:
    return entity_rank(pool_analytical, "sitting_id", by)


def pool_rank(pool_analytical: DataFrame, by: tuple = ()) -> DataFrame:
    return entity_rank(pool_analytical, "pool_id", by)


def rank_trend(rank_snapshots: DataFrame, key: str) -> DataFrame:
    """From the two latest snapshots of each key: 'same' when the ranks are
    equal or there is only one snapshot, 'down' when the latest rank number
    is smaller, else 'up'.  Both ranks are returned."""
    w = Window.partitionBy(key).orderBy(F.col("calculated_at").desc())
    last2 = (rank_snapshots.withColumn("n", F.row_number().over(w)).where(F.col("n") <= 2)
             .groupBy(key).agg(F.max(F.when(F.col("n") == 1, F.col("ranking"))).alias("latest"),
                               F.max(F.when(F.col("n") == 2, F.col("ranking"))).alias("previous")))
    trend = (F.when(F.col("previous").isNull() | (F.col("latest") == F.col("previous")), "same")
             .when(F.col("latest") < F.col("previous"), "down").otherwise("up"))
    return last2.select(key, trend.alias("trend"), "latest", "previous")


def histogram_compare(histogram_snapshots: DataFrame, key: str) -> DataFrame:
    """The two latest histograms of each key, newest first, dated like
    '2 Jan', with the bands headed '0-20%' to '80-100%'."""
    w = Window.partitionBy(key).orderBy(F.col("calculated_at").desc())
    return (histogram_snapshots.withColumn("n", F.row_number().over(w)).where(F.col("n") <= 2)
            .select(key, "n", F.date_format("calculated_at", "d MMM").alias("date"),
                    F.col("twenty").alias("0-20%"), F.col("forty").alias("20-40%"),
                    F.col("sixty").alias("40-60%"), F.col("eighty").alias("60-80%"),
                    F.col("hundred").alias("80-100%")))


def leaderboard(pool_analytical: DataFrame, key: str, names: DataFrame,
                rank_snapshots: DataFrame, avg_time: DataFrame | None = None) -> DataFrame:
    """Per sitting or pool: distinct candidates, attempted and correct per
    candidate, accuracy, percentage, name (blank when gone; for pools the
    id when the name is empty), rank trend and, for sittings, mean time."""
    t = entity_totals(pool_analytical, key)
    out = (t.join(names, on=key, how="left").join(rank_trend(rank_snapshots, key), on=key, how="left")
           .withColumn("trend", F.coalesce(F.col("trend"), F.lit("same"))))
    if key == "pool_id":
        out = out.withColumn("name", F.when(F.col("name").isNull(), F.lit(""))
                             .when(F.col("name") == "", F.col(key)).otherwise(F.col("name")))
    else:
        out = out.withColumn("name", F.coalesce(F.col("name"), F.lit("")))
    cols = [key, "name", "total", "attempted", "correct", "accuracy", "percentage", "trend"]
    if avg_time is not None:
        out = out.join(avg_time, on=key, how="left").withColumn(
            "time_taken", F.coalesce(F.col("time_taken"), F.lit(0.0)))
        cols.append("time_taken")
    return out.select(*cols).orderBy(F.col("accuracy").desc(), F.col(key))


def sitting_leaderboard(pool_analytical, sittings, sitting_rank_snapshots, avg_time):
    names = sittings.select(F.col("id").alias("sitting_id"), "name")
    return leaderboard(pool_analytical, "sitting_id", names, sitting_rank_snapshots, avg_time)


def pool_leaderboard(pool_analytical, pools, pool_rank_snapshots):
    names = pools.select(F.col("id").alias("pool_id"), "name")
    return leaderboard(pool_analytical, "pool_id", names, pool_rank_snapshots)


def sitting_answer_mix(pool_analytical):
    return answer_mix(pool_analytical, "sitting_id")


def pool_answer_mix(pool_analytical):
    return answer_mix(pool_analytical, "pool_id")


def _candidate_totals(pool_analytical: DataFrame, keys: list[str]) -> DataFrame:
    agg = pool_analytical.groupBy(*keys, "email").agg(
        F.sum("pool_total_question").alias("questions"), F.sum("pool_total_attempted").alias("attempted"),
        F.sum("pool_total_correct").alias("correct"))
    return agg.select(*keys, "email", "questions", "attempted", "correct",
                      percent(F.col("correct"), F.col("questions")).alias("percentage"),
                      percent(F.col("correct"), F.col("attempted")).alias("accuracy"))


def sitting_top10(pool_analytical: DataFrame, k: int = 10) -> DataFrame:
    """The k best candidates of each sitting by accuracy (ties broken by
    email), with questions, attempted, correct and percentage."""
    scored = _candidate_totals(pool_analytical, ["sitting_id"])
    w = Window.partitionBy("sitting_id").orderBy(F.col("accuracy").desc(), F.col("email"))
    return scored.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)


def sitting_pool_top10(pool_analytical: DataFrame, sittings: DataFrame, test_pools: DataFrame,
                     pools: DataFrame, k: int = 10) -> DataFrame:
    """The k best candidates per sitting and pool of the sitting's test, by pool
    accuracy; the pool name falls back to its id."""
    layout = (sittings.select(F.col("id").alias("sitting_id"), "test_id")
              .join(test_pools.select("test_id", "pool_id").distinct(), on="test_id")
              .join(pools.select(F.col("id").alias("pool_id"), F.col("name").alias("pool_name")),
                    on="pool_id", how="left")
              .withColumn("pool_name", F.when(F.coalesce(F.col("pool_name"), F.lit("")) == "", F.col("pool_id"))
                          .otherwise(F.col("pool_name"))))
    pa = pool_analytical.join(layout.select("sitting_id", "pool_id"), on=["sitting_id", "pool_id"], how="left_semi")
    w = Window.partitionBy("sitting_id", "pool_id").orderBy(F.col("pool_accuracy").desc(), F.col("email"))
    top = (pa.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)
           .select("sitting_id", "pool_id", "email", F.col("pool_percentage").alias("percentage"),
                   F.col("pool_accuracy").alias("accuracy"), "place"))
    return top.join(layout.select("sitting_id", "pool_id", "pool_name"), on=["sitting_id", "pool_id"])


def sitting_candidates_page(pool_analytical: DataFrame, user_sessions: DataFrame, page: int = 0,
                          page_size: int = 10) -> DataFrame:
    """Candidates of each sitting by accuracy (ties by email), ``page_size`` a
    page (``page`` <= 0 keeps all), with the candidate count, the session's
    time, restarts and switches, and seconds per attempted question."""
    scored = _candidate_totals(pool_analytical, ["sitting_id"])
    numbered = positions(scored, [F.col("accuracy").desc(), F.col("email").asc()], keys=["sitting_id"],
                         size_name="candidates")
    numbered = numbered.withColumn("page", page_of(F.col("position"), page_size))
    if page > 0:
        numbered = numbered.where(F.col("page") == page)
    sess = one_session(user_sessions).select("sitting_id", "email", "time_taken", "restart", "browser")
    out = numbered.join(sess, on=["sitting_id", "email"], how="left")
    return out.select(
        "sitting_id", "email", "questions", "attempted", "correct", "percentage", "accuracy",
        F.coalesce("time_taken", F.lit(0).cast("bigint")).alias("time_taken"),
        F.coalesce("restart", F.lit(0)).alias("restart"), F.coalesce("browser", F.lit(0)).alias("browser"),
        per_each(F.coalesce("time_taken", F.lit(0)), F.col("attempted")).alias("average_time_taken"),
        "position", "page", F.col("candidates").cast("bigint").alias("candidates"))


def pool_candidates_page(pool_analytical: DataFrame, page: int = 0, page_size: int = 10) -> DataFrame:
    """Per pool and candidate, summed across sittings, by accuracy (ties by
    email), ``page_size`` a page, with the candidate count."""
    scored = _candidate_totals(pool_analytical, ["pool_id"])
    numbered = positions(scored, [F.col("accuracy").desc(), F.col("email").asc()], keys=["pool_id"],
                         size_name="candidates")
    numbered = numbered.withColumn("page", page_of(F.col("position"), page_size))
    if page > 0:
        numbered = numbered.where(F.col("page") == page)
    return numbered.withColumn("candidates", F.col("candidates").cast("bigint"))


def _pool_top5(scores: DataFrame, first: str, second: str, k: int) -> DataFrame:
    w = Window.partitionBy("sitting_id", "pool_id").orderBy(F.col(first).desc(), F.col(second).desc())
    return scores.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def pool_top5_live(answers: DataFrame, k: int = 5) -> DataFrame:
    """On live rows, rank <= k per (sitting, pool) by accuracy then
    percentage; ties are kept."""
    s = candidate_pool_scores(answers)
    s = (s.withColumn("accuracy", percent(F.col("correct"), F.col("attempted")))
         .withColumn("percentage", percent(F.col("correct"), F.col("total"))))
    return _pool_top5(s, "accuracy", "percentage", k)


def pool_top5_archived(results: DataFrame, k: int = 5) -> DataFrame:
    """On the archive, rank <= k per (sitting, pool) by percentage then
    accuracy; ties are kept."""
    s = candidate_pool_scores(results)
    s = (s.withColumn("accuracy", percent(F.col("correct"), F.col("attempted")))
         .withColumn("percentage", percent(F.col("correct"), F.col("total"))))
    return _pool_top5(s, "percentage", "accuracy", k)
