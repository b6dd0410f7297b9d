"""Sitting views: details with the college, lists, a candidate's pending and
completed sittings, and invitation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examlake.functions.text import display_time
from examlake.operators.scoring import roster


def sitting_details(sittings: DataFrame, colleges: DataFrame, as_of: int, ongoing: bool = False) -> DataFrame:
    """Each sitting with its college's name and location when the type is
    'college' (blank for other types or a missing college).  ``ongoing``
    keeps sittings that end at or after ``as_of``."""
    d = sittings if not ongoing else sittings.where(F.col("end_time") >= as_of)
    c = colleges.select(F.col("id").alias("college_id"), F.col("name").alias("college_name"),
                        F.col("location").alias("college_location"))
    joined = d.join(c, on=(d["college_id"] == c["college_id"]) & (d["type"] == "college"), how="left")
    is_college = d["type"] == "college"
    return joined.select(
        d["id"].alias("sitting_id"), d["name"], d["type"], d["test_id"],
        F.when(is_college, d["college_id"]).otherwise(F.lit("")).alias("college_id"),
        d["start_time"], d["end_time"], d["start_str"], d["end_str"],
        F.coalesce(c["college_name"], F.lit("")).alias("college_name"),
        F.coalesce(c["college_location"], F.lit("")).alias("college_location"))


def sitting_list(sittings: DataFrame, rosters: DataFrame, as_of: int, ongoing: bool = False) -> DataFrame:
    """Sittings with their roster size (repeated enrolments count once), latest start first.
    ``ongoing`` keeps sittings with end_time >= as_of, future ones included."""
    d = sittings if not ongoing else sittings.where(F.col("end_time") >= as_of)
    size = roster(rosters).groupBy("sitting_id").agg(F.count(F.lit(1)).alias("users"))
    return (d.select(F.col("id").alias("sitting_id"), "name", "type", "start_time", "end_time")
            .join(size, on="sitting_id", how="left")
            .withColumn("users", F.coalesce(F.col("users"), F.lit(0)).cast("bigint"))
            .orderBy(F.col("start_time").desc(), F.col("sitting_id")))


def pending_sittings(sittings: DataFrame, colleges: DataFrame, rosters: DataFrame,
                   user_sessions: DataFrame, as_of: int) -> DataFrame:
    """Per candidate: enrolments without a session that expired at or
    before ``as_of``, in sittings that have not ended, with sitting details."""
    done = user_sessions.where(F.col("expire") <= as_of).select("sitting_id", "email")
    open_enrolments = roster(rosters).join(done, on=["sitting_id", "email"], how="left_anti")
    return open_enrolments.join(sitting_details(sittings, colleges, as_of, ongoing=True), on="sitting_id")


def completed_tests(sittings: DataFrame, tests: DataFrame, user_sessions: DataFrame, as_of: int) -> DataFrame:
    """Sessions expired at or before ``as_of`` with the sitting and test
    names, newest first; rows whose sitting or test is gone are dropped."""
    d = sittings.select(F.col("id").alias("sitting_id"), F.col("name").alias("sitting_name"), "test_id")
    t = tests.select(F.col("id").alias("test_id"), F.col("name").alias("test_name"))
    return (user_sessions.where(F.col("expire") <= as_of).select("email", "sitting_id", "expire")
            .join(d, on="sitting_id").join(t, on="test_id")
            .select("email", "sitting_id", "sitting_name", "test_name", F.col("expire").alias("completed"))
            .orderBy(F.col("email"), F.col("completed").desc(), F.col("sitting_id")))


def build_invitations(sittings: DataFrame, colleges: DataFrame, rosters: DataFrame,
                      base_url: str = "https://exam.example.org/",
                      zone: str = "Asia/Kolkata", zone_label: str = "IST") -> DataFrame:
    """One invitation row per enrolment: sitting, college, login link, site
    name (the address without scheme and final slash) and the start and end shown like '2nd Jan 2024, 03:04 PM (IST)'.
    Nothing is sent; the rows feed whatever mailer the caller uses."""
    details = sitting_details(sittings, colleges, 0)
    base = base_url.rstrip("/")
    return (roster(rosters).join(details, on="sitting_id")
            .select("sitting_id", "email", F.col("name").alias("sitting_name"), "college_name",
                    F.lit(f"{base}/login").alias("login_url"), F.lit(base.removeprefix("https://")).alias("site_name"),
                    display_time(F.col("start_time"), zone, zone_label).alias("starts"),
                    display_time(F.col("end_time"), zone, zone_label).alias("ends")))
