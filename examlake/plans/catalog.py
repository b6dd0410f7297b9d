"""Catalog and validation jobs over one data folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators import catalog, entities, question_marks, validation
from examlake.operators import copied_answers as copied
from examlake.operators import fair_scores as fair
from examlake.session import scratch_path
from examlake.sources import marks_by_pool
from examlake.sources.tables import load_tables


def pool_list(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return catalog.pool_list(t.pools, t.questions)


def test_list(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return catalog.test_list(t.tests, t.test_pools, t.pools)


def question_details(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return catalog.question_details(t.questions, t.question_options)


def test_details(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return catalog.test_details(t.tests, t.test_pools, t.pools, t.questions)


def search_colleges(spark: SparkSession, base_dir: str, text: str = "institute TECH") -> DataFrame:
    t = load_tables(spark, base_dir)
    return catalog.search_colleges(t.colleges, text)


def validate_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return validation.validate_questions(t.questions, t.question_options)


def validate_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return validation.validate_tests(t.tests, t.test_pools, t.pools, t.questions)


def slug_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return validation.slug_keys(t.pools, t.tests, t.colleges)


def jobs_by_team(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return catalog.jobs_by_team(t.job_teams, t.jobs)


def job_details(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return catalog.job_details(t.jobs, t.job_teams)


def rename_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every rename request, and how many rows elsewhere get the new id."""
    t = load_tables(spark, base_dir)
    tables = {name: t.get(name) for name in ("pools", "tests", "job_teams", "questions", "test_pools", "answers", "results",
                                             "sittings", "start_attempts", "jobs")}
    report = entities.check_renames(tables, t.rename_requests)
    held = None
    for kind, places in entities.REFERENCES.items():
        for name, column in places.items():
            if name in tables:
                rows = tables[name].groupBy(F.col(column).alias("original_id")).count().withColumn("kind", F.lit(kind))
                held = rows if held is None else held.unionByName(rows)
    held = held.groupBy("kind", "original_id").agg(F.sum("count").alias("_rows"))
    changed = F.when((F.col("outcome") == entities.OK) & (F.col("new_id") != F.col("entity_id")), F.col("_rows"))
    return (report.join(held, ["kind", "original_id"], "left")
            .select(*report.columns, F.coalesce(changed, F.lit(0).cast("long")).alias("rows_changed")))


def delete_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outcome of every deletion request."""
    t = load_tables(spark, base_dir)
    tables = {name: t.get(name) for name in ("pools", "tests", "sittings", "test_pools", "rosters")}
    return entities.delete_entities(tables, t.delete_requests)["report"]


def question_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return question_marks.question_statistics(t.questions, t.answers, t.results)


def leaked_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return question_marks.leaked_questions(t.answers, t.results)


def copied_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return copied.copied_answers(t.answers, t.results)


def clean_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    return validation.clean_emails(load_tables(spark, base_dir).rosters)


def scan_table(spark: SparkSession, base_dir: str, test_id: str = "backend-hiring-round-1",
               marks_dir: str | None = None) -> DataFrame:
    """Everything archived for the pools of one test, read from marks stored by pool.

    ``marks_dir`` is such a store; without one it is first made from the archive.
    """
    t = load_tables(spark, base_dir)
    if marks_dir is None:
        marks_dir = scratch_path(spark, f"marks-by-pool-{uuid.uuid4().hex}")
        marks_by_pool.store_marks(t.results, marks_dir)
    return marks_by_pool.marks_of_test(spark, marks_dir, t.test_pools, test_id)


def fair_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return fair.fair_scores(t.answers, t.results)


def regrade_marks(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write both mark stores with the current keys and report every candidate's change."""
    t = load_tables(spark, base_dir)
    target = out_dir or scratch_path(spark, f"regraded-{uuid.uuid4().hex}")
    for name in ("answers", "results"):
        question_marks.rekeyed(t.get(name), t.question_options).write.parquet(f"{target}/{name}.parquet")
    return question_marks.regrade_marks(t.answers, t.results, t.question_options)
