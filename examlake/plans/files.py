"""File jobs: question bank exports and the imports that read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from examlake.operators.maintenance import current_marks
from examlake.session import scratch_path
from examlake.sources import csv_files
from examlake.sources.tables import load_tables


def export_questions_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one CSV per pool of its text questions and return the rows
    written (pool_id, question_id, title, op1_value, op1_correct, ...).
    Without ``out_dir`` the files go to a new folder under the session's
    checkpoint folder."""
    t = load_tables(spark, base_dir)
    rows = csv_files.question_export_rows(t.questions, t.question_options)
    target = out_dir or scratch_path(spark, f"question-export-{uuid.uuid4().hex}")
    csv_files.write_question_csv(rows, target)
    return rows


def export_results_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       as_of: int = 1719792000) -> DataFrame:
    """Write the results sheet of every sitting that is not live, one folder
    per sitting, and return what was written, read back."""
    from examlake.operators import reports
    t = load_tables(spark, base_dir)
    marks = current_marks(t.answers, t.results, t.user_sessions, as_of)
    sheet = reports.results_sheet(t.sittings, t.rosters, t.user_sessions, marks.answers, marks.results, as_of)
    target = out_dir or scratch_path(spark, f"results-export-{uuid.uuid4().hex}")
    reports.export_results_csv(sheet, target)
    return spark.read.options(header="true", escape='"', multiLine="true").csv(target)


def export_pool_toppers_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            as_of: int = 1719792000) -> DataFrame:
    """Write the pool toppers sheet of every sitting that is not live and
    return what was written, read back."""
    from examlake.operators import reports
    t = load_tables(spark, base_dir)
    marks = current_marks(t.answers, t.results, t.user_sessions, as_of)
    sheet = reports.toppers_sheet(t.sittings, t.user_sessions, marks.answers, marks.results, as_of)
    target = out_dir or scratch_path(spark, f"toppers-export-{uuid.uuid4().hex}")
    reports.export_pool_toppers_csv(sheet, target)
    return spark.read.options(header="true", escape='"', multiLine="true").csv(target)
