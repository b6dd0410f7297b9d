"""Typed scans of the assessment tables.

Every table has a fixed schema.  Reading with an explicit schema means no
inference pass over the files, and Spark prunes columns and pushes filters
into the Parquet scan for whatever the downstream operator selects.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_AUDIT = "created_at TIMESTAMP, updated_at TIMESTAMP"

SCHEMAS: dict[str, str] = {
    "pools": f"id STRING, name STRING, date BIGINT, {_AUDIT}",
    "questions": ("id BIGINT, title STRING, type STRING, pool_id STRING, answer_id BIGINT, "
                  f"image_url STRING, {_AUDIT}"),
    "question_options": ("id BIGINT, type STRING, ques_id BIGINT, value STRING, is_correct BOOLEAN, "
                         f"image_url STRING, {_AUDIT}"),
    "tests": f"id STRING, name STRING, date BIGINT, duration BIGINT, {_AUDIT}",
    "test_pools": f"id BIGINT, test_id STRING, pool_id STRING, no_of_questions INT, {_AUDIT}",
    "colleges": f"id STRING, name STRING, location STRING, {_AUDIT}",
    "sittings": ("id BIGINT, name STRING, type STRING, test_id STRING, college_id STRING, "
               "start_time BIGINT, end_time BIGINT, start_str STRING, end_str STRING, " + _AUDIT),
    "rosters": f"sitting_id BIGINT, user_email STRING, {_AUDIT}",
    "user_sessions": ("email STRING, sitting_id BIGINT, expire BIGINT, start BIGINT, time_taken BIGINT, "
                      "browser INT, restart INT"),
    "answers": ("email STRING, sitting_id BIGINT, pool_id STRING, ques_id BIGINT, marked_id BIGINT, "
                f"answer_id BIGINT, ques_index INT, {_AUDIT}"),
    "results": ("email STRING, sitting_id BIGINT, pool_id STRING, ques_id BIGINT, marked_id BIGINT, "
                f"answer_id BIGINT, ques_index INT, {_AUDIT}"),
    "start_attempts": ("attempt_id BIGINT, email STRING, sitting_id BIGINT, test_id STRING, "
                       "requested_at TIMESTAMP, received_at TIMESTAMP"),
    "job_teams": f"id STRING, name STRING, description STRING, {_AUDIT}",
    "jobs": ("id STRING, name STRING, summary STRING, location STRING, body STRING, team_id STRING, "
             f"team_name STRING, skills ARRAY<STRING>, {_AUDIT}"),
    "rename_requests": "request_id BIGINT, kind STRING, entity_id STRING, new_name STRING, requested_at TIMESTAMP",
    "delete_requests": "request_id BIGINT, kind STRING, entity_id STRING, sitting_id BIGINT, requested_at TIMESTAMP",
    "pool_analytical": ("email STRING, sitting_id BIGINT, pool_id STRING, pool_total_question BIGINT, "
                        "pool_total_attempted BIGINT, pool_total_correct BIGINT, "
                        "pool_percentage DOUBLE, pool_accuracy DOUBLE"),
    "pool_counts": ("email STRING, sitting_id BIGINT, pool_id STRING, pool_total_question BIGINT, "
                    "pool_total_attempted BIGINT, pool_total_correct BIGINT, marks BIGINT"),
    "sitting_analytical": "email STRING, sitting_id BIGINT, accuracy DOUBLE",
    "sitting_rank": "sitting_id BIGINT, ranking BIGINT, calculated_at TIMESTAMP",
    "pool_rank": "pool_id STRING, ranking BIGINT, calculated_at TIMESTAMP",
    "sitting_week": ("sitting_id BIGINT, total BIGINT, twenty BIGINT, forty BIGINT, sixty BIGINT, "
                   "eighty BIGINT, hundred BIGINT, calculated_at TIMESTAMP"),
    "pool_week": ("pool_id STRING, total BIGINT, twenty BIGINT, forty BIGINT, sixty BIGINT, "
                  "eighty BIGINT, hundred BIGINT, calculated_at TIMESTAMP"),
}

# Names under which two tables and the key of a sitting are stored.
STORED_TABLES = {"sittings": "drives", "rosters": "drive_users"}
STORED_SITTING = "drive_id"
KEYED_BY_SITTING = ("rosters", "user_sessions", "answers", "results", "start_attempts")


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def stored_schema(name: str) -> StructType:
    """The schema of a table's files."""
    ddl = SCHEMAS[name]
    return StructType.fromDDL(ddl.replace("sitting_id ", f"{STORED_SITTING} ") if name in KEYED_BY_SITTING else ddl)


def stored_path(base_dir: str, name: str, ending: str = ".parquet") -> str:
    return os.path.join(base_dir, f"{STORED_TABLES.get(name, name)}{ending}")


def with_library_names(df: DataFrame) -> DataFrame:
    """Rows as stored, with the sitting key under the name that the library uses."""
    return df.withColumnRenamed(STORED_SITTING, "sitting_id")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schema_of(name))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table (file or folder) of ``base_dir`` with its fixed schema.

    Columns of the schema that the files lack read as null, so older files
    and narrower extracts still load.
    """
    return with_library_names(spark.read.schema(stored_schema(name)).parquet(stored_path(base_dir, name)))


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_trigger: int = 1000) -> DataFrame:
    """The files of a table as a stream; new files named after the table are picked up."""
    return with_library_names(spark.readStream.schema(stored_schema(name)).option("maxFilesPerTrigger", files_per_trigger)
                              .parquet(stored_path(base_dir, name, "*.parquet")))


@dataclass
class Tables:
    """Lazy handles on every table of one data folder."""

    spark: SparkSession
    base_dir: str
    _cache: dict = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)
