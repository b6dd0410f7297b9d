"""Parse JSON request records of eight kinds and reject bad ones.

Input is JSON Lines, one folder per kind (``kind=<name>/``).  Each line is
parsed with the kind's schema by ``from_json``; a line that is not a JSON
object is 'malformed', a required field that is absent or empty is
'missing:<field>' (strings must be non-empty, numbers non-zero, lists
present), nested options and pool entries are checked the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType


RECORD_SCHEMAS: dict[str, str] = {
    "job": ("id STRING, name STRING, summary STRING, location STRING, body STRING, teamId STRING, "
            "teamName STRING, skills ARRAY<STRING>"),
    "team": "name STRING, description STRING",
    "college": "name STRING, location STRING",
    "pool": "name STRING",
    "question": ("title STRING, type STRING, images_url STRING, "
                 "options ARRAY<STRUCT<value: STRING, type: STRING, images_url: STRING, is_correct: BOOLEAN>>"),
    "test": ("name STRING, duration STRING, totalQuestions INT, "
             "pools ARRAY<STRUCT<poolName: STRING, poolId: STRING, totalQuestions: INT, noOfQuestions: INT>>"),
    "sitting": ("type STRING, name STRING, test_id STRING, start STRING, end STRING, startStr STRING, "
              "endStr STRING, college_id STRING"),
    "enrolment": "email STRING",
}

# Required fields per kind, in the order they are reported.
REQUIRED: dict[str, list[str]] = {
    "job": ["name", "summary", "location", "body", "teamId", "teamName", "skills"],
    "team": ["name", "description"],
    "college": ["name", "location"],
    "pool": ["name"],
    "question": ["title", "type", "options"],
    "test": ["name", "duration", "pools"],
    "sitting": ["type", "name", "test_id", "start", "end"],
    "enrolment": ["email"],
}
NESTED_REQUIRED = {"question": ("options", ["value", "type"]), "test": ("pools", ["poolId", "noOfQuestions"])}


def _present(c: Column, data_type) -> Column:
    """A required value: a present list, a non-zero number or a non-empty string."""
    if isinstance(data_type, ArrayType):
        return c.isNotNull()
    if isinstance(data_type, (IntegerType, LongType)):
        return F.coalesce(c != 0, F.lit(False))
    return F.coalesce(c != "", F.lit(False))


def _field_types(ddl: str) -> dict:
    return {f.name: f.dataType for f in StructType.fromDDL(ddl).fields}


def _reason(kind: str, rec: Column) -> Column:
    types = _field_types(RECORD_SCHEMAS[kind])
    checks = [F.when(~_present(rec[f], types[f]), F.lit(f"missing:{f}")) for f in REQUIRED[kind]]
    if kind in NESTED_REQUIRED:
        arr, fields = NESTED_REQUIRED[kind]
        elem_types = {f.name: f.dataType for f in types[arr].elementType.fields}

        def lacks(field):
            return lambda e: ~_present(e[field], elem_types[field])
        for f in fields:
            bad = F.coalesce(F.exists(rec[arr], lacks(f)), F.lit(False))
            checks.append(F.when(bad, F.lit(f"missing:{arr}.{f}")))
    return F.coalesce(*checks)


def parse_records(lines: DataFrame) -> DataFrame:
    """``lines`` has kind and value (one JSON text).  Adds ``reason`` (null
    when the record is good) and ``record`` (the parsed record as JSON)."""
    reason = F.lit(None).cast("string")
    payload = F.lit(None).cast("string")
    for kind, ddl in RECORD_SCHEMAS.items():
        rec = F.from_json(F.col("value"), ddl, {"mode": "PERMISSIVE"})
        is_kind = F.col("kind") == kind
        object_text = F.col("value").rlike(r"^\s*\{[\s\S]*\}\s*\z")
        valid_json = F.get_json_object(F.col("value"), "$").isNotNull()
        kind_reason = (F.when(~object_text | ~valid_json | rec.isNull(), F.lit("malformed"))
                       .otherwise(_reason(kind, rec)))
        reason = F.when(is_kind, kind_reason).otherwise(reason)
        payload = F.when(is_kind, F.to_json(rec)).otherwise(payload)
    unknown = ~F.col("kind").isin(list(RECORD_SCHEMAS))
    return lines.withColumn("reason", F.when(unknown, F.lit("unknown_kind")).otherwise(reason)) \
        .withColumn("record", payload)


def ingest_json(spark: SparkSession, path: str) -> DataFrame:
    """Read ``kind=<name>/`` folders of JSON Lines and report each line:
    file, line (1-based), kind, valid, reason, record."""
    from examlake.sources.csv_files import number_rows
    raw = spark.read.option("basePath", path).text(path)
    numbered = number_rows(raw, "line")
    parsed = parse_records(numbered.select("file", "line", F.col("kind").cast("string").alias("kind"), "value"))
    return parsed.select("file", "line", "kind", F.col("reason").isNull().alias("valid"), "reason", "record")
