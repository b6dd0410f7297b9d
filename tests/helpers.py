"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

from examlake.sources.tables import KEYED_BY_SITTING, STORED_SITTING, stored_path

ASSESSMENT_TABLES = ["pools", "questions", "question_options", "tests", "test_pools", "colleges",
                     "sittings", "rosters", "user_sessions", "answers", "results", "start_attempts"]


def duck(base_dir: str, tables=ASSESSMENT_TABLES):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in tables:
        path = stored_path(base_dir, name)
        if os.path.exists(path):
            names = f"RENAME ({STORED_SITTING} AS sitting_id)" if name in KEYED_BY_SITTING else ""
            con.execute(f"CREATE VIEW {name} AS SELECT * {names} FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
