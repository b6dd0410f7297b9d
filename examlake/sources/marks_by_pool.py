"""Archived marks stored by pool, so that one test's marks are read without the others.

Each pool has a folder of its own.  Spark learns the pools of the test while the query
runs and opens only their folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.operators.maintenance import MARK_COLUMNS
from examlake.sources.tables import SCHEMAS


def _folder() -> Column:
    """A pool's folder name; the prefix keeps an empty id apart from null."""
    return F.concat(F.lit("of-"), F.col("pool_id")).alias("pool")


def store_marks(marks: DataFrame, folder: str) -> None:
    """Write a mark store by pool; large pools are split over several files."""
    (marks.select(*MARK_COLUMNS, _folder()).hint("rebalance", "pool")
     .write.partitionBy("pool").parquet(folder))


def marks_of_test(spark: SparkSession, folder: str, test_pools: DataFrame, test_id: str) -> DataFrame:
    """Every stored row of the test's pools, once each; none for a test without pools."""
    pools = test_pools.where(F.col("test_id") == test_id).select(_folder())
    stored = spark.read.schema(f"{SCHEMAS['results']}, pool STRING").parquet(folder)
    return stored.join(pools, "pool", "left_semi").select(*MARK_COLUMNS)
