"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.joins import broadcast_if_small
from examlake.session import checkpoint_dir

# The white space that separates words: space, tab, line feed, vertical tab,
# form feed and carriage return.
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps reread the files, so a lost executor never repeats the work
    before this point.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_width(spark: SparkSession) -> int:
    """Partitions that a shuffle of this session has."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def fold_of(column: str, folds: int) -> Column:
    """The fold a row belongs to: crc32 of its id written as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def per_batch(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None],
              schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``df``; None adds no rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := function(batch)) is not None:
                yield out
    return df.mapInArrow(run, schema)


def bounded_sample(rows: DataFrame, by: str, most: int, seed: int = 29) -> DataFrame:
    """About ``most`` rows of each value of ``by``, chosen by a hash of doc_id.

    Values with fewer rows are taken whole.  Rows without a value are left out.
    The table of values is sent to all tasks where it is small, so rows stay put.
    """
    shares = rows.where(F.col(by).isNotNull()).groupBy(by).agg((F.lit(float(most)) / F.count(F.lit(1))).alias("_share"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(broadcast_if_small(saved(shares)), by).where(draw < F.col("_share")).drop("_share")
