"""Row positions that stay balanced when one group is huge.

``Window.partitionBy(key).orderBy(...)`` with ``row_number`` sends every row
of a key to one task.  A single sitting can hold a large share of all rows,
so paging uses a range-partitioned sort instead: the sort spreads even one
hot key over many tasks, each task numbers its own rows, and a small table of
per-task counts (one row per task and key) turns local numbers into
positions within the key.

The numbered rows are written once with ``checkpoint()`` to the session's
shared checkpoint folder before they are read twice (for the counts and for
the final join).  Range bounds come from sampling, so two evaluations of the
same sort need not agree; the checkpoint fixes one layout and also cuts the
lineage, so a lost executor re-reads it instead of re-sorting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examlake.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def positions(df: DataFrame, order: Sequence[Column], keys: Sequence[str] = (),
              name: str = "position", size_name: str | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row within ``keys`` by ``order``.

    ``order`` must be a total order within each key (end it with a unique
    column); then the result is deterministic and equals
    ``row_number().over(Window.partitionBy(*keys).orderBy(*order))``.
    ``size_name``, when given, adds the number of rows of the key.
    """
    sort_cols = [F.col(k).asc() for k in keys] + list(order)
    sorted_df = df.orderBy(*sort_cols)
    mid = F.monotonically_increasing_id()
    tagged = (sorted_df.withColumn("_pos_id", mid)
              .withColumn("_pos_task", F.shiftright(F.col("_pos_id"), _LOCAL_BITS))
              .withColumn("_pos_local", F.col("_pos_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    group = ["_pos_task", *keys]
    counts = tagged.groupBy(*group).agg(F.min("_pos_local").alias("_pos_first"),
                                        F.count(F.lit(1)).alias("_pos_n"))
    before = Window.partitionBy(*keys).orderBy("_pos_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_pos_before", F.coalesce(F.sum("_pos_n").over(before), F.lit(0)))
    extra = []
    if size_name:
        offsets = offsets.withColumn(size_name, F.sum("_pos_n").over(Window.partitionBy(*keys)))
        extra = [size_name]
    out = tagged.join(offsets.select(*group, "_pos_first", "_pos_before", *extra), on=group, how="inner")
    out = out.withColumn(name, (F.col("_pos_local") - F.col("_pos_first") + F.col("_pos_before") + 1)
                         .cast("int"))
    return out.drop("_pos_id", "_pos_task", "_pos_local", "_pos_first", "_pos_before")


def page_of(position: Column, page_size: int = 10) -> Column:
    """1-based page number of a 1-based position."""
    return F.ceil(position / F.lit(page_size)).cast("int")
