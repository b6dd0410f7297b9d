"""Stored sets of candidates that can be united without reading marks again.

Counting distinct candidates over many sittings from rollup rows compares addresses
each time.  Here every candidate has a number, given once, and the candidates of a
sitting and pool are bits in bitmaps of 32,768 numbers each.  The union of any
sittings is the OR of their bitmaps, and its size is exact.

New candidates are numbered by their first sitting, so those of one sitting lie close
together and fill few bitmaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examlake.functions.ordering import positions
from examlake.sources.published import new_folder, publish, published

NUMBERS = "email STRING, number BIGINT"
SETS = "sitting_id BIGINT, pool_id STRING, bucket BIGINT, members BINARY"


def united(sets: DataFrame, *by: str) -> DataFrame:
    """The candidate sets of each group of ``by``, as bitmaps per bucket."""
    return sets.groupBy(*by, "bucket").agg(F.bitmap_or_agg("members").alias("members"))


def sizes(sets: DataFrame, *by: str) -> DataFrame:
    """Distinct candidates of each group of ``by``."""
    return united(sets, *by).groupBy(*by).agg(F.sum(F.bitmap_count("members")).alias("candidates"))


class CandidateSets:
    """Numbers under ``folder/numbers`` and bitmaps under ``folder/sets``, one folder per addition.

    Additions run one at a time.  One that is repeated, or restarted after a crash, adds
    the same bits again and changes nothing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _stored(self, kind: str, schema: str) -> DataFrame:
        place = f"{self.folder}/{kind}"
        parts = [f"{place}/{name}" for name in published(self.spark, place)]
        return self.spark.read.schema(schema).parquet(*parts) if parts else self.spark.createDataFrame([], schema)

    def _publish(self, rows: DataFrame, kind: str, name: str) -> None:
        made = new_folder(f"{self.folder}/{kind}")
        rows.write.parquet(made)
        if not publish(self.spark, made, f"{self.folder}/{kind}/{name}"):
            raise RuntimeError(f"another addition to {self.folder} has stored {kind} {name} meanwhile")

    def numbers(self) -> DataFrame:
        """email and number of every known candidate; numbers begin at 1 and have no gaps."""
        return self._stored("numbers", NUMBERS)

    def read(self) -> DataFrame:
        """Bitmaps per sitting, pool and bucket; one such key may have several rows."""
        return self._stored("sets", SETS)

    def add(self, taken: DataFrame) -> None:
        """Add who took which pool in which sitting (email, sitting_id, pool_id); repeated
        rows count once, and rows without an address not at all."""
        taken = taken.select("email", "sitting_id", "pool_id").where("email IS NOT NULL")
        known = self.numbers()
        new = taken.groupBy("email").agg(F.min("sitting_id").alias("first")).join(known, "email", "left_anti")
        count = known.count()
        numbered = positions(new, [F.col("first").asc_nulls_first(), F.col("email")], name="number")
        if not numbered.isEmpty():
            self._publish(numbered.select("email", (F.col("number") + F.lit(count).cast("long")).alias("number")), "numbers", f"{count:020d}")
        bits = taken.join(self.numbers(), "email").groupBy(
            "sitting_id", "pool_id", F.bitmap_bucket_number("number").alias("bucket")).agg(
                F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members"))
        self._publish(bits, "sets", f"{len(published(self.spark, f'{self.folder}/sets')):020d}")
