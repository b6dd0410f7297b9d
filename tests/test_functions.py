from pyspark.sql import functions as F

from examlake.functions.metrics import float32_percent_text
from examlake.functions.ordering import positions
from examlake.functions.text import display_time, is_valid_email, parse_flag, slug


def test_slug_rules(spark):
    # Made-up names for the test.
    rows = spark.createDataFrame([("  C++ & Data_Structures ",), ("Café Noir",), ("!!!",)], "n STRING")
    got = [r[0] for r in rows.select(slug(F.col("n"))).collect()]
    assert got == ["c-data-structures", "caf-noir", ""]


def test_email_rules(spark):
    # Made-up addresses for the test.
    rows = spark.createDataFrame([("A@B.COM",), ("a@b.c",), (" a@b.com",), ("a@b.com\n",)], "e STRING")
    got = [r[0] for r in rows.select(is_valid_email(F.lower("e"))).collect()]
    assert got == [True, False, False, False]


def test_flags(spark):
    cells = ["1", "t", "T", "TRUE", "true", "True", "0", "f", "F", "FALSE", "false", "False", "yes", "tRuE"]
    rows = spark.createDataFrame([(c,) for c in cells], "c STRING")
    got = [r[0] for r in rows.select(parse_flag(F.col("c"))).collect()]
    assert got == [True] * 6 + [False] * 6 + [None, None]


def test_single_precision_percent_text(spark):
    rows = spark.createDataFrame([(1, 32), (3, 4), (0, 0), (2, 3)], "c INT, n INT")
    got = [r[0] for r in rows.select(float32_percent_text(F.col("c"), F.col("n"))).collect()]
    assert got == ["3.12", "75.00", "0.00", "66.67"]


def test_display_time(spark):
    rows = spark.createDataFrame([(1704951000,), (1704182640,)], "t BIGINT")
    got = [r[0] for r in rows.select(display_time(F.col("t"))).collect()]
    assert got == ["11th Jan 2024, 11:00 AM (IST)", "2nd Jan 2024, 01:34 PM (IST)"]


def test_positions_match_row_number(spark):
    # One hot key next to many small ones: positions must still be exact.
    df = spark.range(0, 5000).select((F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 50)).alias("k"),
                                     (F.col("id") * 7919 % 5000).alias("v"))
    got = positions(df, [F.col("v").asc()], keys=["k"], size_name="n")
    from pyspark.sql import Window
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("k").orderBy("v")))
    assert got.select("k", "v", "position").exceptAll(want.select("k", "v", "position")).count() == 0
    sizes = got.groupBy("k").agg(F.max("position").alias("m"), F.first("n").alias("n"))
    assert sizes.where(F.col("m") != F.col("n")).count() == 0
