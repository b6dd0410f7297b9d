"""CSV imports and exports of question banks, colleges, rosters and results.

Imports are positional and skip the header record.  Record numbers (the
header is record 1) come from Spark's file metadata: rows of one file split
keep their order inside a task, so a per-split row counter plus the counts of
earlier splits of the same file gives the record number without funnelling
a file through one task.  Files are parsed with ``multiLine`` so quoted line
breaks stay inside their field; parallelism then comes from many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from examlake.functions.ordering import positions
from examlake.functions.text import is_valid_email, parse_flag, slug

_LOCAL_BITS = 33
READ_OPTIONS = {"header": "false", "multiLine": "true", "escape": '"', "mode": "PERMISSIVE",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
WRITE_OPTIONS = {"header": "true", "escape": '"', "emptyValue": "", "quoteAll": "false",
                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def number_rows(scan: DataFrame, name: str = "record") -> DataFrame:
    """Add ``file`` and a 1-based row number within the file to a file scan
    (the DataFrame straight from ``spark.read``)."""
    tagged = scan.select("*", F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_block_start").alias("_block"),
                         F.monotonically_increasing_id().alias("_mid"))
    tagged = (tagged.withColumn("_task", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    split = ["file", "_block", "_task"]
    counts = tagged.groupBy(*split).agg(F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file").orderBy("_block", "_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = tagged.join(offsets, on=split).withColumn(
        name, (F.col("_local") - F.col("_first") + F.col("_before") + 1).cast("bigint"))
    return out.drop("_block", "_mid", "_task", "_local", "_first", "_n", "_before")


def read_positional(spark: SparkSession, path: str, width: int, base_path: str | None = None) -> DataFrame:
    """Read CSV files as ``width`` string columns c0..c{width-1} plus
    ``file`` and ``record`` (1-based, header included).  Missing cells read
    as ''; cells past ``width`` are ignored."""
    schema = ", ".join(f"c{i} STRING" for i in range(width))
    reader = spark.read.options(**READ_OPTIONS).schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    raw = reader.csv(path)
    numbered = number_rows(raw)
    return numbered.select(*[F.coalesce(F.col(f"c{i}"), F.lit("")).alias(f"c{i}") for i in range(width)],
                           *[c for c in numbered.columns if not c.startswith("c")])


def csv_width(spark: SparkSession, path: str) -> int:
    """An upper bound on the fields per record: one more than the most
    commas on any line.  Callers re-read wider when the last column turns
    out to be used (a quoted record spread over lines)."""
    lines = spark.read.text(path)
    top = lines.agg(F.max(F.size(F.split(F.col("value"), ",", -1)))).first()[0]
    return int(top or 1)


# -- colleges ---------------------------------------------------------------

def import_colleges_csv(spark: SparkSession, path: str, existing: DataFrame | None = None) -> DataFrame:
    """Read college files (name, location) and decide each data record:
    'blank' when name or location is empty, 'empty_slug' when the key is
    empty, 'duplicate' when an earlier record (or, if given, an existing
    college) has the same key, else 'loaded'.  Values are kept untrimmed.

    Returns record, id, name, location, outcome (and the file).
    """
    rows = read_positional(spark, path, 2).where(F.col("record") > 1)
    rows = rows.select("file", "record", F.col("c0").alias("name"), F.col("c1").alias("location"))
    rows = rows.withColumn("id", slug(F.concat_ws("-", "name", "location")))
    first = Window.partitionBy("id").orderBy("file", "record")
    rows = rows.withColumn("_n", F.row_number().over(first))
    taken = F.lit(False)
    if existing is not None:
        rows = rows.join(existing.select("id").distinct().withColumn("_taken", F.lit(True)), on="id", how="left")
        taken = F.coalesce(F.col("_taken"), F.lit(False))
    outcome = (F.when((F.col("name") == "") | (F.col("location") == ""), "blank")
               .when(F.col("id") == "", "empty_slug")
               .when((F.col("_n") > 1) | taken, "duplicate").otherwise("loaded"))
    return rows.select("record", "id", "name", "location", outcome.alias("outcome"), "file")


def loaded_colleges(report: DataFrame, as_of_ts=None) -> DataFrame:
    """The colleges table rows of the loaded records."""
    ts = F.current_timestamp() if as_of_ts is None else F.lit(as_of_ts).cast("timestamp")
    return (report.where(F.col("outcome") == "loaded")
            .select("id", "name", "location", ts.alias("created_at"), ts.alias("updated_at")))


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# -- question banks ---------------------------------------------------------

def question_export_rows(questions: DataFrame, question_options: DataFrame, min_pairs: int = 6) -> DataFrame:
    """One row per question of type 'string': pool_id, question_id, title
    and a value and correctness column ('true'/'false') per option, in id order,
    padded with '' to ``min_pairs`` and widened to the longest question."""
    opts = (question_options.groupBy("ques_id")
            .agg(F.sort_array(F.collect_list(F.struct("id", "value", "is_correct"))).alias("opts")))
    q = (questions.where(F.col("type") == "string")
         .select("pool_id", F.col("id").alias("question_id"), "title")
         .join(opts.withColumnRenamed("ques_id", "question_id"), on="question_id", how="left")
         .withColumn("opts", F.coalesce("opts", F.array().cast("array<struct<id:bigint,value:string,is_correct:boolean>>"))))
    widest = q.agg(F.max(F.size("opts"))).first()[0] or 0
    pairs = max(min_pairs, int(widest))
    cols = ["pool_id", "question_id", "title"]
    for i in range(pairs):
        o = F.get(F.col("opts"), i)
        cols.append(F.coalesce(o["value"], F.lit("")).alias(f"op{i + 1}_value"))
        cols.append(F.coalesce(F.when(o["is_correct"], "true").when(~o["is_correct"], "false"), F.lit(""))
                    .alias(f"op{i + 1}_correct"))
    return q.select(*cols)


def write_question_csv(rows: DataFrame, path: str) -> None:
    """One folder per pool (``pool_id=<id>``) of CSV files with the header
    'title, op1 value, op1 correct, ...'.  Fields with commas, quotes or line
    breaks are quoted; quotes are doubled; values are not trimmed."""
    value_cols = [c for c in rows.columns if c.startswith("op")]
    renamed = [F.col(c).alias(c.replace("_", " ")) for c in value_cols]
    (rows.select("pool_id", "title", *renamed).repartition("pool_id")
     .write.options(**WRITE_OPTIONS).partitionBy("pool_id").csv(path))


def import_questions_csv(spark: SparkSession, path: str, pools: DataFrame, questions: DataFrame,
                         question_options: DataFrame) -> dict[str, DataFrame]:
    """Read question files laid out as title, then (value, is-correct)
    pairs; the pool of a file is its ``pool_id=<id>`` folder.

    A pair is kept when both cells are filled and the flag is one of the
    accepted spellings.  A record is bad when the title is blank, no pair is
    kept, or the options fail validation (repeated value, not exactly one
    correct).  One bad record, or an unknown pool, rejects the whole file.
    Loaded questions get ids after the current maximum, options likewise,
    numbered in file and record order; ``answer_id`` points at the correct
    option.

    Returns {'report', 'questions', 'question_options'}: the report has one
    row per data record; the tables hold only the new rows.
    """
    width = csv_width(spark, path) + 1
    while True:
        raw = read_positional(spark, path, width, base_path=path)
        spill = raw.where(F.col(f"c{width - 1}") != "").limit(1).count()
        if spill == 0:
            break
        width *= 2
    data = raw.where(F.col("record") > 1)
    pairs = F.array(*[F.struct(F.lit(j).alias("pos"), F.col(f"c{2 * j + 1}").alias("value"),
                               F.col(f"c{2 * j + 2}").alias("flag"))
                      for j in range((width - 1) // 2)])
    kept = F.filter(pairs, lambda p: (p["value"] != "") & (p["flag"] != "") & parse_flag(p["flag"]).isNotNull())
    opts = F.transform(kept, lambda p: F.struct(p["pos"].alias("pos"), p["value"].alias("value"),
                                                 parse_flag(p["flag"]).alias("is_correct")))
    parsed = data.select("file", "record", F.col("pool_id").cast("string").alias("pool_id"),
                         F.col("c0").alias("title"), opts.alias("options"))
    values = F.transform("options", lambda o: o["value"])
    correct = F.size(F.filter("options", lambda o: o["is_correct"]))
    reason = (F.when(F.col("title") == "", "blank_title")
              .when(F.size("options") == 0, "no_options")
              .when(F.size(F.array_distinct(values)) != F.size(values), "duplicate_value")
              .when(correct != 1, "correct_count"))
    checked = parsed.withColumn("reason", reason)
    known = pools.select(F.col("id").alias("pool_id")).withColumn("_known", F.lit(True))
    per_file = (checked.groupBy("file", "pool_id").agg(F.count_if(F.col("reason").isNotNull()).alias("bad"))
                .join(known, on="pool_id", how="left")
                .withColumn("file_ok", (F.col("bad") == 0) & F.col("_known").isNotNull()))
    report = (checked.join(per_file.select("file", "file_ok", "_known"), on="file")
              .withColumn("outcome", F.when(F.col("_known").isNull(), "pool_missing")
                          .when(F.col("reason").isNotNull(), F.col("reason"))
                          .when(F.col("file_ok"), "loaded").otherwise("file_rejected")))
    good = report.where(F.col("outcome") == "loaded")
    numbered = positions(good.select("file", "record", "pool_id", "title", "options"),
                         [F.col("file").asc(), F.col("record").asc()], name="ordinal")
    # Two scalars: the current maximum ids, new ids continue after them.
    q_base = questions.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    o_base = question_options.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    exploded = numbered.select("file", "record", "pool_id", "title", "ordinal",
                               F.posexplode("options").alias("k", "opt"))
    opt_numbered = positions(exploded, [F.col("file").asc(), F.col("record").asc(), F.col("k").asc()],
                             name="opt_ordinal")
    opt_rows = opt_numbered.select(
        (F.lit(o_base) + F.col("opt_ordinal")).alias("id"), F.lit("string").alias("type"),
        (F.lit(q_base) + F.col("ordinal")).alias("ques_id"), F.col("opt.value").alias("value"),
        F.col("opt.is_correct").alias("is_correct"), F.lit("").alias("image_url"))
    answer = opt_rows.where("is_correct").select(F.col("ques_id").alias("id"), F.col("id").alias("answer_id"))
    q_rows = (numbered
              .select((F.lit(q_base) + F.col("ordinal")).alias("id"), "title", F.lit("string").alias("type"),
                      "pool_id", F.lit("").alias("image_url"))
              .join(answer, on="id", how="left"))
    ts = F.current_timestamp()
    return {"report": report.select("file", "record", "pool_id", "title", "outcome"),
            "questions": q_rows.select("id", "title", "type", "pool_id",
                                       F.coalesce("answer_id", F.lit(0).cast("bigint")).alias("answer_id"),
                                       "image_url", ts.alias("created_at"), ts.alias("updated_at")),
            "question_options": opt_rows.select("*", ts.alias("created_at"), ts.alias("updated_at"))}


# -- rosters ----------------------------------------------------------------

def import_roster_csv(spark: SparkSession, path: str, rosters: DataFrame,
                      sitting_id: int | None = None) -> DataFrame:
    """Read roster files (email in column 0, other columns ignored).  The
    sitting is ``sitting_id`` or, without it, the file's ``sitting_id=<id>``
    folder.  Per data record: 'blank', 'invalid' (checked on the
    lower-cased, untrimmed text), 'duplicate' (an earlier record for the
    sitting, or already enrolled), else 'loaded' with the lower-cased email."""
    rows = read_positional(spark, path, 1, base_path=None if sitting_id is not None else path)
    rows = rows.where(F.col("record") > 1)
    sitting = F.lit(sitting_id).cast("bigint") if sitting_id is not None else F.col("sitting_id").cast("bigint")
    rows = rows.select("file", "record", sitting.alias("sitting_id"), F.col("c0").alias("raw"),
                       F.lower(F.col("c0")).alias("email"))
    rows = rows.withColumn("_n", F.row_number().over(
        Window.partitionBy("sitting_id", "email").orderBy("file", "record")))
    enrolled = (rosters.select("sitting_id", F.lower(F.trim("user_email")).alias("email")).distinct()
                .withColumn("_in", F.lit(True)))
    rows = rows.join(enrolled, on=["sitting_id", "email"], how="left")
    outcome = (F.when(F.col("raw") == "", "blank").when(~is_valid_email(F.col("email")), "invalid")
               .when((F.col("_n") > 1) | F.col("_in").isNotNull(), "duplicate").otherwise("loaded"))
    return rows.select("file", "record", "sitting_id", "email", outcome.alias("outcome"))


# -- result exports ---------------------------------------------------------

RESULT_HEADER = ["CANDIDATE EMAIL", "TEST STATUS", "TOTAL QUESTIONS", "ATTEMPTED", "CORRECT", "WRONG",
                 "PERCENTAGE", "ACCURACY", "TIME TAKEN", "RESTART", "BROWSER SWITCH"]
TOPPER_HEADER = ["POOL ID", "CANDIDATE EMAIL", "TEST STATUS", "TOTAL QUESTIONS", "ATTEMPTED", "CORRECT",
                 "RESTART", "BROWSER SWITCH"]
