"""From raw documents to a tokenised training mix, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes
every result as Parquet to the shared checkpoint folder and rereads it for the
next stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from examlake.llm import exact_dedup, mixing, quality, sentencepiece_codec, simhash
from examlake.llm.common import read
from examlake.session import scratch_path


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return quality.drop_poor_documents(docs, quality.learn(docs, read(spark, data_dir, "labels")))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources at their target weights; a document taken twice has two rows."""
    return mixing.mix_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, token ids and the text they decode to."""
    return sentencepiece_codec.encode_and_decode(docs, sentencepiece_codec.standard_model())


STAGES = [
    ("quality", good_documents),
    ("exact copies", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("mix", mixed_documents),
    ("tokens", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs, folder = read(spark, data_dir, "documents"), scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
