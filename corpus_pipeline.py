"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again before the next one. All but the last keep
the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from embedsql.llm import line_dedup, near_dedup, packing, quality_classifier, quality_rules
from embedsql.llm.bpe import vocabulary_path
from embedsql.runtime import checkpoint_dir


def quality_rule_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def classifier_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality_classifier.keep_clean(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def line_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return line_dedup.drop_repeated_lines(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_dedup.keep_one_of_each(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rule_stage),
    ("quality classifier", classifier_stage),
    ("line dedup", line_stage),
    ("near dedup", near_duplicate_stage),
    ("best-fit packing", packing_stage),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
