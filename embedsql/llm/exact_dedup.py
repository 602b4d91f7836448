"""Exact duplicates by progressive refinement: length, prefix, full digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_CHARS = 256


def normal_text(text: str | Column = "text") -> Column:
    """The text with each run of white space as one blank; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose normalised texts are equal.

    Rows that share neither length nor prefix with another row are single
    without a look at their digests; only the others are grouped by digest.
    Every input row gives one row with keep_id (the smallest doc_id of its
    group), group_size and kept. A null text counts as empty; of repeated
    rows with one doc_id each is kept or dropped alike. Other columns are
    left out.
    """
    text = normal_text()
    marked = docs.select(
        "doc_id",
        F.length(text).alias("n"),
        F.xxhash64(F.left(text, F.lit(PREFIX_CHARS))).alias("prefix"),
        F.sha2(text, 256).alias("text_sha256"),
    )
    lengths = marked.groupBy("n").agg(F.count("*").alias("alike")).filter("alike > 1").select("n")
    prefixes = (
        marked.join(lengths, "n", "left_semi")
        .groupBy("n", "prefix")
        .agg(F.count("*").alias("alike"))
        .filter("alike > 1")
        .select("n", "prefix")
    )
    groups = (
        marked.join(prefixes, ["n", "prefix"], "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    keep = F.coalesce("first_id", "doc_id")
    return (
        marked.select("doc_id", "text_sha256")
        .join(groups, "text_sha256", "left")
        .select(
            "doc_id",
            keep.alias("keep_id"),
            F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
            keep.eqNullSafe(F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
    )


def run_exact_duplicates(spark, tables_dir: str) -> DataFrame:
    """Exact duplicate groups of all documents."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
