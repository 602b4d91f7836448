"""Counts of one run of the extract, sync and format jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summarize_run(catalog: DataFrame, sync_result: DataFrame, format_result: DataFrame) -> DataFrame:
    """Per report, per workspace and per job: rows checked, changed and
    failed. Changed means ok rows (extract), distinct updated models (sync)
    and formatted files (format); failed rows also count as checked.

    Columns: workspace, job, report, n_checked, n_changed, n_failed.
    """
    extract = catalog.select(
        F.lit("extract").alias("job"), "workspace", "report",
        F.when(F.col("status") == "ok", F.concat_ws("#", "path", F.col("call_no").cast("string"))).alias("changed"),
        (F.col("status") == "malformed").alias("failed"),
    )
    sync = sync_result.select(
        F.lit("sync").alias("job"), "workspace", "report",
        F.when(F.col("status") == "updated", F.col("model_path")).alias("changed"),
        F.col("status").isin("unsafe_rewrite", "no_query", "ambiguous").alias("failed"),
    )
    fmt = format_result.select(
        F.lit("format").alias("job"), "workspace", "report",
        F.when(F.col("status") == "formatted", F.col("sql_path")).alias("changed"),
        (F.col("status") == "failed").alias("failed"),
    )
    rows = extract.unionByName(sync).unionByName(fmt)
    r = rows.rollup("job", "workspace", "report").agg(
        F.grouping_id("job", "workspace", "report").alias("_g"),
        F.count(F.lit(1)).alias("n_checked"),
        F.count_distinct("workspace", "changed").alias("n_changed"),
        F.count_if("failed").alias("n_failed"),
    )
    return r.filter(F.col("_g").isin(0, 1, 3)).select("workspace", "job", "report", "n_checked", "n_changed", "n_failed")
