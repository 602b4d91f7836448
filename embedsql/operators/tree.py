"""Checks and inventories over the crawled tree itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedsql.functions.mquery import KEYWORD
from embedsql.functions.text import dir_indexes, dir_prefix, parent_dir, path_parts
from embedsql.operators.layout import resolve_query_dirs, resolve_report_roots
from embedsql.sources.repo import (
    decode_lossy,
    distinct_files,
    is_model_file,
    scan_model_files,
    scan_query_files,
)


def quarantine_unreadable_files(repo_files: DataFrame) -> DataFrame:
    """Model and query files the jobs cannot read faithfully, one row per
    reason: no_content, invalid_utf8, size_mismatch.

    Columns: workspace, path, reason.
    """
    files = repo_files.filter(is_model_file(F.col("path")) | F.col("path").endswith(".sql"))
    reasons = F.filter(
        F.array(
            F.when(F.col("content").isNull(), F.lit("no_content")),
            F.when(~F.is_valid_utf8(F.col("content").cast("string")), F.lit("invalid_utf8")),
            F.when(F.length("content") != F.col("size_bytes"), F.lit("size_mismatch")),
        ),
        lambda r: r.isNotNull(),
    )
    # Copies are removed from the few short rows, so no content is shuffled.
    return files.select("workspace", "path", F.explode(reasons).alias("reason")).distinct()


def crawler_repeats(repo_files: DataFrame) -> DataFrame:
    """Files listed more than once, and whether all their rows are equal.

    Equality per column is decided with min = max and the null count, which
    aggregates map-side without collecting the rows of a group. Contents are
    compared by their SHA-256, so they are not shuffled.

    Columns: workspace, path, n, identical.
    """
    cols = ["report", "size_bytes", "modified_at", "content"]
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        aggs += [F.count(c).alias(f"_c_{c}"), F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}")]
    files = repo_files.withColumn("content", F.sha2("content", 256))
    g = files.groupBy("workspace", "path").agg(*aggs).filter(F.col("n") > 1)
    same = F.lit(True)
    for c in cols:
        same = same & (
            (F.col(f"_c_{c}") == 0)
            | ((F.col(f"_c_{c}") == F.col("n")) & (F.col(f"_lo_{c}") == F.col(f"_hi_{c}")))
        )
    return g.select("workspace", "path", "n", same.alias("identical"))


def unsyncable_query_dirs(repo_files: DataFrame) -> DataFrame:
    """Queries folders that formatting touches but sync ignores.

    Columns: workspace, report, query_dir, n_sql.
    """
    dirs = resolve_query_dirs(repo_files).filter(~F.col("syncable"))
    sql = (
        distinct_files(repo_files.filter(F.col("path").endswith(".sql")).select("workspace", "path"))
        .select("workspace", parent_dir(F.col("path")).alias("query_dir"))
        .groupBy("workspace", "query_dir")
        .agg(F.count(F.lit(1)).alias("n_sql"))
    )
    return dirs.join(sql, ["workspace", "query_dir"], "left").select(
        "workspace", "report", "query_dir", F.coalesce(F.col("n_sql"), F.lit(0)).cast("bigint").alias("n_sql")
    )


def _count_by(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def report_inventory(repo_files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per report folder: files, model files, query files, roots, calls, ok
    calls and bytes.

    Columns: workspace, report, n_files, n_model_files, n_query_files,
    n_roots, n_calls, n_ok, bytes.
    """
    keys = ["workspace", "report"]
    files = distinct_files(repo_files.select("workspace", "report", "path", "size_bytes"))
    base = files.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").cast("bigint").alias("bytes")
    )
    parts = [
        _count_by(scan_model_files(repo_files), keys, "n_model_files"),
        _count_by(scan_query_files(repo_files), keys, "n_query_files"),
        _count_by(resolve_report_roots(repo_files), keys, "n_roots"),
        catalog.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("n_calls"), F.count_if(F.col("status") == "ok").alias("n_ok")
        ),
    ]
    out = base
    for p in parts:
        out = out.join(p, keys, "left")
    counts = ["n_model_files", "n_query_files", "n_roots", "n_calls", "n_ok"]
    return out.select(
        *keys,
        "n_files",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        "bytes",
    )


def _below_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    parts = path_parts(F.col("path"))
    expanded = df.withColumn("root", F.explode(F.transform(dir_indexes(parts), lambda i: dir_prefix(parts, i))))
    return expanded.join(roots.select("workspace", "root"), ["workspace", "root"], "left_semi")


def roots_without_queries(repo_files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Model roots from which extraction gets no ok query.

    Columns: workspace, report, root, n_files, n_model_files, n_calls.
    """
    roots = resolve_report_roots(repo_files)
    keys = ["workspace", "root"]
    files = _count_by(_below_roots(distinct_files(repo_files.select("workspace", "path")), roots), keys, "n_files")
    models = _count_by(_below_roots(scan_model_files(repo_files).select("workspace", "path"), roots), keys, "n_model_files")
    calls = _below_roots(catalog.select("workspace", "path", "status"), roots).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_calls"), F.count_if(F.col("status") == "ok").alias("n_ok")
    )
    out = roots.join(files, keys, "left").join(models, keys, "left").join(calls, keys, "left")
    out = out.filter(F.coalesce(F.col("n_ok"), F.lit(0)) == 0)
    return out.select(
        "workspace",
        "report",
        "root",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["n_files", "n_model_files", "n_calls"]],
    )


def model_changed_after_extract(repo_files: DataFrame) -> DataFrame:
    """Model files edited after the newest query file of their queries
    folder.

    Columns: workspace, query_dir, model_path, modified_at, newest_query_at.
    """
    dirs = resolve_query_dirs(repo_files).filter("syncable").select("workspace", "query_dir")
    newest = (
        repo_files.filter(F.col("path").endswith(".sql"))
        .select("workspace", parent_dir(F.col("path")).alias("query_dir"), "modified_at")
        .join(dirs, ["workspace", "query_dir"], "left_semi")
        .groupBy("workspace", "query_dir")
        .agg(F.max("modified_at").alias("newest_query_at"))
        .withColumn("parent", parent_dir(F.col("query_dir")))
    )
    text, _ = decode_lossy(F.col("content"))
    models = repo_files.filter(
        F.col("content").isNotNull() & is_model_file(F.col("path"), lower_case_only=True)
    ).filter(text.contains(KEYWORD))
    models = distinct_files(models.select("workspace", "path", "modified_at"))
    parts = path_parts(F.col("path"))
    n = F.size(parts)
    expanded = models.select(
        "workspace", F.col("path").alias("model_path"), "modified_at",
        F.explode(F.sequence(F.lit(0), n - 1)).alias("k"), parts.alias("parts"),
    ).select("workspace", "model_path", "modified_at", dir_prefix(F.col("parts"), F.col("k")).alias("parent"))
    return (
        expanded.join(newest, ["workspace", "parent"])
        .filter(F.col("modified_at") > F.col("newest_query_at"))
        .select("workspace", "query_dir", "model_path", "modified_at", "newest_query_at")
    )


# Reference SQL (DuckDB) for crawler_repeats, over the table repo_files.
CRAWLER_REPEATS_SQL = """
SELECT workspace, path, count(*) AS n,
       count(DISTINCT {'r': report, 's': size_bytes, 'm': modified_at, 'c': content}) = 1 AS identical
FROM repo_files
GROUP BY workspace, path
HAVING count(*) > 1
"""


def model_text_bytes_by_report(models: DataFrame) -> DataFrame:
    """Bytes of decoded model text per report and file kind, and how many of
    them lie in files with a native query. ``models`` may list a file twice.

    Columns: workspace, report, suffix, n_files, text_bytes, call_bytes.
    """
    size = F.octet_length("text").cast("bigint")
    files = models.select(
        "workspace", "report", "path", "suffix", size.alias("size"), F.col("text").contains(KEYWORD).alias("has_call")
    ).dropDuplicates(["workspace", "path"])
    return files.groupBy("workspace", "report", "suffix").agg(
        F.count("*").alias("n_files"),
        F.sum("size").alias("text_bytes"),
        F.sum(F.when(F.col("has_call"), F.col("size")).otherwise(0)).alias("call_bytes"),
    )
