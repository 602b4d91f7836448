"""Reading the crawled repository trees.

``repo_files`` holds one row per file of many tenant workspaces
(``workspace, path, report, size_bytes, modified_at, content``). The crawler
may list a file twice; such rows are exact copies and count once.

Decoding happens here, at the edge: the bytes are viewed as a string without
copying (``CAST(content AS STRING)``), checked with ``is_valid_utf8``, and
only files with invalid bytes are repaired. Everything stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embedsql.functions.text import (
    file_name,
    normalize_newlines,
    path_parts,
    stem_of,
    suffix_of,
)
from embedsql.runtime import materialize

MODEL_SUFFIXES = (".m", ".pq", ".json", ".tmdl", ".pbism")
_REPLACEMENT = "\ufffd"
# A noncharacter that stands in for genuine U+FFFD while invalid bytes are
# dropped, so that only the bytes that were invalid disappear.
_SENTINEL = "\U0010ffff"


class UnknownReportError(ValueError):
    """Raised when a job is limited to a report folder that does not exist."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the stored tables (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def decode_lossy(content: Column) -> tuple[Column, Column]:
    """UTF-8 text with invalid bytes dropped, and whether none were dropped."""
    raw = content.cast("string")
    valid = F.is_valid_utf8(raw)
    repaired = F.replace(
        F.replace(
            F.make_valid_utf8(F.replace(raw, F.lit(_REPLACEMENT), F.lit(_SENTINEL))),
            F.lit(_REPLACEMENT),
            F.lit(""),
        ),
        F.lit(_SENTINEL),
        F.lit(_REPLACEMENT),
    )
    return F.when(valid, raw).otherwise(repaired), valid


def decode_strict(content: Column) -> Column:
    """UTF-8 text, or null when the bytes are not valid UTF-8 (or null)."""
    raw = content.cast("string")
    return F.when(F.is_valid_utf8(raw), raw)


def distinct_files(repo_files: DataFrame) -> DataFrame:
    """One row per (workspace, path); crawler repeats are exact copies."""
    return repo_files.dropDuplicates(["workspace", "path"])


def _repeated_names(repo_files: DataFrame) -> DataFrame:
    """The files that are listed more than once. Stored, so that Spark knows
    that they are few, and shuffles no content to find them."""
    return materialize(repo_files.groupBy("workspace", "path").count().where("count > 1").select("workspace", "path"))


def repeated_files(repo_files: DataFrame) -> DataFrame:
    """One row of each file that is listed more than once."""
    key = ["workspace", "path"]
    return repo_files.join(_repeated_names(repo_files), key, "left_semi").dropDuplicates(key)


def distinct_contents(repo_files: DataFrame) -> DataFrame:
    """``distinct_files`` for whole stored files: only repeated ones are
    compared, all others stay where they lie."""
    key = ["workspace", "path"]
    names = _repeated_names(repo_files)
    copies = repo_files.join(names, key, "left_semi").dropDuplicates(key)
    return repo_files.join(names, key, "left_anti").unionByName(copies)


def check_report(repo_files: DataFrame, report: str | None) -> None:
    """Fail fast when ``report`` names no report folder of the tree."""
    if report is None:
        return
    if repo_files.filter(F.col("report") == report).limit(1).count() == 0:
        raise UnknownReportError(f"Report not found: {report}")


def limit_report(df: DataFrame, report: str | None) -> DataFrame:
    return df if report is None else df.filter(F.col("report") == report)


def is_model_file(path: Column, lower_case_only: bool = False) -> Column:
    """Suffix test for model files; extraction accepts any case, sync only
    lower-case suffixes."""
    target = path if lower_case_only else F.lower(path)
    cond = F.lit(False)
    for s in MODEL_SUFFIXES:
        cond = cond | target.endswith(s)
    return cond


def spread(df: DataFrame, *keys: str, always: bool = False) -> DataFrame:
    """Hash-partition by ``keys`` when the input is stored in fewer files than
    the session has cores (a small table), since the text parsing that follows
    is CPU-heavy per row. Larger inputs are left as they are, without a
    shuffle, unless ``always`` is set: Spark reads them in about one split per
    core, each up to 128 MB of compressed text, which is long to parse. Only
    file names are looked at; counting partitions would run the joins of a
    derived tree."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
    except Exception:
        # Sessions without a context (remote clients) keep the input as is.
        return df
    if 0 < len(df.inputFiles()) < cores:
        return df.repartition(cores * 2, *keys)
    if always:
        return df.repartition(max(cores * 2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)
    return df


def model_texts(repo_files: DataFrame, report: str | None = None, keyword: str | None = None) -> DataFrame:
    """Model files as text rows, crawler copies not yet removed.

    The same columns as ``scan_model_files`` but without the shuffle that
    removes exact copies: jobs that parse the text do it row by row and
    remove copies from their much smaller results instead, so file
    contents are not shuffled for that. ``content_key`` is the MD5 of the
    bytes. With ``keyword``, files whose bytes
    are valid UTF-8 and do not contain it are dropped before decoding (a
    file with invalid bytes is kept: dropping a byte can join a keyword).
    """
    check_report(repo_files, report)
    files = limit_report(repo_files, report).filter(
        F.col("content").isNotNull() & is_model_file(F.col("path"))
    )
    if keyword is not None:
        raw = F.col("content").cast("string")
        files = files.filter(raw.contains(keyword) | ~F.is_valid_utf8(raw))
    files = spread(files.select("workspace", "report", "path", "content"), "workspace", "path", always=keyword is not None)
    return _decoded(files, F.unhex(F.md5("content")).alias("content_key"))


def scan_model_files(repo_files: DataFrame, report: str | None = None) -> DataFrame:
    """Model files as text rows.

    One row per distinct (workspace, path) whose name ends in a model suffix
    (any case) and whose content is present. ``text`` drops invalid UTF-8
    bytes and turns CRLF and lone CR into LF; a byte-order mark stays.
    ``valid_utf8`` tells whether a byte was dropped.
    """
    check_report(repo_files, report)
    files = limit_report(repo_files, report).filter(
        F.col("content").isNotNull() & is_model_file(F.col("path"))
    )
    files = spread(files.select("workspace", "report", "path", "content"), "workspace", "path")
    copies = repeated_files(files)
    others = files.join(copies.select("workspace", "path"), ["workspace", "path"], "left_anti")
    return _decoded(others.unionByName(copies))


def _decoded(files: DataFrame, *more: Column) -> DataFrame:
    text, valid = decode_lossy(F.col("content"))
    name = file_name(F.col("path"))
    return files.select(
        "workspace",
        "report",
        "path",
        stem_of(name).alias("stem"),
        suffix_of(name).alias("suffix"),
        normalize_newlines(text).alias("text"),
        valid.alias("valid_utf8"),
        *more,
    )


def nearest_queries_dir_index(parts: Column) -> Column:
    """1-based index of the last directory component named ``queries``
    (0 when there is none)."""
    n = F.size(parts)
    dirs = F.slice(parts, F.lit(1), F.greatest(n - 1, F.lit(0)))
    k = F.array_position(F.reverse(dirs), "queries")
    return F.when(k > 0, (n - k).cast("int")).otherwise(F.lit(0))


def is_query_file(path: Column) -> Column:
    """``*.sql`` (lower case) at any depth below a directory named ``queries``."""
    return path.endswith(".sql") & (nearest_queries_dir_index(path_parts(path)) > 0)


def scan_query_files(repo_files: DataFrame, report: str | None = None) -> DataFrame:
    """Query files: ``*.sql`` (lower case) at any depth below a directory
    named ``queries``. ``sql`` is strict UTF-8 with LF line ends, null when the
    bytes are invalid or missing; ``is_direct`` marks files whose parent is
    the nearest ``queries`` directory."""
    check_report(repo_files, report)
    parts = path_parts(F.col("path"))
    idx = nearest_queries_dir_index(parts)
    files = limit_report(repo_files, report).filter(F.col("path").endswith(".sql"))
    files = files.select("workspace", "report", "path", "content", idx.alias("qi"))
    files = distinct_files(files.filter(F.col("qi") > 0))
    parts = path_parts(F.col("path"))
    return files.select(
        "workspace",
        "report",
        F.array_join(F.slice(parts, F.lit(1), F.col("qi")), "/").alias("query_dir"),
        F.col("path").alias("sql_path"),
        file_name(F.col("path")).alias("sql_file"),
        normalize_newlines(decode_strict(F.col("content"))).alias("sql"),
        (F.col("qi") == F.size(parts) - 1).alias("is_direct"),
    )
