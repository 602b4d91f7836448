"""Extraction: from model files to a catalog of SQL templates.

Per file work (finding calls, rendering templates, the read test, export
names) is narrow: built-in column expressions, no shuffle. Only the steps
that compare calls with each other shuffle: placing calls under their model
root, dedup per queries folder and the name-collision check. Each of those
aggregates first (map-side partial aggregation keeps a hot folder from
landing in one task with all its rows) and joins the small result back,
where adaptive execution splits skewed partitions or broadcasts the small
side when it measures it small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedsql.functions.mquery import KEYWORD, calls_in_text, render_template
from embedsql.functions.sqltext import is_read_query
from embedsql.functions.text import dir_indexes, dir_prefix, export_sql_file, path_parts
from embedsql.operators.layout import resolve_report_roots
from embedsql.operators.parsing import parse_models, parse_texts
from embedsql.runtime import materialize


def mark_first(df: DataFrame, keys: list[str], order: Column, flag: str) -> DataFrame:
    """Add ``flag``: true on the row with the smallest ``order`` per ``keys``.

    The minimum is pre-aggregated per key (map-side combine), then joined
    back, so no group is ever collected into one buffer.
    """
    firsts = df.groupBy(*keys).agg(F.min(order).alias("_first"))
    return (
        df.withColumn("_order", order)
        .join(firsts, keys, "inner")
        .withColumn(flag, F.col("_order") == F.col("_first"))
        .drop("_order", "_first")
    )


def find_calls(models: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per ``Value.NativeQuery`` occurrence that is followed by
    ``(``, with the span of its second argument.

    Adds ``call_no`` (1-based, text order), ``arg_start`` (1-based, in
    characters), ``arg_len``, ``m_arg`` and ``malformed``. Files without the
    keyword are skipped before any parsing.
    """
    keep = keep or [c for c in models.columns if c != "text"]
    with_kw = models.filter(F.col("text").contains(KEYWORD))
    return with_kw.select(*keep, F.inline(calls_in_text(F.col("text"))))


def add_templates(calls: DataFrame) -> DataFrame:
    """Render each call's argument: adds ``sql`` and ``placeholders``; an
    unterminated literal turns ``malformed`` on and leaves ``sql`` null."""
    r = calls.withColumn("_r", render_template(F.col("m_arg")))
    return r.select(
        *[c for c in calls.columns if c != "malformed"],
        F.col("_r.sql").alias("sql"),
        F.col("_r.placeholders").alias("placeholders"),
        (F.col("malformed") | F.coalesce(F.col("_r.bad"), F.lit(True))).alias("malformed"),
    )


def extract_native_queries(models: DataFrame) -> DataFrame:
    """Every call and the exact span of its second argument.

    Columns: workspace, path, call_no, arg_start, arg_len, m_arg, malformed.
    """
    calls = find_calls(models, keep=["workspace", "path"])
    return calls.select("workspace", "path", "call_no", "arg_start", "arg_len", "m_arg", "malformed")


def render_sql_templates(calls: DataFrame) -> DataFrame:
    """Each call's SQL template and its dynamic pieces.

    Columns: workspace, path, call_no, sql, placeholders, malformed.
    """
    return add_templates(calls).select("workspace", "path", "call_no", "sql", "placeholders", "malformed")


def filter_read_queries(templates: DataFrame) -> DataFrame:
    """Whether each non-empty template is a read query.

    Columns: workspace, path, call_no, sql, is_read.
    """
    t = templates.filter(~F.col("malformed") & (F.col("sql") != F.lit("")))
    return t.select("workspace", "path", "call_no", "sql", is_read_query(F.col("sql")).alias("is_read"))


def name_queries(models: DataFrame) -> DataFrame:
    """The query file name each model file exports to.

    Columns: workspace, path, sql_file.
    """
    return models.select("workspace", "path", export_sql_file(F.col("stem")).alias("sql_file"))


def attach_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Place each row (by its ``path``) under the model root above it and add
    that root's ``root`` and ``query_dir``. Rows under no root are dropped.
    Kept roots never nest, so a row matches at most one root."""
    parts = path_parts(F.col("path"))
    expanded = df.withColumn("root", F.explode(F.transform(dir_indexes(parts), lambda i: dir_prefix(parts, i))))
    return expanded.join(roots.select("workspace", "root", "query_dir"), ["workspace", "root"], "inner")


def dedupe_queries(read_calls: DataFrame) -> DataFrame:
    """Keep one call per exact template within each (workspace, query_dir):
    the first by path components, then call_no.

    Input needs workspace, query_dir, path, call_no, sql. Adds fingerprint
    (MD5 hex of the UTF-8 bytes) and kept.
    """
    fp = read_calls.withColumn("fingerprint", F.md5(F.col("sql")))
    return mark_first(
        fp,
        ["workspace", "query_dir", "fingerprint"],
        F.struct(path_parts(F.col("path")).alias("p"), F.col("call_no").alias("c")),
        "kept",
    )


def find_name_collisions(kept_calls: DataFrame) -> DataFrame:
    """Distinct queries of one queries folder that share an export name.

    Input: kept calls with workspace, query_dir, sql_file, path.
    Columns: workspace, query_dir, sql_file, n, paths.
    """
    return (
        kept_calls.groupBy("workspace", "query_dir", "sql_file")
        .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("path")).alias("paths"))
        .filter(F.col("n") > 1)
    )


CATALOG_COLUMNS = ["workspace", "report", "query_dir", "path", "call_no", "sql", "fingerprint", "sql_file", "status"]


def catalog_from_parsed(parsed: DataFrame, roots: DataFrame) -> DataFrame:
    """The catalog over parsed model files (``parse_models``) and resolved
    roots.

    One row per call below a root, with the first status that applies:
    malformed, empty, not_read, duplicate, collision, ok. Keeps the
    ``placeholders`` column for downstream reports.
    """
    # Crawler copies of a file give identical calls: dropping repeated call
    # rows here is what makes the input's copies count once, without ever
    # shuffling file contents.
    found = parsed.select("workspace", "report", "path", "stem", F.inline("calls"))
    found = found.dropDuplicates(["workspace", "path", "call_no"]).drop("arg_start", "arg_len")
    calls = attach_roots(found, roots).drop("root")
    calls = calls.withColumn("sql_file", export_sql_file(F.col("stem"))).drop("stem")
    calls = calls.withColumn(
        "_pre",
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("sql") == F.lit(""), F.lit("empty"))
        .when(~is_read_query(F.col("sql")), F.lit("not_read")),
    )
    # Parsing is the expensive part and three branches below reuse it.
    calls = materialize(calls)
    reads = dedupe_queries(calls.filter(F.col("_pre").isNull()))
    kept = reads.filter(F.col("kept"))
    clashing = (
        kept.groupBy("workspace", "query_dir", "sql_file")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .select("workspace", "query_dir", "sql_file", F.lit(True).alias("_clash"))
    )
    reads = reads.join(clashing, ["workspace", "query_dir", "sql_file"], "left").withColumn(
        "status",
        F.when(~F.col("kept"), F.lit("duplicate"))
        .when(F.coalesce(F.col("_clash"), F.lit(False)), F.lit("collision"))
        .otherwise(F.lit("ok")),
    )
    others = calls.filter(F.col("_pre").isNotNull()).withColumn(
        "fingerprint", F.md5(F.col("sql"))
    ).withColumn("status", F.col("_pre"))
    cols = CATALOG_COLUMNS + ["placeholders"]
    return reads.select(*cols).unionByName(others.select(*cols))


def stored_calls(parsed: DataFrame) -> DataFrame:
    """The calls of each parsed file, stored before they become rows: Spark
    first tests a list that it unfolds for being empty, and would parse every
    text once more for each such test."""
    return materialize(parsed.select("workspace", "report", "path", "stem", "calls"))


def catalog_from_models(models: DataFrame, roots: DataFrame) -> DataFrame:
    """``catalog_from_parsed`` over model text rows."""
    return catalog_from_parsed(stored_calls(parse_texts(models)), roots)


def build_query_catalog(
    repo_files: DataFrame, report: str | None = None, parsed: DataFrame | None = None
) -> DataFrame:
    """The extraction job: every call of every model file below a model root,
    with its template, fingerprint, export name and status. ``parsed`` takes
    the result of ``parse_models`` over the same files, if there is one.

    Columns: workspace, report, query_dir, path, call_no, sql, fingerprint,
    sql_file, status.
    """
    parsed = stored_calls(parse_models(repo_files, report)) if parsed is None else parsed
    return catalog_from_parsed(parsed, resolve_report_roots(repo_files, report)).select(*CATALOG_COLUMNS)


def catalog_counts(catalog: DataFrame) -> DataFrame:
    """Rows and ok rows per report and in total (report null)."""
    return (
        catalog.rollup("workspace", "report")
        .agg(F.count(F.lit(1)).alias("n_calls"), F.count_if(F.col("status") == "ok").alias("n_ok"))
    )
