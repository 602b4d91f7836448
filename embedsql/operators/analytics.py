"""Reports over the query catalog: parameters, lineage, shared and
oversized SQL, health cubes, sketches and near duplicates.

All grouping goes through aggregates with map-side partial aggregation.
Per-group rankings are computed in two salted stages so that a hot
workspace is split across tasks before its final top-k is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embedsql.functions.sqltext import canonical_sql, first_word, referenced_tables, shingles, word_tokens
from embedsql.functions.text import path_parts
from embedsql.operators.components import connected_components
from embedsql.operators.extract import attach_roots
from embedsql.runtime import materialize

SHARED_STATUSES = ("ok", "duplicate", "collision")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, salt_on: Column,
                    buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Exact top ``k`` rows per group, ranked by ``order``.

    Stage one ranks within (group, salt) so a hot group is spread over
    ``buckets`` tasks and only ``k`` rows per bucket survive; stage two ranks
    those few rows per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_on), F.lit(buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = salted.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2).cast("int")).filter(F.col(rank_col) <= k).drop(
        "_salt", "_r1"
    )


def query_placeholders(catalog: DataFrame) -> DataFrame:
    """Per report and placeholder: ok queries using it and its occurrences.

    Needs the catalog's ``placeholders`` column.
    Columns: workspace, report, placeholder, n_queries, n_uses.
    """
    ok = catalog.filter(F.col("status") == "ok")
    uses = ok.select("workspace", "report", "path", "call_no", F.explode("placeholders").alias("placeholder"))
    per_query = uses.groupBy("workspace", "report", "placeholder", "path", "call_no").agg(F.count(F.lit(1)).alias("n"))
    return per_query.groupBy("workspace", "report", "placeholder").agg(
        F.count(F.lit(1)).alias("n_queries"), F.sum("n").cast("bigint").alias("n_uses")
    )


def non_read_calls_audit(catalog: DataFrame) -> DataFrame:
    """Calls extraction leaves out because their SQL is not a plain read.

    Columns: workspace, report, path, call_no, sql, first_word.
    """
    return catalog.filter(F.col("status") == "not_read").select(
        "workspace", "report", "path", "call_no", "sql", first_word(F.col("sql")).alias("first_word")
    )


def shared_templates_across_reports(catalog: DataFrame) -> DataFrame:
    """Exact templates embedded in more than one report, across workspaces.

    Columns: fingerprint, sql, n_workspaces, n_reports, n_calls.
    """
    rows = catalog.filter(F.col("status").isin(*SHARED_STATUSES))
    per_report = rows.groupBy("fingerprint", "workspace", "report").agg(
        F.min("sql").alias("sql"), F.count(F.lit(1)).alias("n")
    )
    return (
        per_report.groupBy("fingerprint")
        .agg(
            F.min("sql").alias("sql"),
            F.count_distinct("workspace").alias("n_workspaces"),
            F.count(F.lit(1)).alias("n_reports"),
            F.sum("n").cast("bigint").alias("n_calls"),
        )
        .filter(F.col("n_reports") >= 2)
    )


def largest_templates(catalog: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` longest ok templates per workspace.

    Columns: workspace, rank, path, call_no, n_chars.
    """
    ok = catalog.filter(F.col("status") == "ok").select(
        "workspace", "path", "call_no", F.length("sql").cast("bigint").alias("n_chars")
    )
    ranked = top_k_per_group(
        ok, ["workspace"], [F.desc("n_chars"), F.asc("path"), F.asc("call_no")], k, F.col("path")
    )
    return ranked.select("workspace", "rank", "path", "call_no", "n_chars")


def _references(catalog: DataFrame) -> DataFrame:
    ok = catalog.filter(F.col("status") == "ok")
    return ok.select("workspace", "report", "path", "call_no", F.explode(referenced_tables(F.col("sql"))).alias("db_table"))


def referenced_db_tables(catalog: DataFrame) -> DataFrame:
    """Database tables read by ok queries, per workspace.

    Columns: workspace, db_table, n_reports, n_queries.
    """
    refs = _references(catalog)
    per_report = refs.groupBy("workspace", "db_table", "report").agg(F.count(F.lit(1)).alias("n"))
    return per_report.groupBy("workspace", "db_table").agg(
        F.count(F.lit(1)).alias("n_reports"), F.sum("n").cast("bigint").alias("n_queries")
    )


def top_referenced_db_tables(catalog: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tables read by the most ok queries over all workspaces.
    Counts are exact (a partial aggregate per name is cheap), which is
    within any error bound.

    Columns: db_table, n_queries.
    """
    counts = _references(catalog).groupBy("db_table").agg(F.count(F.lit(1)).alias("n_queries"))
    return counts.orderBy(F.desc("n_queries"), F.asc("db_table")).limit(k)


def database_table_usage(catalog: DataFrame, parameters: DataFrame, roots: DataFrame) -> DataFrame:
    """Who reads each database table, by the connection of the model that
    holds the query. ``parameters`` are the values of the expressions files
    (``report_parameters``); the first file below a model root counts.

    Columns: url, database, db_table, n_workspaces, n_reports, n_queries.
    """
    first = F.min(F.struct(path_parts(F.col("path")), "url", "database")).alias("c")
    connections = attach_roots(parameters, roots).groupBy("workspace", "root").agg(first)
    refs = attach_roots(_references(catalog), roots).join(connections, ["workspace", "root"], "left")
    table = [F.col("c.url").alias("url"), F.col("c.database").alias("database"), "db_table"]
    per_report = refs.groupBy(*table, "workspace", "report").agg(F.count("*").alias("n"))
    return per_report.groupBy("url", "database", "db_table").agg(
        F.count_distinct("workspace").alias("n_workspaces"),
        F.count("*").alias("n_reports"),
        F.sum("n").alias("n_queries"),
    )


def catalog_status_cube(catalog: DataFrame) -> DataFrame:
    """Catalog rows by workspace, report and status with subtotals.

    Columns: workspace, report, status, level, n_rows, n_files.
    """
    cube = catalog.rollup("status", "workspace", "report").agg(
        F.grouping_id("status", "workspace", "report").alias("_g"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("workspace", "path").alias("n_files"),
    )
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).when(F.col("_g") == 3, 0)
    return cube.withColumn("level", level.cast("int")).filter(F.col("level").isNotNull()).select(
        "workspace", "report", "status", "level", "n_rows", "n_files"
    )


def approx_distinct_templates(catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct templates per workspace. With a
    relative standard deviation of 1%, a 5% error is five deviations away.

    Columns: workspace, n_distinct, n_rows.
    """
    rows = catalog.filter(F.col("status").isin(*SHARED_STATUSES))
    return rows.groupBy("workspace").agg(
        F.approx_count_distinct("fingerprint", rsd).cast("double").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def template_length_quantiles(catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of ok template length per
    workspace (rank error at most 1/accuracy of the count).

    Columns: workspace, n, p50, p90, p99.
    """
    ok = catalog.filter(F.col("status") == "ok").select("workspace", F.length("sql").alias("len"))
    q = ok.groupBy("workspace").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "workspace",
        "n",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def near_duplicate_templates(catalog: DataFrame, threshold_tenths: int = 9) -> DataFrame:
    """Pairs of different ok templates of one workspace whose three-token
    shingle sets have a Jaccard index of at least ``threshold_tenths / 10``.

    Candidates come from prefix filtering: shingles are ordered by how rare
    they are in the workspace, and two sets with Jaccard >= t must share one
    of their first ``n - ceil(t * n) + 1`` shingles. That is exact (no pair
    above the threshold is missed) and keeps common shingles, which would
    pair everything with everything, out of the join. Each candidate pair is
    then scored exactly.

    Columns: workspace, fingerprint_a, fingerprint_b, similarity.
    """
    t = threshold_tenths
    ok = catalog.filter(F.col("status") == "ok").select("workspace", "fingerprint", "sql")
    # Each step in its own column, stored once: the shingle lambda would
    # otherwise recompute the canonical form for every position.
    sets = (
        ok.groupBy("workspace", "fingerprint")
        .agg(F.min("sql").alias("sql"))
        .select("workspace", "fingerprint", word_tokens(canonical_sql(F.col("sql"))).alias("toks"))
    )
    sets = materialize(sets.select("workspace", "fingerprint", shingles(F.col("toks")).alias("sh")))
    members = sets.select("workspace", "fingerprint", F.explode("sh").alias("shingle"))
    freq = members.groupBy("workspace", "shingle").agg(F.count(F.lit(1)).alias("df"))
    ranked = members.join(freq, ["workspace", "shingle"])
    ordered = ranked.groupBy("workspace", "fingerprint").agg(
        F.array_sort(F.collect_list(F.struct("df", "shingle"))).alias("_o")
    )
    n = F.size("_o")
    prefix_len = n - F.floor((n * t + (10 - 1)) / 10).cast("int") + 1
    prefixes = ordered.select(
        "workspace", "fingerprint", F.explode(F.slice("_o", F.lit(1), prefix_len)).alias("p")
    ).select("workspace", "fingerprint", F.col("p.shingle").alias("token"))
    a = prefixes.select("workspace", "token", F.col("fingerprint").alias("fingerprint_a"))
    b = prefixes.select("workspace", "token", F.col("fingerprint").alias("fingerprint_b"))
    pairs = (
        a.join(b, ["workspace", "token"])
        .filter(F.col("fingerprint_a") < F.col("fingerprint_b"))
        .select("workspace", "fingerprint_a", "fingerprint_b")
        .distinct()
    )
    sa = sets.select("workspace", F.col("fingerprint").alias("fingerprint_a"), F.col("sh").alias("sa"))
    sb = sets.select("workspace", F.col("fingerprint").alias("fingerprint_b"), F.col("sh").alias("sb"))
    scored = pairs.join(sa, ["workspace", "fingerprint_a"]).join(sb, ["workspace", "fingerprint_b"])
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size(F.array_union("sa", "sb"))
    scored = scored.withColumn("similarity", (inter / union).cast("double"))
    return scored.filter(F.col("similarity") * 10 >= t).select("workspace", "fingerprint_a", "fingerprint_b", "similarity")


def shared_query_clusters(catalog: DataFrame) -> DataFrame:
    """Connected components of reports linked by shared templates.

    Each report is linked to the smallest report of each of its templates, so
    a template shared by very many reports makes one link for each of them.

    Columns: workspace, report, component_workspace, component_report,
    component_size.
    """
    uses = (
        catalog.filter(F.col("status").isin(*SHARED_STATUSES))
        .select(F.struct("workspace", "report").alias("node"), "fingerprint")
        .distinct()
    )
    uses = materialize(uses)
    first = uses.groupBy("fingerprint").agg(F.min("node").alias("b"))
    classes = connected_components(uses.join(first, "fingerprint").select(F.col("node").alias("a"), "b"))
    labels = uses.select("node").distinct().join(classes, "node", "left")
    labels = labels.select("node", F.coalesce("component", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    out = labels.join(sizes, "label")
    return out.select(
        F.col("node.workspace").alias("workspace"),
        F.col("node.report").alias("report"),
        F.col("label.workspace").alias("component_workspace"),
        F.col("label.report").alias("component_report"),
        "component_size",
    )
