"""Layout of the report trees: model roots and queries folders.

Directories are known only from file paths. Each file path is expanded into
its directory prefixes (a narrow ``explode``), the facts about each
directory are reduced with ``distinct`` (map-side pre-aggregation, so a hot
report does not overload one task), and nesting is resolved with equi-joins
on (workspace, directory) instead of any path comparison loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedsql.functions.text import dir_indexes, dir_prefix, path_parts
from embedsql.sources.repo import check_report, limit_report

SEMANTIC_MODEL_SUFFIX = ".SemanticModel"


def _paths(repo_files: DataFrame) -> DataFrame:
    return repo_files.select("workspace", "report", path_parts(F.col("path")).alias("parts"))


def _candidate_roots(repo_files: DataFrame) -> DataFrame:
    """Distinct (workspace, report, root) for every directory that looks like
    a model root: it holds ``Model/tables/`` or ``SemanticModel/`` with a file
    below, or its name ends with ``.SemanticModel``."""
    p = _paths(repo_files)
    n = F.size(F.col("parts"))

    def is_root(i):
        nxt = F.element_at(F.col("parts"), i + 1)
        nxt2 = F.element_at(F.col("parts"), i + 2)
        below_semantic = (i + 1 <= n - 1) & (nxt == F.lit("SemanticModel"))
        below_tables = (i + 2 <= n - 1) & (nxt == F.lit("Model")) & (nxt2 == F.lit("tables"))
        named = F.element_at(F.col("parts"), i).endswith(SEMANTIC_MODEL_SUFFIX)
        return below_semantic | below_tables | named

    idx = F.filter(dir_indexes(F.col("parts")), is_root)
    return (
        p.select("workspace", "report", "parts", F.explode(idx).alias("i"))
        .select("workspace", "report", dir_prefix(F.col("parts"), F.col("i")).alias("root"))
        .distinct()
    )


def _drop_nested(roots: DataFrame) -> DataFrame:
    """Drop every root that lies below another root (ancestor anti-join)."""
    parts = path_parts(F.col("root"))
    n = F.size(parts)
    ancestors = roots.select(
        "workspace",
        "root",
        F.explode(
            F.when(n >= 2, F.sequence(F.lit(1), n - 1)).otherwise(F.array().cast("array<int>"))
        ).alias("k"),
    ).select("workspace", "root", dir_prefix(path_parts(F.col("root")), F.col("k")).alias("ancestor"))
    nested = ancestors.join(
        roots.select("workspace", F.col("root").alias("ancestor")),
        ["workspace", "ancestor"],
        "left_semi",
    ).select("workspace", "root")
    return roots.join(nested, ["workspace", "root"], "left_anti")


def query_dir_of_root(root: F.Column) -> F.Column:
    """Where a root's extracted SQL goes: beside a ``*.SemanticModel`` folder,
    otherwise inside the root."""
    parent = F.regexp_extract(root, r"^(.*)/[^/]*$", 1)
    return F.when(
        root.endswith(SEMANTIC_MODEL_SUFFIX),
        F.when(parent == F.lit(""), F.lit("queries")).otherwise(F.concat(parent, F.lit("/queries"))),
    ).otherwise(F.concat(root, F.lit("/queries")))


def resolve_report_roots(repo_files: DataFrame, report: str | None = None) -> DataFrame:
    """Model roots of each report folder and the queries folder of each.

    Nested roots are merged into the outermost one. With ``report`` set,
    only roots of that folder count, and a folder without any root is its
    own root; an unknown report is an error.

    Columns: workspace, report, root, query_dir.
    """
    check_report(repo_files, report)
    files = limit_report(repo_files, report)
    roots = _drop_nested(_candidate_roots(files))
    if report is not None:
        folders = files.select("workspace", "report").distinct()
        bare = folders.join(roots.select("workspace", "report"), ["workspace", "report"], "left_anti")
        roots = roots.unionByName(bare.select("workspace", "report", F.col("report").alias("root")))
    return roots.select("workspace", "report", "root", query_dir_of_root(F.col("root")).alias("query_dir"))


def resolve_query_dirs(repo_files: DataFrame, report: str | None = None) -> DataFrame:
    """Every directory named ``queries`` with a file below it, and whether
    sync may use it: its parent holds ``Model/tables/`` with a file below, or
    has a direct child named ``*.SemanticModel``.

    Columns: workspace, report, query_dir, syncable.
    """
    check_report(repo_files, report)
    p = _paths(limit_report(repo_files, report))
    parts = F.col("parts")
    n = F.size(parts)
    qdirs = (
        p.select(
            "workspace",
            "report",
            "parts",
            F.explode(F.filter(dir_indexes(parts), lambda i: F.element_at(parts, i) == F.lit("queries"))).alias("i"),
        )
        .select(
            "workspace",
            "report",
            dir_prefix(parts, F.col("i")).alias("query_dir"),
            dir_prefix(parts, F.col("i") - 1).alias("parent"),
        )
        .distinct()
    )
    all_idx = F.sequence(F.lit(1), n)
    with_tables = p.select(
        "workspace",
        "parts",
        F.explode(
            F.filter(
                all_idx,
                lambda j: (j + 1 <= n - 1)
                & (F.element_at(parts, j) == F.lit("Model"))
                & (F.element_at(parts, j + 1) == F.lit("tables")),
            )
        ).alias("j"),
    ).select("workspace", dir_prefix(parts, F.col("j") - 1).alias("parent"))
    with_semantic = p.select(
        "workspace",
        "parts",
        F.explode(
            F.filter(all_idx, lambda j: F.element_at(parts, j).endswith(SEMANTIC_MODEL_SUFFIX))
        ).alias("j"),
    ).select("workspace", dir_prefix(parts, F.col("j") - 1).alias("parent"))
    model_parents = with_tables.unionByName(with_semantic).distinct().withColumn("syncable", F.lit(True))
    return (
        qdirs.join(model_parents, ["workspace", "parent"], "left")
        .select(
            "workspace",
            "report",
            "query_dir",
            F.coalesce(F.col("syncable"), F.lit(False)).alias("syncable"),
        )
    )
