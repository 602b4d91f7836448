"""Sync: pair edited query files with their model files and write real
edits back into the model text.

Plan shape:

* Everything that needs a model's text (its name keys, its templates, the
  span of its one call, its source style) is computed in one narrow pass
  over the model files; the text itself never enters the match shuffle.
* Matching is an equi-join. Model rows are expanded to the directories above
  them, so "model below the query folder's parent" becomes a join on
  (workspace, parent, name). Candidates are first reduced to the first
  model per (workspace, parent, name) with an aggregate (map-side partial
  aggregation), so a query file meets at most one candidate per name and no
  pairs within a group are ever produced.
* Only drifted pairs join the model text back to be rewritten; re-reading
  the rewritten text happens within the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedsql.functions.mquery import (
    KEYWORD,
    encode_m_string,
    non_empty_templates,
    templates_in_text,
)
from embedsql.functions.sqltext import canonical_sql, is_read_query, placeholder_names
from embedsql.functions.text import export_sql_file, name_key, parent_dir, path_parts
from embedsql.operators.layout import resolve_query_dirs
from embedsql.operators.parsing import declared_keys, parse_models
from embedsql.runtime import materialize
from embedsql.sources.repo import check_report, is_model_file, model_texts, scan_query_files

def sync_models(models: DataFrame) -> DataFrame:
    """Model files sync looks at: lower-case suffix, keyword in the text."""
    return models.filter(is_model_file(F.col("path"), lower_case_only=True) & F.col("text").contains(KEYWORD))


def name_keys_of(stem, declared) -> F.Column:
    """Distinct non-empty normalised names a model file answers to."""
    keys = F.concat(F.array(name_key(stem)), declared)
    return F.array_distinct(F.filter(keys, lambda k: k != F.lit("")))


def model_name_keys(models: DataFrame) -> DataFrame:
    """Every normalised name each sync model file answers to.

    Columns: workspace, path, name_key.
    """
    m = sync_models(models)
    return m.select("workspace", "path", F.explode(name_keys_of(F.col("stem"), declared_keys(F.col("text")))).alias("name_key"))


def model_facts(parsed: DataFrame) -> DataFrame:
    """What sync needs to know of each parsed model file (``parse_models``),
    one row per file.

    Columns: workspace, model_path, model_parts, export_file, name_keys,
    n_calls, model_sql, model_ph, arg_start, arg_len, multiline, valid_utf8,
    model_is_read.
    """
    # Copies of a file are removed from these small rows, so model texts are
    # never shuffled.
    m = parsed.filter(is_model_file(F.col("path"), lower_case_only=True)).dropDuplicates(["workspace", "path"])
    m = m.withColumn("_t", non_empty_templates(F.col("calls")))
    one = F.when(F.size("_t") == 1, F.element_at("_t", 1))
    return m.select(
        "workspace",
        F.col("path").alias("model_path"),
        path_parts(F.col("path")).alias("model_parts"),
        export_sql_file(F.col("stem")).alias("export_file"),
        name_keys_of(F.col("stem"), F.col("declared_keys")).alias("name_keys"),
        F.size("_t").cast("int").alias("n_calls"),
        one.sql.alias("model_sql"),
        one.placeholders.alias("model_ph"),
        one.arg_start.alias("arg_start"),
        one.arg_len.alias("arg_len"),
        F.col("fenced").alias("multiline"),
        "valid_utf8",
        F.coalesce(is_read_query(one.sql), F.lit(False)).alias("model_is_read"),
    )


def sync_query_files(repo_files: DataFrame, report: str | None = None) -> DataFrame:
    """Query files sync considers: direct ``*.sql`` children of syncable
    queries folders, with their parent folder and name key."""
    qdirs = resolve_query_dirs(repo_files, report).filter("syncable").select("workspace", "query_dir")
    q = scan_query_files(repo_files, report).filter("is_direct").join(qdirs, ["workspace", "query_dir"], "left_semi")
    stem = F.regexp_replace(F.col("sql_file"), r"\.sql$", "")
    return q.select(
        "workspace",
        "report",
        "query_dir",
        "sql_path",
        "sql_file",
        "sql",
        parent_dir(F.col("query_dir")).alias("parent"),
        name_key(stem).alias("query_key"),
    )


def _first_model_by(facts: DataFrame, parents: DataFrame, name_col, alias: str) -> DataFrame:
    """First model in path order per (workspace, parent folder, name), for
    every parent folder of a query directory above the model."""
    n = F.size("model_parts")
    expanded = facts.select(
        "workspace",
        "model_parts",
        "model_path",
        name_col.alias("_name"),
        F.explode(F.sequence(F.lit(0), n - 1)).alias("k"),
    ).select(
        "workspace",
        F.array_join(F.slice("model_parts", F.lit(1), F.col("k")), "/").alias("parent"),
        "_name",
        F.struct("model_parts", "model_path").alias("_m"),
    )
    expanded = expanded.join(parents, ["workspace", "parent"], "left_semi")
    return expanded.groupBy("workspace", "parent", "_name").agg(F.min("_m").model_path.alias(alias))


def match_all(repo_files: DataFrame, report: str | None = None, parsed: DataFrame | None = None) -> DataFrame:
    """Every sync query file with its match (model columns null when none),
    and the facts of the matched model. ``parsed`` takes the result of
    ``parse_models`` over the same files, if there is one."""
    check_report(repo_files, report)
    queries = sync_query_files(repo_files, report)
    facts = materialize(model_facts(parse_models(repo_files, report) if parsed is None else parsed))
    parents = queries.select("workspace", "parent").distinct()
    by_export = _first_model_by(facts, parents, F.col("export_file"), "exact_model")
    by_key = _first_model_by(
        facts.select("workspace", "model_parts", "model_path", F.explode("name_keys").alias("key")),
        parents,
        F.col("key"),
        "key_model",
    )
    q = queries.join(
        by_export.withColumnRenamed("_name", "sql_file"), ["workspace", "parent", "sql_file"], "left"
    ).join(
        by_key.withColumnRenamed("_name", "query_key"), ["workspace", "parent", "query_key"], "left"
    )
    q = q.withColumn("model_path", F.coalesce(F.col("exact_model"), F.when(F.col("query_key") != "", F.col("key_model"))))
    q = q.withColumn("exact", F.when(F.col("model_path").isNotNull(), F.col("exact_model").isNotNull()))
    return q.drop("exact_model", "key_model").join(
        facts.drop("model_parts", "export_file", "name_keys"), ["workspace", "model_path"], "left"
    )


def match_queries(matched: DataFrame) -> DataFrame:
    """Columns: workspace, report, sql_path, model_path, exact, n_calls."""
    return matched.filter(F.col("model_path").isNotNull()).select(
        "workspace", "report", "sql_path", "model_path", "exact", "n_calls"
    )


def find_unmatched_queries(matched: DataFrame) -> DataFrame:
    """Columns: workspace, report, sql_path, query_key."""
    return matched.filter(F.col("model_path").isNull()).select("workspace", "report", "sql_path", "query_key")


def check_single_query(matched: DataFrame) -> DataFrame:
    """Columns: workspace, sql_path, model_path, n_calls, check."""
    return match_queries(matched).select(
        "workspace",
        "sql_path",
        "model_path",
        "n_calls",
        F.when(F.col("n_calls") == 0, "no_query").when(F.col("n_calls") > 1, "ambiguous").otherwise("single").alias("check"),
    )


def canonicalize_queries(queries: DataFrame) -> DataFrame:
    """Columns: workspace, sql_path, canonical_sql."""
    return queries.filter(F.col("sql").isNotNull()).select(
        "workspace", "sql_path", canonical_sql(F.col("sql")).alias("canonical_sql")
    )


def with_drift(matched: DataFrame) -> DataFrame:
    """Single-template matches with ``drifted``: canonical forms differ, or
    the query file could not be read."""
    single = matched.filter(F.col("n_calls") == 1)
    # Most files are as they were exported: the model's SQL and a line end.
    exported = (F.col("sql") == F.col("model_sql")) | (F.col("sql") == F.concat("model_sql", F.lit("\n")))
    same = F.when(exported, True).otherwise(canonical_sql(F.col("model_sql")) == canonical_sql(F.col("sql")))
    return single.withColumn("drifted", F.col("sql").isNull() | ~F.coalesce(same, F.lit(False)))


def detect_drift(matched: DataFrame) -> DataFrame:
    """Columns: workspace, sql_path, model_path, model_sql, drifted."""
    return with_drift(matched).select("workspace", "sql_path", "model_path", "model_sql", "drifted")


def with_encoding(drift: DataFrame) -> DataFrame:
    d = drift.filter(F.col("drifted") & F.col("sql").isNotNull())
    return d.withColumn("m_expr", encode_m_string(F.col("sql"), F.col("model_ph"), F.col("multiline")))


def encode_queries(drift: DataFrame) -> DataFrame:
    """Columns: workspace, sql_path, multiline, m_expr."""
    return with_encoding(drift).select("workspace", "sql_path", "multiline", "m_expr")


def with_rewrite(encoded: DataFrame, models: DataFrame) -> DataFrame:
    """Splice ``m_expr`` into the model text in place of the compared call's
    second argument, and check that re-reading the new text gives back the
    query file's SQL (``safe``)."""
    texts = models.select("workspace", F.col("path").alias("model_path"), "text")
    # Only the drifted models' texts are needed; the key list is small, so
    # adaptive execution can broadcast it instead of shuffling every text.
    texts = texts.join(encoded.select("workspace", "model_path").distinct(), ["workspace", "model_path"], "left_semi")
    texts = texts.dropDuplicates(["workspace", "model_path"])
    r = encoded.join(texts, ["workspace", "model_path"], "inner")
    replacement = F.concat(F.when(F.col("multiline"), F.lit("\n")).otherwise(F.lit(" ")), F.col("m_expr"))
    r = r.withColumn("new_text", F.overlay(F.col("text"), replacement, F.col("arg_start"), F.col("arg_len")))
    again = non_empty_templates(templates_in_text(F.col("new_text")))
    r = r.withColumn("_again", again)
    safe = (
        F.col("valid_utf8")
        & F.col("sql").isNotNull()
        & (F.size("_again") == 1)
        & F.coalesce(canonical_sql(F.element_at("_again", 1).sql) == canonical_sql(F.col("sql")), F.lit(False))
    )
    return r.withColumn("safe", safe).drop("_again")


def rewrite_models(encoded: DataFrame, models: DataFrame) -> DataFrame:
    """Columns: workspace, sql_path, model_path, new_text, safe."""
    return with_rewrite(encoded, models).select("workspace", "sql_path", "model_path", "new_text", "safe")


SYNC_COLUMNS = ["workspace", "report", "sql_path", "model_path", "status", "new_text"]


def sync_from(repo_files: DataFrame, report: str | None = None, parsed: DataFrame | None = None) -> DataFrame:
    """All sync columns, including internals used by reports."""
    # Three branches below start from the matches; store them once (small
    # rows, no file text).
    matched = materialize(match_all(repo_files, report, parsed))
    single = matched.filter(F.col("n_calls") == 1)
    last = single.groupBy("workspace", "model_path").agg(F.max(path_parts(F.col("sql_path"))).alias("_last"))
    matched = matched.join(last, ["workspace", "model_path"], "left").withColumn(
        "superseded", F.coalesce(path_parts(F.col("sql_path")) < F.col("_last"), F.lit(False))
    )
    # Comparing is costly text work, and two branches below need its outcome.
    drift = materialize(with_drift(matched.filter(~F.col("superseded"))))
    encoded = with_encoding(drift)
    # Only texts that are rewritten are decoded.
    drifted = encoded.select("workspace", F.col("model_path").alias("path")).distinct()
    models = model_texts(repo_files.join(drifted, ["workspace", "path"], "left_semi"), keyword=KEYWORD)
    rewritten = with_rewrite(encoded, models).select("workspace", "sql_path", "text", "new_text", "safe")
    out = matched.join(drift.select("workspace", "sql_path", "drifted"), ["workspace", "sql_path"], "left").join(
        rewritten, ["workspace", "sql_path"], "left"
    )
    status = (
        F.when(F.col("model_path").isNull(), "unmatched")
        .when(F.col("n_calls") == 0, "no_query")
        .when(F.col("n_calls") > 1, "ambiguous")
        .when(F.col("superseded"), "superseded")
        .when(~F.col("drifted"), "unchanged")
        .when(F.col("sql").isNull() | ~F.col("valid_utf8") | ~F.coalesce(F.col("safe"), F.lit(False)), "unsafe_rewrite")
        .otherwise("updated")
    )
    out = out.withColumn("status", status)
    return out.withColumn("new_text", F.when(F.col("status").isin("updated", "unsafe_rewrite"), F.col("new_text")))


def sync_query_sources(
    repo_files: DataFrame, report: str | None = None, parsed: DataFrame | None = None
) -> DataFrame:
    """The sync job: one row per query file with its status.

    Columns: workspace, report, sql_path, model_path, status, new_text.
    """
    return sync_from(repo_files, report, parsed).select(*SYNC_COLUMNS)


def placeholder_changes(matched: DataFrame) -> DataFrame:
    """Parameters a query file adds or drops compared with its model's SQL.

    Columns: workspace, sql_path, model_path, added, removed.
    """
    d = with_drift(matched).filter(F.col("sql").isNotNull())
    mine = F.array_distinct(placeholder_names(F.col("sql")))
    theirs = F.array_distinct(placeholder_names(F.col("model_sql")))
    d = d.select(
        "workspace",
        "sql_path",
        "model_path",
        F.array_sort(F.array_except(mine, theirs)).alias("added"),
        F.array_sort(F.array_except(theirs, mine)).alias("removed"),
    )
    return d.filter((F.size("added") > 0) | (F.size("removed") > 0))


def unsynced_models(repo_files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Model files below a syncable queries folder's parent with exactly one
    read query that no query file matches.

    Columns: workspace, report, query_dir, model_path, sql_file.
    """
    qdirs = resolve_query_dirs(repo_files).filter("syncable").select(
        "workspace", "report", "query_dir", parent_dir(F.col("query_dir")).alias("parent")
    )
    matched = match_all(repo_files, parsed=parsed)
    facts = model_facts(parsed).filter((F.col("n_calls") == 1) & F.col("model_is_read"))
    n = F.size("model_parts")
    expanded = facts.select(
        "workspace",
        "model_path",
        "export_file",
        F.explode(F.sequence(F.lit(0), n - 1)).alias("k"),
        "model_parts",
    ).select(
        "workspace", "model_path", "export_file",
        F.array_join(F.slice("model_parts", F.lit(1), F.col("k")), "/").alias("parent"),
    )
    below = expanded.join(qdirs, ["workspace", "parent"], "inner")
    used = matched.filter(F.col("model_path").isNotNull()).select("workspace", "model_path").distinct()
    return below.join(used, ["workspace", "model_path"], "left_anti").select(
        "workspace", "report", "query_dir", "model_path", F.col("export_file").alias("sql_file")
    )



def sync_edit_conflicts(
    base: DataFrame, current: DataFrame, parsed_base: DataFrame | None = None, parsed_current: DataFrame | None = None
) -> DataFrame:
    """For each drifted query of the ``current`` tree, which side was edited
    since the ``base`` tree: both, model_only, file_only, neither, or no_base
    where the pair did not exist. For both and model_only a sync would undo
    an edit made in the model. ``parsed_base`` and ``parsed_current`` take the
    results of ``parse_models`` over the trees, if there are any.

    Columns: workspace, report, sql_path, model_path, change.
    """
    pair = ["workspace", "sql_path", "model_path"]
    now = with_drift(match_all(current, parsed=parsed_current)).filter("drifted").select(*pair, "report", "model_sql", "sql")
    old = match_all(base, parsed=parsed_base).filter("n_calls = 1").select(
        *pair, F.col("model_sql").alias("old_model"), F.col("sql").alias("old_file"), F.lit(True).alias("known")
    )

    def edited(new, before):
        # Equal texts need no comparison form, and most texts are equal.
        new, before = F.col(new), F.col(before)
        same = F.when(new.eqNullSafe(before), True).otherwise(canonical_sql(new).eqNullSafe(canonical_sql(before)))
        return F.col("known") & ~same

    pairs = now.join(old, pair, "left").withColumns({"model": edited("model_sql", "old_model"), "file": edited("sql", "old_file")})
    change = (
        F.when(F.col("known").isNull(), "no_base")
        .when(F.col("model") & F.col("file"), "both")
        .when(F.col("model"), "model_only")
        .when(F.col("file"), "file_only")
        .otherwise("neither")
    )
    return pairs.select("workspace", "report", "sql_path", "model_path", change.alias("change"))


def roll_out_query_edits(repo_files: DataFrame) -> DataFrame:
    """Query files that still hold the SQL another query file was edited
    from, with the new SQL; a conflict where several edits disagree.

    Columns: workspace, report, sql_path, status, n_edits, source_workspace,
    source_path, new_sql.
    """
    form = lambda c: F.md5(canonical_sql(F.col(c)))
    edits = materialize(
        sync_from(repo_files).filter("status = 'updated'")
        .select("workspace", "sql_path", "sql", form("model_sql").alias("old"), form("sql").alias("new"))
    )
    first = F.min(F.struct("workspace", path_parts(F.col("sql_path")).alias("parts"), "sql_path", "sql")).alias("first")
    rules = edits.groupBy("old").agg(F.count("*").alias("n_edits"), (F.min("new") == F.max("new")).alias("agree"), first)
    files = scan_query_files(repo_files).filter(F.col("is_direct") & F.col("sql").isNotNull())
    files = files.join(edits, ["workspace", "sql_path"], "left_anti")
    source = {"source_workspace": "workspace", "source_path": "sql_path", "new_sql": "sql"}
    return files.withColumn("old", form("sql")).join(rules, "old").select(
        "workspace", "report", "sql_path", F.when(F.col("agree"), "ready").otherwise("conflict").alias("status"), "n_edits",
        *(F.when(F.col("agree"), F.col(f"first.{c}")).alias(name) for name, c in source.items()),
    )
