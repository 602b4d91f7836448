"""Every job over the stored tables, as ``run_<name>(spark, tables_dir)``.

``tables_dir`` is a folder holding ``repo_files.parquet`` (and, for the
jobs that need them, ``file_commits``, ``param_requests`` and
``environments``). Each function returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedsql.operators import analytics as A
from embedsql.operators import commits as C
from embedsql.operators import extract as X
from embedsql.operators import params as P
from embedsql.operators import reformat as R
from embedsql.operators import sync as S
from embedsql.operators import tree as T
from embedsql.operators.history import catalog_history_by_commit
from embedsql.operators.layout import resolve_query_dirs, resolve_report_roots
from embedsql.operators.parsing import carry_over, parse_models
from embedsql.operators.summary import summarize_run
from embedsql.plans.release import release_report_tree
from embedsql.runtime import checkpoint_dir, materialize
from embedsql.sinks.files import apply_to_tree, changed_file_actions, query_catalog_actions
from embedsql.sinks.tree_store import adopt_tree, publish_changes, read_tree, store_actions
from embedsql.functions.mquery import KEYWORD
from embedsql.functions.text import file_name
from embedsql.sources.repo import model_texts, read_table, scan_model_files, scan_query_files


def _tree_store(spark: SparkSession, tables_dir: str) -> str:
    """A new store whose first tree is the crawled table, read in place."""
    store = f"{checkpoint_dir(spark)}/trees/{uuid.uuid4().hex}"
    adopt_tree(spark, store, f"{tables_dir.rstrip('/')}/repo_files.parquet")
    return store


def _repo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "repo_files")


def _catalog_full(repo: DataFrame) -> DataFrame:
    return X.catalog_from_models(model_texts(repo, keyword=KEYWORD), resolve_report_roots(repo))


# ---- scans and layout ---------------------------------------------------------

def run_scan_model_files(spark, tables_dir):
    return scan_model_files(_repo(spark, tables_dir))


def run_scan_query_files(spark, tables_dir):
    return scan_query_files(_repo(spark, tables_dir))


def run_resolve_report_roots(spark, tables_dir):
    return resolve_report_roots(_repo(spark, tables_dir))


def run_resolve_query_dirs(spark, tables_dir):
    return resolve_query_dirs(_repo(spark, tables_dir))


# ---- extraction -----------------------------------------------------------------

def _unique_calls(repo: DataFrame, keep: list[str]) -> DataFrame:
    """Calls of every crawled model row; copies of a file give identical
    rows, removed here instead of shuffling the file texts."""
    return X.find_calls(model_texts(repo, keyword=KEYWORD), keep=keep).dropDuplicates(["workspace", "path", "call_no"])


def run_extract_native_queries(spark, tables_dir):
    calls = _unique_calls(_repo(spark, tables_dir), ["workspace", "path"])
    return calls.select("workspace", "path", "call_no", "arg_start", "arg_len", "m_arg", "malformed")


def run_render_sql_templates(spark, tables_dir):
    return X.render_sql_templates(_unique_calls(_repo(spark, tables_dir), ["workspace", "path"]))


def run_filter_read_queries(spark, tables_dir):
    calls = _unique_calls(_repo(spark, tables_dir), ["workspace", "path"])
    return X.filter_read_queries(X.add_templates(calls))


def _read_calls_with_dirs(repo):
    calls = X.stored_calls(parse_models(repo)).select("workspace", "path", "stem", F.inline("calls"))
    calls = calls.dropDuplicates(["workspace", "path", "call_no"])
    calls = X.attach_roots(calls, resolve_report_roots(repo))
    from embedsql.functions.sqltext import is_read_query

    # Stored, since finding the first of equal calls reads them twice.
    return materialize(calls.filter(~F.col("malformed") & (F.col("sql") != "") & is_read_query(F.col("sql"))))


def run_dedupe_queries(spark, tables_dir):
    reads = _read_calls_with_dirs(_repo(spark, tables_dir))
    return X.dedupe_queries(reads).select("workspace", "query_dir", "path", "call_no", "fingerprint", "kept")


def run_name_queries(spark, tables_dir):
    return X.name_queries(scan_model_files(_repo(spark, tables_dir)))


def run_find_name_collisions(spark, tables_dir):
    from embedsql.functions.text import export_sql_file

    reads = _read_calls_with_dirs(_repo(spark, tables_dir)).withColumn("sql_file", export_sql_file(F.col("stem")))
    kept = X.dedupe_queries(reads).filter("kept")
    return X.find_name_collisions(kept)


def run_extract_query_catalog(spark, tables_dir):
    return X.build_query_catalog(_repo(spark, tables_dir))


def run_write_query_catalog(spark, tables_dir):
    store = _tree_store(spark, tables_dir)
    tree = read_tree(spark, store)
    roots = resolve_report_roots(tree)
    actions = materialize(query_catalog_actions(X.catalog_from_parsed(X.stored_calls(parse_models(tree)), roots), roots, tree))
    store_actions(actions, tree, store)
    return actions


# ---- catalog reports ------------------------------------------------------------

def run_query_placeholders(spark, tables_dir):
    return A.query_placeholders(_catalog_full(_repo(spark, tables_dir)))


def run_non_read_calls_audit(spark, tables_dir):
    return A.non_read_calls_audit(_catalog_full(_repo(spark, tables_dir)))


def run_shared_templates_across_reports(spark, tables_dir):
    return A.shared_templates_across_reports(_catalog_full(_repo(spark, tables_dir)))


def run_largest_templates(spark, tables_dir):
    return A.largest_templates(_catalog_full(_repo(spark, tables_dir)))


def run_referenced_db_tables(spark, tables_dir):
    return A.referenced_db_tables(_catalog_full(_repo(spark, tables_dir)))


def run_top_referenced_db_tables(spark, tables_dir):
    return A.top_referenced_db_tables(_catalog_full(_repo(spark, tables_dir)))


def run_catalog_status_cube(spark, tables_dir):
    return A.catalog_status_cube(_catalog_full(_repo(spark, tables_dir)))


def run_approx_distinct_templates(spark, tables_dir):
    return A.approx_distinct_templates(_catalog_full(_repo(spark, tables_dir)))


def run_template_length_quantiles(spark, tables_dir):
    return A.template_length_quantiles(_catalog_full(_repo(spark, tables_dir)))


def run_near_duplicate_templates(spark, tables_dir):
    return A.near_duplicate_templates(_catalog_full(_repo(spark, tables_dir)))


def run_shared_query_clusters(spark, tables_dir):
    return A.shared_query_clusters(_catalog_full(_repo(spark, tables_dir)))


# ---- tree checks ----------------------------------------------------------------

def run_quarantine_unreadable_files(spark, tables_dir):
    return T.quarantine_unreadable_files(_repo(spark, tables_dir))


def run_crawler_repeats(spark, tables_dir):
    return T.crawler_repeats(_repo(spark, tables_dir))


def run_report_inventory(spark, tables_dir):
    repo = _repo(spark, tables_dir)
    return T.report_inventory(repo, _catalog_full(repo))


def run_unsyncable_query_dirs(spark, tables_dir):
    return T.unsyncable_query_dirs(_repo(spark, tables_dir))


def run_roots_without_queries(spark, tables_dir):
    repo = _repo(spark, tables_dir)
    return T.roots_without_queries(repo, _catalog_full(repo))


def run_model_changed_after_extract(spark, tables_dir):
    return T.model_changed_after_extract(_repo(spark, tables_dir))


def run_model_text_bytes_by_report(spark, tables_dir):
    return T.model_text_bytes_by_report(model_texts(_repo(spark, tables_dir)))


def run_database_table_usage(spark, tables_dir):
    repo = _repo(spark, tables_dir)
    files = repo.filter(file_name(F.col("path")) == P.EXPRESSIONS_FILE)
    return A.database_table_usage(_catalog_full(repo), P.report_parameters(scan_model_files(files)), resolve_report_roots(repo))


# ---- sync -----------------------------------------------------------------------

def run_model_name_keys(spark, tables_dir):
    return S.model_name_keys(scan_model_files(_repo(spark, tables_dir)))


def run_match_queries(spark, tables_dir):
    return S.match_queries(S.match_all(_repo(spark, tables_dir)))


def run_find_unmatched_queries(spark, tables_dir):
    return S.find_unmatched_queries(S.match_all(_repo(spark, tables_dir)))


def run_check_single_query(spark, tables_dir):
    return S.check_single_query(S.match_all(_repo(spark, tables_dir)))


def run_canonicalize_queries(spark, tables_dir):
    return S.canonicalize_queries(scan_query_files(_repo(spark, tables_dir)))


def run_detect_drift(spark, tables_dir):
    return S.detect_drift(S.match_all(_repo(spark, tables_dir)))


def run_encode_queries(spark, tables_dir):
    return S.encode_queries(S.with_drift(S.match_all(_repo(spark, tables_dir))))


def run_rewrite_models(spark, tables_dir):
    repo = _repo(spark, tables_dir)
    encoded = S.with_encoding(S.with_drift(S.match_all(repo)))
    return S.rewrite_models(encoded, model_texts(repo, keyword=KEYWORD))


def run_sync_query_sources(spark, tables_dir):
    return S.sync_query_sources(_repo(spark, tables_dir))


def run_placeholder_changes(spark, tables_dir):
    return S.placeholder_changes(S.match_all(_repo(spark, tables_dir)))


def run_unsynced_models(spark, tables_dir):
    repo = _repo(spark, tables_dir)
    return S.unsynced_models(repo, materialize(parse_models(repo)))


def run_drift_summary_by_report(spark, tables_dir):
    s = S.sync_query_sources(_repo(spark, tables_dir))
    return s.groupBy("workspace", "report").agg(
        F.count_if(F.col("status") == "unchanged").alias("n_unchanged"),
        F.count_if(F.col("status") == "updated").alias("n_updated"),
        F.count_if(F.col("status") == "unsafe_rewrite").alias("n_unsafe"),
        F.count_if(F.col("status") == "unmatched").alias("n_unmatched"),
        F.count_if(F.col("status").isin("no_query", "ambiguous")).alias("n_blocked"),
        F.count_if(F.col("status") == "superseded").alias("n_superseded"),
        F.count_distinct(F.when(F.col("status") == "updated", F.col("model_path"))).alias("n_models_updated"),
    )


def run_roll_out_query_edits(spark, tables_dir):
    return S.roll_out_query_edits(_repo(spark, tables_dir))


def run_sync_edit_conflicts(spark, tables_dir):
    repo = _repo(spark, tables_dir)
    state = materialize(run_apply_file_commits(spark, tables_dir))
    parsed = materialize(parse_models(repo))
    parsed_now = carry_over(parsed, state.filter("source = 'tree'"), C.as_repo_files(state.filter("source = 'commit'")))
    return S.sync_edit_conflicts(repo, C.as_repo_files(state), parsed, parsed_now)


# ---- formatting and writes -------------------------------------------------------

def run_reformat_queries(spark, tables_dir):
    return R.reformat_queries(scan_query_files(_repo(spark, tables_dir)), R.upper_keywords)


def run_format_query_files(spark, tables_dir):
    return R.format_query_files(_repo(spark, tables_dir), R.trim_line_ends)


def changes_to_write(repo: DataFrame) -> DataFrame:
    """New texts from sync (updated models) and format (formatted query
    files), with each file's current text as those jobs read it."""
    from_sync = S.sync_from(repo).filter(F.col("status") == "updated").select(
        "workspace", F.col("model_path").alias("path"), "text", "new_text"
    )
    from_format = R.format_from(repo, R.trim_line_ends).filter(F.col("status") == "formatted").select(
        "workspace", F.col("sql_path").alias("path"), F.col("sql").alias("text"), F.col("new_sql").alias("new_text")
    )
    return from_sync.unionByName(from_format)


def run_write_changed_files(spark, tables_dir):
    store = _tree_store(spark, tables_dir)
    tree = read_tree(spark, store)
    actions = materialize(changed_file_actions(changes_to_write(tree)))
    store_actions(actions, tree, store)
    return actions


def run_summarize_run(spark, tables_dir):
    repo = _repo(spark, tables_dir)
    parsed = materialize(parse_models(repo))
    return summarize_run(
        X.build_query_catalog(repo, parsed=parsed),
        S.sync_query_sources(repo, parsed=parsed),
        R.format_query_files(repo, R.trim_line_ends),
    )


def run_resync_after_extract(spark, tables_dir):
    repo = _repo(spark, tables_dir)
    roots = resolve_report_roots(repo)
    parsed = materialize(parse_models(repo))
    actions = materialize(query_catalog_actions(X.catalog_from_parsed(parsed, roots), roots, repo))
    new_tree = apply_to_tree(repo, actions)
    written = actions.filter(F.col("action") == "written").select("workspace", F.col("path").alias("sql_path"))
    # Only query files were written, so the models are as they were parsed.
    synced = S.sync_query_sources(new_tree, parsed=parsed).join(written, ["workspace", "sql_path"], "inner")
    holds = F.col("status").isin("unchanged", "superseded", "ambiguous")
    return synced.select("workspace", "sql_path", "status", holds.alias("holds"))


# ---- parameters -------------------------------------------------------------------

def _params_inputs(spark, tables_dir):
    return (
        _repo(spark, tables_dir),
        read_table(spark, tables_dir, "param_requests"),
        read_table(spark, tables_dir, "environments"),
    )


def run_param_request_validation(spark, tables_dir):
    repo, requests, envs = _params_inputs(spark, tables_dir)
    return P.param_request_validation(requests, envs, repo)


def run_report_parameters(spark, tables_dir):
    return P.report_parameters(scan_model_files(_repo(spark, tables_dir)))


def run_env_param_drift(spark, tables_dir):
    repo, requests, envs = _params_inputs(spark, tables_dir)
    return P.env_param_drift(scan_model_files(repo), P.winning_requests(requests, envs, repo))


def run_update_environment_parameters(spark, tables_dir):
    repo, requests, envs = _params_inputs(spark, tables_dir)
    return P.parameter_updates(repo, requests, envs)


def onboard_merchant_reports(repo: DataFrame, requests: DataFrame, envs: DataFrame) -> DataFrame:
    """Apply the winning parameter requests, then sync over the new tree."""
    updates = P.parameter_updates(repo, requests, envs)
    actions = updates.select(
        "workspace", "path", F.lit("written").alias("action"), F.col("new_text").alias("content")
    )
    new_tree = apply_to_tree(repo, actions)
    changed = updates.select("workspace", "report").distinct().withColumn("params_changed", F.lit(True))
    synced = S.sync_query_sources(new_tree)
    return synced.join(changed, ["workspace", "report"], "left").select(
        *S.SYNC_COLUMNS, F.coalesce(F.col("params_changed"), F.lit(False)).alias("params_changed")
    )


def run_onboard_merchant_report(spark, tables_dir):
    repo, requests, envs = _params_inputs(spark, tables_dir)
    return onboard_merchant_reports(repo, requests, envs)


# ---- commits ----------------------------------------------------------------------

def run_apply_file_commits(spark, tables_dir):
    store = _tree_store(spark, tables_dir)
    publish_changes(C.commit_changes(read_tree(spark, store), read_table(spark, tables_dir, "file_commits")), store)
    return C.tree_state_of(read_tree(spark, store))


def run_release_report_tree(spark, tables_dir):
    names = ("file_commits", "param_requests", "environments")
    tables = [read_table(spark, tables_dir, name) for name in names]
    return release_report_tree(spark, _tree_store(spark, tables_dir), *tables, R.trim_line_ends)


def run_catalog_history_by_commit(spark, tables_dir):
    return catalog_history_by_commit(_repo(spark, tables_dir), read_table(spark, tables_dir, "file_commits"))


def run_file_version_history(spark, tables_dir):
    return C.file_version_history(_repo(spark, tables_dir), read_table(spark, tables_dir, "file_commits"))


def run_query_commit_review(spark, tables_dir):
    return C.query_commit_review(_repo(spark, tables_dir), read_table(spark, tables_dir, "file_commits"))


def run_catalog_diff_after_commits(spark, tables_dir):
    repo = _repo(spark, tables_dir)
    state = run_apply_file_commits(spark, tables_dir)
    # The catalog needs the names of all files, but only the contents that commits changed.
    after = materialize(state.select("workspace", "report", "path", "source"))
    parsed = X.stored_calls(parse_models(repo))
    parsed_after = carry_over(parsed, after.filter("source = 'tree'"), C.as_repo_files(state.filter("source = 'commit'")))
    key = ["workspace", "query_dir", "sql_file"]
    before = X.build_query_catalog(repo, parsed=parsed).filter(F.col("status") == "ok").select(*key, F.col("fingerprint").alias("fingerprint_before"))
    later = X.build_query_catalog(after, parsed=parsed_after).filter(F.col("status") == "ok").select(*key, F.col("fingerprint").alias("fingerprint_after"))
    j = before.join(later, key, "full_outer")
    change = (
        F.when(F.col("fingerprint_before").isNull(), "added")
        .when(F.col("fingerprint_after").isNull(), "removed")
        .when(F.col("fingerprint_before") != F.col("fingerprint_after"), "changed")
    )
    return j.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        *key, "change", "fingerprint_before", "fingerprint_after"
    )


def run_expression_dependency_closure(spark, tables_dir):
    from embedsql.operators.expressions import expression_dependency_closure

    return expression_dependency_closure(scan_model_files(_repo(spark, tables_dir)))
