"""How the query catalog changed from day to day as commits came in.

No tree is rebuilt. A report's catalog can only change on days with a commit
to it, so only those days are looked at, as snapshots of file names and content
hashes. Each distinct content is parsed once and joined to its snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedsql.functions.mquery import KEYWORD
from embedsql.functions.text import file_name, stem_of
from embedsql.operators.commits import unique_changes
from embedsql.operators.extract import catalog_from_parsed
from embedsql.operators.layout import SEMANTIC_MODEL_SUFFIX, resolve_report_roots
from embedsql.operators.parsing import parse_texts
from embedsql.runtime import materialize
from embedsql.sources.repo import is_model_file, model_texts

FILE = ["workspace", "path"]
UNIT = ["workspace", "unit"]


def daily_versions(repo_files: DataFrame, file_commits: DataFrame) -> DataFrame:
    """The state of each file at the end of every day that changed it.

    ``first_day`` is null for the crawled state, which holds before the first
    commit; ``next_day`` is the day of the state that follows. Commits older
    than the crawled file change nothing.

    Columns: workspace, path, report, first_day, next_day, exists, content_key.
    """
    key = F.md5("content").alias("content_key")
    crawled = repo_files.select(*FILE, "modified_at", key).dropDuplicates(FILE)
    newest = F.max(F.struct("committed_at", "commit_id", (F.col("op") != "delete").alias("exists"), "content_key")).alias("v")
    commits = unique_changes(file_commits).select(*FILE, "committed_at", "commit_id", "op", key)
    commits = commits.join(crawled.select(*FILE, "modified_at"), FILE, "left")
    commits = commits.where("modified_at IS NULL OR committed_at >= modified_at")
    days = commits.groupBy(*FILE, F.to_date("committed_at").alias("first_day")).agg(newest)
    states = days.select(*FILE, "first_day", "v.exists", "v.content_key").unionByName(
        crawled.select(*FILE, F.lit(None).cast("date").alias("first_day"), F.lit(True).alias("exists"), "content_key")
    )
    # A file has one state for each day at most, so this list is bounded.
    following = states.groupBy(*FILE).agg(F.array_sort(F.collect_set("first_day")).alias("days"))
    after = F.filter("days", lambda d: F.col("first_day").isNull() | (d > F.col("first_day")))
    return states.join(following, FILE).select(
        *FILE, F.split("path", "/", 2)[0].alias("report"), "first_day", F.get(after, F.lit(0)).alias("next_day"),
        "exists", "content_key",
    )


def catalog_history_by_commit(repo_files: DataFrame, file_commits: DataFrame) -> DataFrame:
    """How many ok catalog entries each day's commits added, removed or
    changed, for days where one of these is not zero. A change undone on the
    same day counts nothing.

    Columns: workspace, day, n_added, n_removed, n_changed.
    """
    # Reports share a queries folder only where models lie at the top level.
    top = F.col("report").endswith(SEMANTIC_MODEL_SUFFIX) | (F.col("report") == "queries")
    versions = materialize(
        daily_versions(repo_files, file_commits).withColumn("unit", F.when(top, F.lit("")).otherwise(F.col("report")))
    )
    days = versions.groupBy(*UNIT).agg(F.array_sort(F.collect_set("first_day")).alias("days")).where(F.size("days") > 0)
    days = materialize(days)

    # Snapshot 0 is the crawled tree, snapshot n the end of the unit's n-th day.
    holds = lambda d: (F.col("first_day").isNull() | (d >= F.col("first_day"))) & (
        F.col("next_day").isNull() | (d < F.col("next_day"))
    )
    numbers = F.filter(F.sequence(F.lit(1), F.size("days")), lambda n: holds(F.element_at("days", n)))
    numbers = F.when(F.col("first_day").isNull(), F.concat(F.array(F.lit(0)), numbers)).otherwise(numbers)
    files = versions.where("exists").join(days, UNIT).withColumn("snapshot", F.explode(numbers))
    # Each snapshot goes through the catalog job as a workspace of its own.
    own = F.to_json(F.struct("workspace", "unit", "snapshot"))
    files = materialize(files.select(own.alias("workspace"), "report", "path", "content_key"))

    contents = [
        t.select("workspace", "report", "path", "content").where(is_model_file(F.col("path")))
        for t in (repo_files, file_commits)
    ]
    parsed = parse_texts(model_texts(contents[0].unionByName(contents[1]), keyword=KEYWORD))
    parsed = parsed.select(F.lower(F.hex("content_key")).alias("content_key"), "calls").dropDuplicates(["content_key"])
    models = files.where(is_model_file(F.col("path"))).join(parsed, "content_key")
    models = models.withColumn("stem", stem_of(file_name(F.col("path"))))
    catalog = catalog_from_parsed(models, resolve_report_roots(files)).where("status = 'ok'")

    # Each entry stands in its own snapshot as ``now`` and in the next one as ``before``.
    entry = catalog.select(
        F.from_json("workspace", "workspace string, unit string, snapshot int").alias("s"),
        "query_dir", "sql_file", "fingerprint",
    ).select("s.*", "query_dir", "sql_file", "fingerprint")
    none = F.lit(None).cast("string")
    sides = entry.withColumns({"now": F.col("fingerprint"), "before": none}).unionByName(
        entry.withColumns({"snapshot": F.col("snapshot") + 1, "now": none, "before": F.col("fingerprint")})
    )
    pairs = sides.groupBy(*UNIT, "snapshot", "query_dir", "sql_file").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    pairs = pairs.join(days, UNIT).where(F.col("snapshot").between(1, F.size("days")))
    counts = pairs.groupBy("workspace", F.element_at("days", F.col("snapshot")).alias("day")).agg(
        F.count_if(F.col("before").isNull()).alias("n_added"),
        F.count_if(F.col("now").isNull()).alias("n_removed"),
        F.count_if(F.col("now") != F.col("before")).alias("n_changed"),
    )
    return counts.where("n_added + n_removed + n_changed > 0")
