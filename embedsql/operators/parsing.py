"""What a model file says, parsed once and shared by extraction and sync.

Parsing depends on a file's bytes alone. With a store, its results are kept
under the hash of the bytes, so a later run over the same or a slightly
changed tree parses only contents it has never seen, whatever their path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedsql.functions.mquery import KEYWORD, is_fenced_source, templates_in_text
from embedsql.functions.text import WS_CLASS, lit_re, name_key
from embedsql.runtime import materialize, read_store
from embedsql.sources.repo import model_texts


def _declaration_re(word: str, gap: str) -> str:
    """A declared name after ``word``, which must not end a longer word. That
    is looked at only where ``word`` stands, not at each character."""
    return rf"(?i){word}(?<![\p{{L}}\p{{N}}_]{word}){WS_CLASS}{gap}['\"]?([^'\">\r\n]+)"


# Declared names: after "table" or "query" and white space, or after "name:".
DECLARATION_RES = [_declaration_re("table", "+"), _declaration_re("query", "+"), _declaration_re("name:", "*")]
FILE_COLUMNS = ["workspace", "report", "path", "stem"]
CONTENT_COLUMNS = ["calls", "declared_keys", "fenced", "valid_utf8"]


def declared_keys(text) -> F.Column:
    """Distinct normalised names that a model text declares ('' included)."""
    declared = [F.regexp_extract_all(text, lit_re(p), 1) for p in DECLARATION_RES]
    return F.array_distinct(F.transform(F.array_distinct(F.concat(*declared)), name_key))


def parse_texts(models: DataFrame) -> DataFrame:
    """Parse model text rows that hold the keyword, each where it lies.

    Adds ``calls`` (see ``templates_in_text``), ``declared_keys`` and
    ``fenced`` and drops the text; columns nobody reads cost nothing.
    """
    with_keyword = models.filter(F.col("text").contains(KEYWORD))
    return with_keyword.select(
        *[c for c in models.columns if c != "text"],
        templates_in_text(F.col("text")).alias("calls"),
        declared_keys(F.col("text")).alias("declared_keys"),
        is_fenced_source(F.col("text")).alias("fenced"),
    )


def parse_models(repo_files: DataFrame, report: str | None = None, store: str | None = None) -> DataFrame:
    """One row per crawled model file that holds the keyword; copies of a row
    are not yet removed.

    ``store`` is a folder that keeps parsed contents between runs; contents
    not in it are parsed and appended. Two runs that append the same content
    leave equal rows, which readers count once.

    Columns: workspace, report, path, stem, calls, declared_keys, fenced,
    valid_utf8.
    """
    models = model_texts(repo_files, report, keyword=KEYWORD)
    if store is None:
        return parse_texts(models).select(*FILE_COLUMNS, *CONTENT_COLUMNS)
    spark = repo_files.sparkSession
    files = models.select(*FILE_COLUMNS, "content_key")
    known = read_store(spark, store)
    if known is not None:
        # Keys are small; texts are only read again for unknown ones.
        unknown = files.select("content_key").distinct().join(known, "content_key", "left_anti")
        models = models.join(unknown, "content_key", "left_semi")
    parsed = parse_texts(models).select("content_key", *CONTENT_COLUMNS)
    parsed.dropDuplicates(["content_key"]).write.mode("append").parquet(store)
    contents = spark.read.parquet(store).dropDuplicates(["content_key"])
    return files.join(contents, "content_key").select(*FILE_COLUMNS, *CONTENT_COLUMNS)


def carry_over(parsed: DataFrame, unchanged: DataFrame, changed: DataFrame) -> DataFrame:
    """The parsed files of a later tree, from those of an earlier one
    (``parsed``, stored). ``unchanged`` names the files that are still as they
    were; only the ``changed`` ones are parsed."""
    key = ["workspace", "path"]
    again = materialize(parse_models(changed).select(*parsed.columns))
    return parsed.join(unchanged.select(*key), key, "left_semi").unionByName(again)
