"""Dependencies between the named M expressions of a model.

``expressions.tmdl`` declares parameters and shared queries, one
``expression <name> = ...`` block each. A block refers to another when the
other's name appears in its body outside string literals as a whole name.
The transitive closure is computed by breadth-first expansion with joins,
one round per chain length, until a round adds nothing.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedsql.operators.params import expressions_files
from embedsql.runtime import materialize

_NAME_CHARS = r"\p{L}\p{N}_."
# The name is quoted, with '' for one quote, or runs up to the next space. The
# repeats are possessive: others recurse once per character.
_HEADER_RE = r"^expression[ \t]+('[^'\n]*+(?:''[^'\n]*+)*+'|[^ \n]+)"


def expression_blocks(models: DataFrame) -> DataFrame:
    """One row per expression: workspace, path, expression, body (string
    literals blanked), is_parameter."""
    e = expressions_files(models)
    text = F.regexp_replace("text", r"\A\x{FEFF}", "")  # a byte-order mark is no part of the first line
    blocks = e.select(
        "workspace", "path", F.explode(F.split(text, r"(?m)^(?=expression[ \t])", -1)).alias("block")
    ).filter(F.col("block").rlike(r"^expression[ \t]"))
    raw = F.regexp_extract(F.col("block"), _HEADER_RE, 1)
    name = F.when(raw.startswith("'") & raw.endswith("'") & (F.length(raw) >= 2),
                  F.replace(F.substring(raw, 2, F.length(raw) - 2), F.lit("''"), F.lit("'"))).otherwise(raw)
    body = F.substring(F.col("block"), F.length(F.regexp_extract(F.col("block"), _HEADER_RE, 0)) + 1, 1 << 30)
    first_line = F.regexp_extract(F.col("block"), r"^[^\n]*", 0)
    return blocks.select(
        "workspace",
        "path",
        name.alias("expression"),
        F.regexp_replace(body, r'"[^"]*"?', " ").alias("body"),
        first_line.contains("IsParameterQuery=true").alias("is_parameter"),
    )


def direct_references(blocks: DataFrame) -> DataFrame:
    """(workspace, path, src, dst): dst's name occurs in src's body."""
    plain = blocks.filter(F.col("expression").rlike(rf"^[{_NAME_CHARS}]+$"))
    special = blocks.filter(~F.col("expression").rlike(rf"^[{_NAME_CHARS}]+$") & (F.col("expression") != ""))
    tokens = blocks.select(
        "workspace", "path", F.col("expression").alias("src"),
        F.explode(F.array_distinct(F.regexp_extract_all(F.col("body"), F.lit(rf"[{_NAME_CHARS}]+"), 0))).alias("dst"),
    )
    by_token = tokens.join(
        plain.select("workspace", "path", F.col("expression").alias("dst")), ["workspace", "path", "dst"], "left_semi"
    )
    # Names with other characters (spaces, quotes) cannot be tokens; they are
    # few per file and are searched for directly.
    pattern = F.concat(
        F.lit(rf"(?<![{_NAME_CHARS}])\Q"), F.col("dst"), F.lit(rf"\E(?![{_NAME_CHARS}])")
    )
    by_search = (
        blocks.select("workspace", "path", F.col("expression").alias("src"), "body")
        .join(special.select("workspace", "path", F.col("expression").alias("dst")), ["workspace", "path"])
        .filter(F.regexp_like(F.col("body"), pattern))
        .select("workspace", "path", "src", "dst")
    )
    return by_token.unionByName(by_search).filter(F.col("src") != F.col("dst")).distinct()


def expression_dependency_closure(models: DataFrame) -> DataFrame:
    """Every expression each expression depends on, directly or through
    others, with the shortest chain length.

    Columns: workspace, path, expression, depends_on, depth, is_parameter.
    """
    blocks = materialize(expression_blocks(models))
    edges = materialize(direct_references(blocks))
    keys = ["workspace", "path", "src", "dst"]
    found = edges.withColumn("depth", F.lit(1))
    frontier = found
    for depth in itertools.count(2):
        step = (
            frontier.select("workspace", "path", "src", F.col("dst").alias("mid"))
            .join(edges.select("workspace", "path", F.col("src").alias("mid"), "dst"), ["workspace", "path", "mid"])
            .filter(F.col("src") != F.col("dst"))
            .select(*keys)
            .distinct()
            .join(found.select(*keys), keys, "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        step = materialize(step)
        if step.limit(1).count() == 0:
            break
        found = materialize(found.unionByName(step))
        frontier = step
    params = blocks.select("workspace", "path", F.col("expression").alias("dst"), "is_parameter").dropDuplicates(
        ["workspace", "path", "dst"]
    )
    out = found.join(params, ["workspace", "path", "dst"], "left")
    return out.select(
        "workspace",
        "path",
        F.col("src").alias("expression"),
        F.col("dst").alias("depends_on"),
        F.col("depth").cast("int").alias("depth"),
        F.coalesce(F.col("is_parameter"), F.lit(False)).alias("is_parameter"),
    )
