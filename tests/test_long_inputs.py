"""Inputs that are long or lie exactly on a limit."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from embedsql.functions.mquery import calls_in_text, encode_m_string, render_template
from embedsql.functions.sqltext import is_read_query
from embedsql.functions.text import WS_CLASS, strip_ws
from embedsql.operators.analytics import shared_query_clusters
from embedsql.operators.components import connected_components


def test_long_comment_header(spark):
    df = spark.range(1).select(F.concat(F.repeat(F.lit("-- note\n"), 100_000), F.lit("SELECT 1")).alias("sql"))
    assert df.select(is_read_query(F.col("sql"))).first()[0]


def test_long_call_arguments(spark):
    sql = '"' + 'x"", (y' * 100_000 + '"'
    source = "[" + '("a"),' * 50_000 + "]"
    text = f"Value.NativeQuery({source}, {sql}) Value.NativeQuery(a, [" + "(1)," * 100_000
    df = spark.createDataFrame([(text,)], "text string")
    found = df.select(calls_in_text(F.col("text")).alias("c")).first().c
    assert [(c.m_arg, c.malformed) for c in found] == [(" " + sql, False), (None, True)]
    assert text[found[0].arg_start - 1 :][: found[0].arg_len] == " " + sql


def test_arguments_of_many_pieces(spark):
    df = spark.createDataFrame([('"a""b" & p & ' * 20_000 + '"c' + '""' * 100_000 + '"',)], "m string")
    found = df.select(render_template(F.col("m")).alias("r")).first().r
    assert found.sql == 'a"b{{p}}' * 20_000 + "c" + '"' * 100_000
    assert (found.placeholders, found.bad) == (["p"] * 20_000, False)


def test_long_chain_of_reports_is_one_cluster(spark):
    rows = [("w", f"r{i:04}", "ok", f"f{i + j}") for i in range(300) for j in (0, 1)]
    catalog = spark.createDataFrame(rows, "workspace string, report string, status string, fingerprint string")
    found = shared_query_clusters(catalog).select("component_report", "component_size").distinct().collect()
    assert [tuple(r) for r in found] == [("r0000", 300)]


def test_components_of_pairs_and_stars(spark):
    edges = spark.createDataFrame([(5, 4), (4, 9), (1, 2), *((100, i) for i in range(101, 140))], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {4: 4, 5: 4, 9: 4, 1: 1, 2: 1} | {i: 100 for i in range(100, 140)}


def test_parameters_after_an_open_brace_stay_dynamic(spark):
    df = spark.createDataFrame([("'{{1,2' || {{bpid}} || {{f({{1}})}}", ["bpid", "f({{1}})"])], "sql string, own array<string>")
    out = df.select(encode_m_string(F.col("sql"), F.col("own"), F.lit(False))).first()[0]
    assert out == "\"#(lf)'{{1,2' || \" & bpid & \" || \" & f({{1}}) & \"#(lf)\""


def test_long_gaps_are_trimmed_in_one_pass(spark):
    gap = "a" + " " * 400_000 + "b"
    start = time.monotonic()
    got = spark.createDataFrame([(f"　{gap}\n",)], "t string").select(strip_ws(F.col("t")).alias("t")).first().t
    assert got == gap
    assert time.monotonic() - start < 20


def test_trimming_knows_every_white_space_character(spark):
    chars = spark.createDataFrame([(chr(c),) for c in range(0x10000) if not 0xD800 <= c < 0xE000], "c string")
    trimmed = chars.select("c", (strip_ws(F.col("c")) == "").alias("gone"), F.col("c").rlike(WS_CLASS).alias("space"))
    assert trimmed.where("gone != space").count() == 0
    assert trimmed.where("gone").count() == 29
