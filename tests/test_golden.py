"""Hand-written cases for the text rules: rendering, the read test, names,
the comparison form and encoding. All inputs are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from embedsql.functions.mquery import encode_m_string, templates_in_text
from embedsql.functions.sqltext import canonical_sql, is_read_query
from embedsql.functions.text import export_sql_file, name_key

NQ = "Value.NativeQuery"

RENDER_CASES = [
    (f'{NQ}(db, "SELECT 1", null)', ["SELECT 1"]),
    (f'{NQ}(db, "#(lf)SELECT ""A""#(tab)FROM t#(lf)", null)', ['SELECT "A"\tFROM t']),
    (f"{NQ}(db, \"SELECT '\" & bpid & \"'\", null)", ["SELECT '{{bpid}}'"]),
    (f'{NQ}(Db("h", "d"), "SELECT " & Text.From(n), null)', ["SELECT {{Text.From(n)}}"]),
    (f'{NQ}(db, "SELECT f(a, b)")', ["SELECT f(a, b)"]),
    (f"{NQ}(db, sqlText, null)", ["{{sqlText}}"]),
    (f'{NQ}(db, "", null)', [""]),
    (f"{NQ}(db)", [None]),
    (f'{NQ}(db, "SELECT 1', [None]),
    (f'{NQ}(S{{[Name="d",Kind="k"]}}[Data], "SELECT 1", null)', ["SELECT 1"]),
    ('{"e": "' + NQ + '(db, \\"SELECT 1\\", null)"}', ['{{\\"SELECT 1\\"}}']),
    (f'// {NQ}(db, "SELECT 1", null)', ["SELECT 1"]),
    (f'{NQ}(db, "SELECT#(cr,lf)1", null)', ["SELECT#(cr,lf)1"]),
    (f'{NQ}(a, {NQ}(b, "SELECT 2", null), null)', ["{{Value.NativeQuery(b, \"SELECT 2\", null)}}", "SELECT 2"]),
    # Arguments longer than the first scan window, with brackets and commas.
    (f'{NQ}(db, "SELECT ' + "f(a, [b]), " * 2000 + '1", null)', ["SELECT " + "f(a, [b]), " * 2000 + "1"]),
    (f'{NQ}(db, "SELECT ' + "x, " * 5000 + '1"', [None]),
]


@pytest.mark.parametrize("text,want", RENDER_CASES)
def test_render(spark, text, want):
    df = spark.createDataFrame([(text,)], "text string")
    got = df.select(templates_in_text(F.col("text")).alias("t")).first().t
    assert [c.sql for c in got] == want


READ_CASES = [
    ("WITH c AS (SELECT 1) SELECT * FROM c", True),
    ("/* c */ select 1", True),
    ("-- c\nSELECT 1", True),
    ("selection", True),
    ("(SELECT 1)", False),
    ("CALL p()", False),
    ("-- c\nSELECT a\nFROM t", True),
    ("-- c\nDELETE FROM t WHERE id IN (\nSELECT 1)", False),
    ("-- only a comment", False),
]


@pytest.mark.parametrize("sql,want", READ_CASES)
def test_read_filter(spark, sql, want):
    df = spark.createDataFrame([(sql,)], "sql string")
    assert df.select(is_read_query(F.col("sql")).alias("r")).first().r is want


NAME_CASES = [
    ("Summary Metrics", "summary_metrics.sql", "summary_metrics"),
    ("Sales_2", "sales_2.sql", "sales"),
    ("Sales 2024", "sales_2024.sql", "sales_2024"),
    ("_Measures", "measures.sql", "measures"),
    ("Ventes Été", "ventes_été.sql", "ventes_t"),
    ("売上", "売上.sql", ""),
    ("$$$", ".sql", ""),
]


@pytest.mark.parametrize("stem,export,key", NAME_CASES)
def test_names(spark, stem, export, key):
    df = spark.createDataFrame([(stem,)], "stem string")
    r = df.select(export_sql_file(F.col("stem")).alias("e"), name_key(F.col("stem")).alias("k")).first()
    assert (r.e, r.k) == (export, key)


COMPARE_CASES = [
    ("SELECT  A , B\nFROM T", "select a,b from t", True),
    ("COUNT ( * ) AS n", "count(*)as n", True),
    ("x = 'It''s  A'", "x='It''s  A'", True),
    ("x = 'A'", "x = 'a'", False),
    ('"Col"', '"col"', False),
    ("a - b", "a-b", False),
    ("SELECT 1;", "SELECT 1", False),
    ("x = {{BPID}}", "x = {{bpid}}", False),
    ("x = {{ a }}", "x = {{a}}", True),
    ("SELECT a -- x\n, b", "SELECT a -- x, b", False),
    ("\"a'X'b\"", "\"a'Y'b\"", False),
]


@pytest.mark.parametrize("left,right,equal", COMPARE_CASES)
def test_comparison_form(spark, left, right, equal):
    df = spark.createDataFrame([(left, right)], "l string, r string")
    r = df.select(canonical_sql(F.col("l")).alias("a"), canonical_sql(F.col("r")).alias("b")).first()
    assert (r.a == r.b) is equal


def test_comparison_form_is_idempotent(spark):
    texts = [c[0] for c in COMPARE_CASES] + [c[1] for c in COMPARE_CASES]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(canonical_sql(F.col("t")).alias("c"))
    rows = once.select("c", canonical_sql(F.col("c")).alias("cc")).collect()
    assert all(r.c == r.cc for r in rows)


ENCODE_CASES = [
    ('SELECT "A"\nFROM t\n', [], False, '"#(lf)SELECT ""A""#(lf)FROM t#(lf)"'),
    ("SELECT '{{ bpid }}'", [], False, "\"#(lf)SELECT '\" & bpid & \"'#(lf)\""),
    ("SELECT 1\n", [], True, '"\n\t\t\t\tSELECT 1\n\t\t\t\t"'),
    ("SELECT '{{1,2},{3,4}}'", [], False, "\"#(lf)SELECT '{{1,2},{3,4}}'#(lf)\""),
    ("SELECT {{Text.From(n)}}", ["Text.From(n)"], False, '"#(lf)SELECT " & Text.From(n) & "#(lf)"'),
    ("SELECT {{Text.From(n)}}", [], False, '"#(lf)SELECT {{Text.From(n)}}#(lf)"'),
    ("", [], False, '"#(lf)#(lf)"'),
]


@pytest.mark.parametrize("sql,pieces,fenced,want", ENCODE_CASES)
def test_encoding(spark, sql, pieces, fenced, want):
    df = spark.createDataFrame([(sql, pieces, fenced)], "sql string, p array<string>, f boolean")
    got = df.select(encode_m_string(F.col("sql"), F.col("p"), F.col("f")).alias("m")).first().m
    assert got == want
