"""Filters that return documents: clashing columns, missing and repeated ids."""

from __future__ import annotations

from embedsql.llm import line_dedup, near_dedup

PASSAGE = " ".join(f"word{i}" for i in range(60))


def test_line_dedup_keeps_columns_of_any_name(spark):
    rows = [(1, f"first\n{PASSAGE}", 5, "a", "b", "c"), (2, f"{PASSAGE}\nsecond", 6, "d", "e", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _dropped int, _doc string, version string, lines string")
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [rows[0], (2, "second", 6, "d", "e", "f")]


def test_near_dedup_keeps_rows_without_an_id(spark):
    rows = [(1, PASSAGE), (2, PASSAGE + " more"), (3, "another text"), (None, PASSAGE), (None, "no id"), (3, PASSAGE)]
    out = near_dedup.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, out.collect()), key=str) == sorted((r for r in rows if r[0] != 2), key=str)
