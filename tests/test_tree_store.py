"""The versioned tree store and the release run. Trees and texts are made up
for the tests."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from embedsql.operators.parsing import parse_models

DAY = datetime.datetime(2026, 7, 1)
TREE = "workspace string, path string, report string, size_bytes long, modified_at timestamp, content binary"
ACTIONS = "workspace string, path string, action string, content string"


def tree_of(spark, files: dict[str, str | None]):
    rows = [("w", p, p.split("/")[0], len(t or ""), DAY, None if t is None else t.encode()) for p, t in files.items()]
    return spark.createDataFrame(rows, TREE)


def files_of(tree) -> dict[str, str | None]:
    return {r.path: None if r.content is None else bytes(r.content).decode() for r in tree.collect()}


def actions(spark, *rows):
    return spark.createDataFrame([("w", *r) for r in rows], ACTIONS)


def test_contents_are_parsed_once(spark, tmp_path):
    path, call = str(tmp_path / "parsed"), 'x = Value.NativeQuery(db, "SELECT {}", null)'
    files = {"r/Model/tables/a.pq": call.format(1), "r/Model/tables/b.pq": call.format(1), "r/Model/tables/c.pq": call.format(2)}
    found = lambda f: {r.path: r.calls[0].sql for r in parse_models(tree_of(spark, f), store=path).collect()}
    assert set(found(files).values()) == {"SELECT 1", "SELECT 2"}
    assert spark.read.parquet(path).count() == 2
    files |= {"r/Model/tables/d.pq": call.format(2), "r/Model/tables/a.pq": call.format(3)}
    assert found(files) == {f"r/Model/tables/{n}.pq": f"SELECT {k}" for n, k in zip("abcd", (3, 1, 2, 2))}
    assert spark.read.parquet(path).count() == 3
