"""Reports over the crawled tree, against rows worked out by hand."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from embedsql.operators import tree

SCHEMA = "workspace string, path string, report string, size_bytes long, modified_at timestamp, content binary"
CALL = b"source = Value.NativeQuery(Db, \"SELECT 1\")"


def day(n: int) -> datetime:
    return datetime(2025, 1, n)


def file(path: str, content: bytes | None, modified: int = 1, size: int | None = None) -> tuple:
    length = size if size is not None else len(content or b"")
    return "w", path, path.split("/")[0], length, day(modified), content


@pytest.fixture(scope="module")
def files(spark):
    """A made-up tree with repeated, unreadable and late files."""
    model = file("R/R.SemanticModel/definition/tables/late.tmdl", CALL, 9)
    rows = [
        model,
        model,
        file("R/R.SemanticModel/definition/tables/early.tmdl", CALL, 2),
        file("R/R.SemanticModel/definition/tables/no_call.tmdl", b"table x", 9),
        file("R/queries/a.sql", b"SELECT 1", 3),
        file("R/queries/b.sql", b"SELECT 2", 5),
        file("R/bad.tmdl", b"x\xff", 1, size=7),
        file("R/bad.tmdl", b"x\xff", 1, size=7),
        file("R/missing.PQ", None),
        file("R/picture.pbix", None),
        file("R/two.txt", b"one"),
        file("R/two.txt", b"two"),
        file("R/none.txt", None),
        file("R/none.txt", None),
        file("R/half.txt", None, size=3),
        file("R/half.txt", b"one"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_unreadable_files_by_reason(files):
    out = sorted((r.path, r.reason) for r in tree.quarantine_unreadable_files(files).collect())
    assert out == [("R/bad.tmdl", "invalid_utf8"), ("R/bad.tmdl", "size_mismatch"), ("R/missing.PQ", "no_content")]


def test_repeated_files(files):
    out = {r.path: (r.n, r.identical) for r in tree.crawler_repeats(files).collect()}
    assert out == {
        "R/R.SemanticModel/definition/tables/late.tmdl": (2, True),
        "R/bad.tmdl": (2, True),
        "R/two.txt": (2, False),
        "R/none.txt": (2, True),
        "R/half.txt": (2, False),
    }


def test_models_changed_after_their_queries(files):
    out = [tuple(r) for r in tree.model_changed_after_extract(files).collect()]
    late = "R/R.SemanticModel/definition/tables/late.tmdl"
    assert out == [("w", "R/queries", late, day(9), day(5))]


@pytest.mark.parametrize("report", [tree.quarantine_unreadable_files, tree.model_changed_after_extract])
def test_contents_are_not_shuffled(files, report):
    plan = report(files)._jdf.queryExecution().explainString(
        files.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffled and not any("content#" in columns for columns in shuffled)
