"""Reports over file versions, edits and connections, on small made-up trees
with rows worked out by hand."""

from __future__ import annotations

from datetime import datetime

import pytest

from embedsql.operators import sync, tree
from embedsql.operators.extract import catalog_from_models
from embedsql.sources.repo import model_texts

FILES = "workspace string, path string, report string, size_bytes long, modified_at timestamp, content binary"
COMMITS = """event_id long, commit_id string, workspace string, report string, path string, op string, author string,
committed_at timestamp, received_at timestamp, content binary"""
TABLES = "SemanticModel/definition/tables"


def day(n: int) -> datetime:
    return datetime(2025, 1, n)


def file(path: str, text: str) -> tuple:
    return "w", path, path.split("/")[0], len(text), day(5), text.encode()


def model(sql: str) -> str:
    return f'source = Value.NativeQuery(Db, "{sql}")'


def tree_of(spark, texts: dict[str, str]):
    return spark.createDataFrame([file(p, t) for p, t in texts.items()], FILES)


@pytest.fixture(scope="module")
def history(spark):
    path = "R/queries/a.sql"
    changes = [
        (1, "c3", "modify", 8, b"select  1"), (2, "c1", "add", 2, b"SELECT 0"), (3, "c4", "delete", 9, None),
        (4, "c5", "modify", 10, b"SELECT 5"), (5, "c3", "modify", 8, b"select  1"), (6, "c6", "modify", 11, b"\xff"),
    ]
    rows = [(e, c, "w", "R", path, op, "ann", day(d), day(20 + e), text) for e, c, op, d, text in changes]
    files = tree_of(spark, {path: "SELECT 1"})
    return files.union(files), spark.createDataFrame(rows, COMMITS)


def test_model_text_bytes(spark):
    files = tree_of(spark, {"R/a.tmdl": "x\r\n", "R/b.TMDL": model("SELECT 1"), "R/c.json": "", "R/d.sql": "SELECT 1"})
    rows = tree.model_text_bytes_by_report(model_texts(files.union(files))).collect()
    call = len(model("SELECT 1"))
    assert {r.suffix: r[3:] for r in rows} == {".tmdl": (2, 2 + call, call), ".json": (1, 0, 0)}


def test_edit_conflicts(spark):
    def version(**sql):
        texts = {}
        for name, (in_model, in_file) in sql.items():
            texts |= {f"R/R.{TABLES}/{name}.tmdl": model(in_model), f"R/queries/{name}.sql": in_file}
        return tree_of(spark, texts)

    base = version(m=("SELECT 1", "SELECT 1"), f=("SELECT 1", "SELECT 1"), b=("SELECT 1", "SELECT 1"), n=("SELECT 1", "SELECT 2"), s=("SELECT 1", "SELECT 1"))
    now = version(m=("SELECT 2", "select 1"), f=("SELECT 1", "SELECT 2"), b=("SELECT 2", "SELECT 3"), n=("SELECT 1", "SELECT 2"), s=("SELECT 4", "SELECT 4"), new=("SELECT 1", "SELECT 2"))
    found = {r.sql_path[10:-4]: r.change for r in sync.sync_edit_conflicts(base, now).collect()}
    assert found == {"m": "model_only", "f": "file_only", "b": "both", "n": "neither", "new": "no_base"}


def test_edits_reach_copies(spark):
    """x was edited; y and z still hold its old SQL. Two edits of v disagree."""
    texts = {}
    for name, old, new in (("x", "SELECT 1", "SELECT 10"), ("y", "SELECT 1", "select  1"), ("v", "SELECT 2", "SELECT 20"),
                           ("w", "SELECT 2", "SELECT 21"), ("u", "SELECT 2", "SELECT 2"), ("t", "SELECT 3", "SELECT 3")):
        texts |= {f"{name}/{name}.{TABLES}/{name}.tmdl": model(old), f"{name}/queries/{name}.sql": new}
    rows = sync.roll_out_query_edits(tree_of(spark, texts | {"z/queries/z.sql": "SELECT 1"})).collect()
    assert {r.sql_path[0]: r[3:] for r in rows} == {
        "y": ("ready", 1, "w", "x/queries/x.sql", "SELECT 10"), "z": ("ready", 1, "w", "x/queries/x.sql", "SELECT 10"),
        "u": ("conflict", 2, None, None, None),
    }
