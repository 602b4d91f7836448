"""Extraction operators against the plain-Python versions, on the stored
tables (including the copy with nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import pytest
from conftest import load_rows
from embedsql.operators.extract import (
    build_query_catalog,
    render_sql_templates,
)
from embedsql.sources.repo import UnknownReportError, read_table

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables(request, data_dir, spark):
    folder = os.path.join(data_dir, request.param)
    return read_table(spark, folder, "repo_files"), load_rows(folder, "repo_files")


def extract_native_queries_full(models):
    from embedsql.operators.extract import find_calls

    return find_calls(models, keep=["workspace", "path"])


def test_unknown_report_is_an_error(tables):
    df, _ = tables
    with pytest.raises(UnknownReportError):
        build_query_catalog(df, "no such report folder")
