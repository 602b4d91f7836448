"""Sinks and the laws of the writing jobs."""

from __future__ import annotations

import os
import tempfile

import pytest
from embedsql.operators.extract import catalog_from_models
from embedsql.operators.sync import sync_query_sources
from embedsql.sources.repo import UnknownReportError, read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def repo(request, spark, data_dir):
    return read_table(spark, os.path.join(data_dir, request.param), "repo_files")


def test_sync_of_one_report_matches_the_full_run(repo):
    full = {(r.workspace, r.sql_path): r.status for r in sync_query_sources(repo).collect()}
    report = sorted({k[1].split("/")[0] for k in full})[0]
    part = {(r.workspace, r.sql_path): r.status for r in sync_query_sources(repo, report).collect()}
    assert part and part == {k: v for k, v in full.items() if k[1].split("/")[0] == report}
    with pytest.raises(UnknownReportError):
        sync_query_sources(repo, "no such report folder")
