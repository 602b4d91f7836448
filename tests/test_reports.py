"""Reports, commit merging and streaming against brute-force versions and
their stated laws, on the stored tables."""

from __future__ import annotations

import itertools
import os

import pytest
from embedsql.operators import analytics as A
from embedsql.plans import jobs

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _bag(df):
    from collections import Counter

    return Counter(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in df.collect())


def test_resync_after_extract_law(spark, folder):
    rows = jobs.run_resync_after_extract(spark, folder).collect()
    assert rows
    assert all(r.holds for r in rows), [r for r in rows if not r.holds]


def test_salted_top_k_matches_plain_ranking(spark):
    # Made-up rows: one hot group and ties on the ranking value.
    rows = [("hot", f"p{i:03d}", i % 7) for i in range(300)] + [("cold", "a", 1), ("cold", "b", 1)]
    df = spark.createDataFrame(rows, "g string, path string, v int")
    from pyspark.sql import functions as F

    got = A.top_k_per_group(df, ["g"], [F.desc("v"), F.asc("path")], 5, F.col("path"), buckets=16).collect()
    want = {}
    for g in ("hot", "cold"):
        items = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:5]
        for rank, r in enumerate(items, start=1):
            want[(g, rank)] = r[1]
    assert {(r.g, r["rank"]): r.path for r in got} == want
