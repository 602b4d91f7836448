"""Importance resampling against a plain computation with zlib's checksum."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from embedsql.llm import resampling

SCHEMA = "doc_id long, text string, weight string"


def runs(text: str | None, longest: int) -> tuple[int, list[bytes]]:
    lowered = re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode())
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_checksums_of_spans_of_all_lengths():
    dice = np.random.default_rng(2)
    data = dice.integers(0, 256, 6000).astype(np.uint8)
    sizes = np.r_[1:520, 767:771, 1023:1026, 5000]
    starts = dice.integers(0, len(data) - sizes + 1)
    found = resampling.span_checksums(data, starts, starts + sizes)
    assert found.tolist() == [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, sizes)]


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_word_runs_stay_inside_their_text(longest):
    texts = ["", "One two", "three", "é9Z, x", " y ", "z" * 700 + " end", ""]
    found, starts, words = resampling.word_runs(pa.array(texts)[1:], longest, 1000)
    for k, text in enumerate(texts[1:]):
        count, features = runs(text, longest)
        assert words[k] == count
        assert sorted(found[starts[k] : starts[k + 1]].tolist()) == sorted(zlib.crc32(f) % 1000 for f in features)


def plain_draw(docs, target, longest, buckets, percent):
    source, wanted = Counter(), Counter()
    for texts, counts in ((docs, source), (target, wanted)):
        for _, text in texts:
            counts.update(zlib.crc32(f) % buckets for f in runs(text, longest)[1])
    s, t = sum(source.values()) + buckets, sum(wanted.values()) + buckets
    rows = []
    for doc_id, text in docs:
        words, features = runs(text, longest)
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t)))
            for b in (zlib.crc32(f) % buckets for f in features)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, words, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    fit = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i for i, r in enumerate(fit[: len(fit) * percent // 100], 1)}
    return {(r[0], r[2], r[3], r[4], rank.get(r[0])) for r in rows}


@pytest.mark.parametrize("longest", [1, 2])
def test_draw_equals_plain_computation(spark, longest):
    dice = random.Random(4)
    words = "Tide moor fern oak RIVER ash Élan 42 bay reed".split()
    text = lambda some, n: " ".join(dice.choice(some) for _ in range(n))
    docs = [(i, text(words, dice.choice([3, 19, 20, 60]))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, docs[0][1]), (303, text(words, 30_000))]
    target = [(i, text(words[:4], 30)) for i in range(20)] + [(99, None)]
    frames = [spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA) for rows in (docs, target)]
    found = resampling.resample(*frames, percent=25, longest=longest, buckets=50)
    assert {tuple(r) for r in found.collect()} == plain_draw(docs, target, longest, 50, 25)


def test_empty_and_nameless_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(nothing, nothing).collect() == []
    docs = spark.createDataFrame([(None, "w " * 30, "")] * 4 + [(7, "w " * 30, "")] * 4, SCHEMA)
    ranks = [r["rank"] for r in resampling.resample(docs, nothing, percent=100).collect()]
    assert sorted(ranks) == list(range(1, 9))
