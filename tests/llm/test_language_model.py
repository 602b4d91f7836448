"""The byte model against a plain trie, on small made-up texts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import log10
from pathlib import Path

import pytest

from embedsql.llm import language_model
from embedsql.llm.language_model import ORDER
from embedsql.runtime import checkpoint_dir

WORDS = "the river runs past an old stone bridge where maple trees shade its northern bank".split()
SCHEMA = "doc_id long, text string, lang string"


def plain_score(followers: dict, data: bytes) -> float:
    """Log10 probability of the bytes, one after the other."""
    score = 0.0
    for i in range(ORDER, len(data)):
        seen: set[int] = set()
        for order in range(ORDER, -1, -1):
            after = {b: n for b, n in followers[data[i - order : i]].items() if b not in seen}
            if after:
                whole = sum(after.values()) + len(after)
                if data[i] in after:
                    score += log10(after[data[i]] / whole)
                    break
                score += log10(len(after) / whole)
                seen |= set(after)
        else:
            score -= log10(256 - len(seen))
    return score


def test_scores_equal_a_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SEGMENT", 50)  # texts run on over several segments
    dice = random.Random(5)
    texts = [" ".join(dice.choices(WORDS, k=dice.randint(1, 30))) for _ in range(60)]
    texts += ["Old  Stone\n", "", None, "zebra qwzx 日本", "é" * 40]
    rows = [(i, t, ["en", "de", None][i % 3]) for i, t in enumerate(texts)]
    out = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(rows, SCHEMA)).collect()}
    coded = {i: b"\xff" * ORDER + " ".join((t or "").lower().split()).encode() + b"\xff" for i, t, _ in rows}
    followers = defaultdict(lambda: defaultdict(Counter))
    for i, _, lang in rows:
        if not out[i].held_out:
            for at in range(ORDER, len(coded[i])):
                for order in range(ORDER + 1):
                    followers[lang][coded[i][at - order : at]][coded[i][at]] += 1
    assert {r.held_out for r in out.values()} == {True, False}
    for i, _, lang in rows:
        assert out[i].score == pytest.approx(plain_score(followers[lang], coded[i]))


def test_probabilities_sum_to_one(spark):
    text = b"\xff" * ORDER + b"banana bandana nab\xff"
    counts = Counter(int.from_bytes(text[i - ORDER : i + 1], "big") for i in range(ORDER, len(text)))
    contexts = [b"  ban", b"anana", b"zzzza", b"zzzzz"]
    asked = [int.from_bytes(c + bytes([b]), "big") for c in contexts for b in range(256)]
    runs = spark.createDataFrame([(r, counts[r]) for r in {*asked, *counts}], "run long, n long")
    score = {r.run: r.score for r in language_model.run_scores(runs).collect()}
    for i in range(len(contexts)):
        assert sum(10 ** score[r] for r in asked[256 * i : 256 * (i + 1)]) == pytest.approx(1)


def test_word_order_matters(spark):
    """Sentences that always run alike score higher than their words shuffled."""
    sentence = " ".join(WORDS)
    shuffled = " ".join(random.Random(3).sample(WORDS, len(WORDS)))
    rows = [(i, f"{sentence} {sentence}" if i % 10 else shuffled, "en") for i in range(200)]
    out = language_model.score_texts(spark.createDataFrame(rows, SCHEMA)).filter("held_out")
    mean = {k: [r.score / r.n_tokens for r in out.collect() if (r.doc_id % 10 > 0) == k] for k in (True, False)}
    assert max(mean[False]) < min(mean[True])


def test_stored_results_stay_small(spark):
    """Each byte ends a run, so results kept as a row per run are far larger than the texts."""
    dice = random.Random(7)
    words = ["".join(dice.choices("etaoinshrdlu", k=dice.randint(2, 9))) for _ in range(5000)]
    texts = [" ".join(dice.choices(words, k=300)) for _ in range(2000)]
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    before = size()
    out = language_model.score_texts(spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], SCHEMA))
    assert out.count() == len(texts)
    assert size() - before < 2 * sum(map(len, texts))
