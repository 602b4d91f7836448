"""Work on large groups of similar texts grows with their number, not its square."""

from __future__ import annotations

import random

from embedsql.llm import line_dedup, near_dedup, quality_classifier


def test_copies_of_one_text_meet_it(spark, monkeypatch):
    """Made-up pages with three changed words each are similar to the text they
    were made from, not to each other; no search for further links is left."""
    dice = random.Random(11)
    original = [f"w{dice.randrange(10**6)}" for _ in range(160)]
    texts = []
    for i in range(150):
        words = list(original)
        for at in dice.sample(range(10, 150, 10), 3):
            words[at] = f"new{i}x{at}"
        texts.append(" ".join(words))
    texts.insert(70, " ".join(original))
    searched = []
    search = near_dedup.remaining_links
    monkeypatch.setattr(near_dedup, "remaining_links", lambda *a: searched.append(a) or search(*a))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.class_id for r in near_dedup.near_duplicates(docs).collect()} == {0}
    assert not searched


def test_disk_use_does_not_jump_with_size(spark, capsys):
    """Small verdicts are joined as large ones are, so texts are sorted at any size."""
    docs = spark.createDataFrame([(i, f"text {i}", "en", "site") for i in range(50)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    for out in (quality_classifier.keep_clean(docs, labels), line_dedup.drop_repeated_lines(docs)):
        assert out.count() == 50
        out.explain()
        assert "SortMergeJoin" in capsys.readouterr().out.split("Initial Plan")[-1]
