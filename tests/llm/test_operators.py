"""Each operator on small made-up texts, odd rows included, against plain
computations and the public tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import groupby
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from embedsql.llm import (
    bpe_codec,
    exact_dedup,
    language_model,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bands string"
PLACES = "alpha beta gamma delta river stone cloud maple harbor violet copper window garden silver thunder".split()


def prose(seed: int, n: int) -> str:
    """Made-up text of n words."""
    dice = random.Random(seed)
    return " ".join(dice.choice(PLACES) + dice.choice(["", "s", "ing", "er"]) for _ in range(n))


ODD = [
    None, "", " ", "a", "It's  the\n\n end. ", "a<|endoftext|> b", "  x \t y", "ΣΑΣ İ é 12 3　日本語!!", "x" * 3000,
    "same text here", "same text here", "same\ttext   here", prose(1, 9000), prose(2, 60), prose(2, 60) + " more",
]


def table(spark, texts, **columns):
    rows = [
        (i, t, columns.get("lang", "en"), None if i % 5 == 0 else "site", None, "clash") for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD).cache()


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encode_decode_equals_library(odd):
    library = tokenizer("word_bpe_49k.json")
    for r in bpe_codec.encode_decode(odd, path("word_bpe_49k.json")).collect():
        ids = library.encode(ODD[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids) == (len(ids), " ".join(map(str, ids)))
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_counts_at_every_prefix(odd):
    library = tokenizer("byte_bpe_50k.json")
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for r in token_counts.count_tokens(odd, path("byte_bpe_50k.json")).collect():
        text = ODD[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), count(text), count(text) > 512)
    word = " internationalisation"
    counts, _ = token_counts.counter(path("byte_bpe_50k.json")).prefixes([word])
    assert counts.tolist() == [count(word[: i + 1]) for i in range(len(word))]
    cut = token_counts.longest_prefix(ODD[12], 100, path("byte_bpe_50k.json"))
    assert count(cut) <= 100 < count(ODD[12][: len(cut) + 12])


def test_packing_is_whole_gapless_and_tight(odd):
    rows = packing.pack_documents(odd, path("byte_bpe_50k.json"), capacity=64).collect()
    library = tokenizer("byte_bpe_50k.json")
    ends, lengths = defaultdict(list), Counter()
    for r in rows:
        lengths[r.doc_id] += r.length
        ends[r.sequence_id].append((r.offset, r.offset + r.length))
    assert lengths == {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(ODD)}
    for places in ends.values():
        places.sort()
        assert places[0][0] == 0 and places[-1][1] <= 64
        assert all(a[1] == b[0] for a, b in zip(places, places[1:]))
    assert len(ends) <= -(-sum(lengths.values()) // 64) + 1


def test_best_fit_equals_plain_search():
    lengths = sorted((random.Random(5).randint(1, 40) for _ in range(300)), reverse=True)
    free: list[int] = []
    for n in lengths:
        fits = [f for f in free if f >= n]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else 40) - n)
    where, _ = packing.best_fit(lengths, 40)
    assert len(set(where)) == len(free)


def test_exact_duplicates(odd):
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in ODD]
    for r in exact_dedup.exact_duplicates(odd).collect():
        same = [i for i, t in enumerate(normal) if t == normal[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (same[0], len(same), same[0] == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(normal[r.doc_id].encode()).hexdigest()


def test_quality_measures(spark):
    texts = [*ODD, (prose(3, 12) + "\n") * 3 + "\n\n" + prose(4, 30), "A # b $ c |", prose(5, 5) * 8]
    for r in quality_rules.judge(table(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = defaultdict(list)
        for i in range(len(words) - 7):
            runs[tuple(words[i : i + 8])].append(i)
        repeated = {i + j for x in runs.values() if len(x) > 1 for i in x for j in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_licenses_by_sentence_order(spark):
    texts = [
        None, "", "Some words.\nReleased under the MIT License.\nMore.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "A driving license is needed.", "All rights reserved. Licensed under CC BY-NC 4.0.",
    ]
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert found == {0: [], 1: [], 2: ["mit"], 3: ["apache-2.0"], 4: [], 5: ["cc-by-nc-4.0", "proprietary"]}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
GPL = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
ENDORSEMENT = """
3. Neither the name of Example Inc. nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission.
"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""


ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""


def test_licence_statements(spark):
    cases = {
        "This software is released under the MIT License.": ["mit"],
        "This project is licensed under the MIT License - see the LICENSE file for details": ["mit"],
        "Released under the MIT License, see LICENSE.": ["mit"],
        "Released under the MIT\r\nLicense. Apache 2.0 is another licence.": ["mit"],
        "This code is licensed under the Apache License 2.0.": ["apache-2.0"],
        "Dual licensed under the MIT license and the Apache License, Version 2.0": ["apache-2.0", "mit"],
        "The library is available under the terms of the GPLv3 or any later version.": ["gpl-3-or-later"],
        "// SPDX-License-Identifier: GPL-2.0": ["gpl-2"],
        "# SPDX-License-Identifier: Apache-2.0 OR MIT\nimport os": ["apache-2.0", "mit"],
        "SPDX-License-Identifier: (LGPL-2.1-or-later AND ISC)": ["lgpl-2.1-or-later", "isc"],
        "SPDX-License-Identifier: ISC": ["isc"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["cc-by-4.0"],
        ISC: ["isc"],
        "This is free and unencumbered software released into the public domain.": ["unlicense"],
        "It is not released under the MIT License.": [],
        "It is no longer\nlicensed under the MIT License.": [],
        "It will not be released under the MIT License.": [],
        "A chair available under the MIT dome needs no license.": [],
    }
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(table(spark, list(cases))).collect()}
    assert {text: found[i] for i, text in enumerate(cases)} == cases


def test_full_licence_notices(spark):
    lesser = GPL.replace("GNU General", "GNU Lesser General").replace("This program", "This library")
    cases = {
        MIT: ["mit"], MIT.split("\n\n")[1]: ["mit"], GPL: ["gpl-3-or-later"], " ".join(GPL.replace("#", "").split()): ["gpl-3-or-later"],
        lesser: ["lgpl-3-or-later"], lesser.replace("version 3", "version 2.1"): ["lgpl-2.1-or-later"],
        GPL.replace("GNU General", "GNU Affero General"): ["agpl-3-or-later"], BSD: ["bsd-2-clause"],
        BSD + ENDORSEMENT: ["bsd-3-clause"], MPL: ["mpl-2.0"], "It is not released under the MIT License.": [],
    }
    found = {r.doc_id: r.licenses for r in licenses.scan_licenses(table(spark, list(cases))).collect()}
    assert [found[i] for i in range(len(cases))] == list(cases.values())


def test_line_runs_lose_later_copies(spark):
    passage = prose(7, 30) + "\n" + prose(8, 30)
    texts = [f"start\n{passage}\nend", f"other\n{passage}\nshort", "short\nend", None, "", passage, "own " + prose(9, 80)]
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert out == {0: texts[0], 1: "other\nshort", 2: texts[2], 3: None, 4: "", 5: "", 6: texts[6]}


def test_line_runs_against_plain_search(spark):
    """Short lines from a small stock, so runs overlap and share lines that
    are no repeated run together."""
    dice = random.Random(31)
    stock = [prose(40 + i, n) for i, n in enumerate((2, 4, 7, 11, 13, 21, 0, 1))]
    texts = ["\n".join(dice.choice(stock) for _ in range(dice.randint(1, 14))) for _ in range(40)]
    lines = [t.split("\n") for t in texts]
    first, cut = {}, defaultdict(set)
    for d, own in enumerate(lines):
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                if sum(len(x.split()) for x in own[i:j]) >= 20:
                    at = first.setdefault(tuple(own[i:j]), (d, i))
                    free = max(i, at[1] + j - i) if at[0] == d else i
                    cut[d] |= set(range(free, j)) if at != (d, i) else set()
    assert any(cut.values())
    out = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(table(spark, texts), min_words=20).collect()}
    for d, own in enumerate(lines):
        assert out[d] == "\n".join(x for i, x in enumerate(own) if i not in cut[d])


def test_near_duplicates(spark):
    base = prose(11, 400).split()
    variants = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (20, 120, 220, 320)]
    texts = [*variants, prose(12, 400), prose(13, 300), None, "", "two words", "two words"]
    out = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert out == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 8}


def test_near_duplicate_links_are_exact(spark):
    """Families whose similarity lies close on both sides of the limit."""
    texts = []
    for family in range(12):
        base = prose(100 + family, 200).split()
        for copy in range(5):
            dice = random.Random(1000 * family + copy)
            own = list(base)
            for place in dice.sample(range(200), family // 2 + 1):
                own[place] = f"new{copy}x{place}"
            texts.append(" ".join(own))

    def runs(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    sets = [runs(t) for t in texts]
    expected = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if x == high else x for x in expected]
    assert 12 < len(set(expected)) < len(texts)
    out = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert [out[i] for i in range(len(texts))] == expected


def test_near_duplicate_links_inside_a_large_group(spark):
    """Pages of one template, too different to be alike; each has one partner
    that is just similar enough."""
    base = prose(300, 300).split()
    texts = []
    for page in range(400):
        own = list(base)
        for j, place in enumerate(range(3, 300, 37)):
            own[place] = f"page{page // 2 if j < 2 else page}x{j}"
        texts.append(" ".join(own))
    sets = [{tuple(w[i : i + 5]) for i in range(296)} for w in map(str.split, texts)]
    alike = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    assert all(alike(a, b) == (a // 2 == b // 2) for b in range(400) for a in range(b))
    out = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert out == {i: i - i % 2 for i in range(400)}


def test_signatures_estimate_weighted_similarity():
    a = prose(21, 600).split()
    b = a[:480] + prose(22, 120).split()
    runs = [Counter(tuple(x[i : i + 5]) for i in range(len(x) - 4)) for x in (a, b)]
    exact = sum((runs[0] & runs[1]).values()) / sum((runs[0] | runs[1]).values())
    signs = near_dedup.signatures(pa.array([" ".join(a), " ".join(b)]))
    assert abs(np.mean(signs[0] == signs[1]) - exact) < 0.15


def test_language_model(spark):
    texts = [prose(i, 120) for i in range(60)] + [None, "", "Unseen qwzx"]
    rows = language_model.score_texts(table(spark, texts)).collect()
    held = {r.doc_id for r in rows if r.held_out}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [""] for t in texts]
    counts = Counter(w for i, x in enumerate(tokens) if i not in held for w in x)
    total = sum(counts.values())
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
        assert r.score < 0


def test_classifier_on_held_out_documents(spark):
    # The insult is made up for the test.
    texts = [prose(i, 80) + (" grobnik" if i % 4 == 0 else "") for i in range(400)] + [None, ""]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    out = {r.doc_id: r.kept for r in quality_classifier.classify(table(spark, texts), labels).collect()}
    assert out == {i: i >= 400 or i % 4 != 0 for i in range(402)}


def test_classifier_knows_rare_words_and_repeats(spark):
    # The insults are made up for the test.
    insults = "grobnik plutzer vermolk dasquin hulfort".split()
    plain = lambda i: " ".join(w for w, _ in groupby(prose(i, 80).split()))
    texts = [plain(i) + (f" {insults[i // 5 % 5]}" if i % 5 == 0 else " so so so so so so" if i % 5 == 1 else "") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 != 1), int(i % 5 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    out = {r.doc_id: r.kept for r in quality_classifier.classify(table(spark, texts), labels).collect()}
    assert out == {i: i % 5 > 1 for i in range(600)}


def test_empty_tables(spark):
    none = table(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for out in (
        bpe_codec.encode_decode(none, path("word_bpe_49k.json")),
        language_model.score_texts(none),
        packing.pack_documents(none, path("byte_bpe_50k.json")),
        quality_classifier.classify(none, labels),
        line_dedup.drop_repeated_lines(none),
        licenses.scan_licenses(none),
        exact_dedup.exact_duplicates(none),
        token_counts.count_tokens(none, path("byte_bpe_50k.json")),
        quality_rules.judge(none),
        near_dedup.near_duplicates(none),
    ):
        assert out.count() == 0
