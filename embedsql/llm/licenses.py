"""Find licence statements by known sentences and the order they stand in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Normalised sentences and their identifiers.
SENTENCES = {
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-condition",
    "you may not use this file except in compliance with the license": "apache-2-compliance",
    "you may obtain a copy of the license at": "license-copy",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorsement",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "all rights reserved": "all-rights-reserved",
}
#: Names of licences, as statements and SPDX identifiers give them without the
#: words in FILLERS, and the identifiers of their notices.
NAMES = {
    "mit": "mit-notice",
    "expat": "mit-notice",
    "isc": "isc-notice",
    "zlib": "zlib-notice",
    "unlicense": "unlicense-notice",
    "apache 2": "apache-2-notice",
    "apache 2 0": "apache-2-notice",
    "mpl 2 0": "mpl-2-notice",
    "mozilla public 2 0": "mpl-2-notice",
    "epl 2 0": "epl-2-notice",
    "eclipse public 2 0": "epl-2-notice",
    "bsl 1 0": "boost-1-notice",
    "boost software 1 0": "boost-1-notice",
    "bsd 2 clause": "bsd-2-notice",
    "2 clause bsd": "bsd-2-notice",
    "simplified bsd": "bsd-2-notice",
    "bsd 3 clause": "bsd-3-notice",
    "3 clause bsd": "bsd-3-notice",
    "new bsd": "bsd-3-notice",
    "cc0 1 0": "cc0-1-notice",
    "cc by 4 0": "cc-by-4-notice",
    "cc by sa 4 0": "cc-by-sa-4-notice",
    "cc by nc 4 0": "cc-by-nc-4-notice",
    "creative commons attribution 4 0": "cc-by-4-notice",
    "creative commons attribution sharealike 4 0": "cc-by-sa-4-notice",
    "creative commons attribution noncommercial 4 0": "cc-by-nc-4-notice",
}
for _short, _long, _versions in (
    ("gpl", "general public", ("2", "3")),
    ("lgpl", "lesser general public", ("2.1", "3")),
    ("agpl", "affero general public", ("3",)),
):
    for _version in _versions:
        for _spelled in {_version.replace(".", " "), f"{_version[0]} {_version[2:] or 0}"}:
            for _name in (_short, _long):
                NAMES[f"{_name} {_spelled}"] = f"{_short}-{_version}-notice"
                NAMES[f"{_name} {_spelled} or later"] = f"{_short}-{_version}-or-later"
#: Words that may stand in and around a licence's name without changing it.
FILLERS = "the a an terms of license licence licenses version v gnu international only both either any at your option".split()
for _work in ("program", "library", "software"):
    for _name, _version, _id in (
        ("general", "2", "gpl-2-or-later"),
        ("general", "3", "gpl-3-or-later"),
        ("lesser general", "2 1", "lgpl-2.1-or-later"),
        ("lesser general", "3", "lgpl-3-or-later"),
        ("affero general", "3", "agpl-3-or-later"),
    ):
        SENTENCES[
            f"this {_work} is free software you can redistribute it and or modify it under the terms of the gnu {_name} public license"
            f" as published by the free software foundation either version {_version} of the license or at your option any later version"
        ] = _id
    SENTENCES[
        f"this {_work} is distributed in the hope that it will be useful but without any warranty"
        " without even the implied warranty of merchantability or fitness for a particular purpose"
    ] = "gpl-warranty"
#: Licences by the sentences that follow each other; longer rules first. Sentences
#: that met a rule count for no other.
RULES = [
    ("gpl-3-or-later", ("gpl-3-or-later", "gpl-warranty")),
    ("apache-2.0", ("apache-2-notice", "apache-2-compliance")),
    ("gpl-3-or-later", ("gpl-3-or-later",)),
    ("gpl-3", ("gpl-3-notice",)),
    ("gpl-2-or-later", ("gpl-2-or-later",)),
    ("gpl-2", ("gpl-2-notice",)),
    ("lgpl-2.1-or-later", ("lgpl-2.1-or-later",)),
    ("lgpl-3-or-later", ("lgpl-3-or-later",)),
    ("agpl-3-or-later", ("agpl-3-or-later",)),
    ("lgpl-2.1", ("lgpl-2.1-notice",)),
    ("lgpl-3", ("lgpl-3-notice",)),
    ("agpl-3", ("agpl-3-notice",)),
    ("mpl-2.0", ("mpl-2-notice",)),
    ("epl-2.0", ("epl-2-notice",)),
    ("bsl-1.0", ("boost-1-notice",)),
    ("zlib", ("zlib-notice",)),
    ("isc", ("isc-notice",)),
    ("isc", ("isc-grant",)),
    ("unlicense", ("unlicense-notice",)),
    ("unlicense", ("unlicense-grant",)),
    ("cc0-1.0", ("cc0-1-notice",)),
    ("bsd-3-clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("bsd-2-clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("bsd-3-clause", ("bsd-3-notice",)),
    ("bsd-2-clause", ("bsd-2-notice",)),
    ("apache-2.0", ("apache-2-notice",)),
    ("mit", ("mit-notice",)),
    ("mit", ("mit-grant", "mit-condition")),
    ("mit", ("mit-grant",)),
    ("mit", ("mit-condition",)),
    ("cc-by-nc-4.0", ("cc-by-nc-4-notice",)),
    ("cc-by-sa-4.0", ("cc-by-sa-4-notice",)),
    ("cc-by-4.0", ("cc-by-4-notice",)),
    ("proprietary", ("all-rights-reserved",)),
]
#: Every known sentence and statement holds one of these words.
HINT = r"(?i)licen[sc]e|warranty|rights\W+reserved|permission|redistribution|unencumbered|(?:released|distributed|available)\W+under"
#: The sentence that names the holder, who differs from text to text.
HOLDER = ("neither the name of ", "the copyright holder", " nor the names of ")
#: A statement that names licences, anywhere in a sentence that doesn't deny it.
STATED = r"(?:released|licensed|distributed|available|published|provided|offered) under"
DENIED = r"(?:not|never|longer|isn t|aren t|wasn t)(?: [a-z]{1,9})?"
SPDX = "spdx license identifier"


def _sentence_pattern() -> str:
    """Known sentences from one stop or line end to another; they may run on over any."""
    before, holder, _ = HOLDER
    any_holder = lambda x: x.replace(before + holder + " ", before + "HOLDER")
    phrase = lambda x: any_holder(x).replace(" ", r"[ \n\f]").replace("HOLDER", r"(?:[^ \n\f]+[ \n\f]){1,20}?")
    return r"(?<=[\n\f])(?:" + "|".join(map(phrase, sorted(SENTENCES, key=len, reverse=True))) + r")(?=[\n\f])"


def _statement_pattern() -> str:
    """A statement or SPDX tag and all words after it that belong to names of
    licences. A statement may be wrapped over lines but ends with its sentence."""
    words = {*" ".join(NAMES).split(), *FILLERS, "and"}
    word = "(?:" + "|".join(sorted(words, key=len, reverse=True)) + r"|(?:[al]?gpl)?v[0-9])(?![^ \n\f])"
    whole = r"(?:(?<=licen[sc]e)|(?<=[0-9])|(?=\f|\n| (?:or|and|see|with|by) ))"
    wrapped = lambda x: x.replace(" ", r"[ \n]")
    stated = rf"(?<![^ \n\f])(?<!{wrapped(DENIED)}[ \n]){wrapped(STATED)}(?:[ \n]{word}){{1,30}}{whole}"
    return rf"{stated}|{SPDX}[ \f]{word}(?: {word}){{0,30}}"


def _named(statement: Column) -> Column:
    """The notices of all licences that a statement names."""
    names = F.regexp_replace(F.translate(statement, "\n\f", "  "), f"^(?:{SPDX}|{STATED})", "")
    names = F.regexp_replace(F.regexp_replace(names, r"v(?=[0-9])", " "), rf"\b(?:{'|'.join(FILLERS)})\b", " ")
    each = F.split(F.trim(F.regexp_replace(names, " +", " ")), " (?:or|and) (?!later)")
    known = F.create_map(*(F.lit(x) for pair in NAMES.items() for x in pair))
    return F.filter(F.transform(each, lambda name: known[name]), lambda x: x.isNotNull())


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document the known licence sentences in their order, and the
    distinct licences whose rules they meet, in the order of the rules.

    A known sentence starts and ends at a line end or at a stop before white
    space; it may run on over any of these, so wrapped lines do not hide it.
    Inside other sentences, statements such as "released under the MIT
    License" count, unless a "not" stands before them; these and SPDX tags may
    name several licences with "or" and "and".
    Texts are compared in lower case with all but letters and digits as one
    blank. Null and empty texts have none; repeated rows give the same row
    each. Other columns are left out.
    """
    known = F.create_map(*(F.lit(x) for pair in SENTENCES.items() for x in pair))
    # From here on \f is the end of a sentence or paragraph and \n that of a line.
    lines = F.regexp_replace(F.lower("text"), r"\r\n?", "\n")
    ends = F.regexp_replace(lines, r"[.!?;:][\"')\]]*\s+|\n[ \t]*\n", "\f")
    words = F.regexp_replace(F.concat(F.lit("\f"), ends, F.lit("\f")), r"[^\p{L}\p{N}\n\f]+", " ")
    normal = F.regexp_replace(F.regexp_replace(words, r"[ \n]*+\f[ \n\f]*", "\f"), r" ?\n[ \n]*", "\n")
    before, holder, after = HOLDER
    plain = lambda s: F.regexp_replace(F.translate(s, "\n\f", "  "), f"^{before}.*{after}", before + holder + after)
    found = F.regexp_extract_all(normal, F.lit(f"{_sentence_pattern()}|{_statement_pattern()}"), F.lit(0))
    stated = lambda s: F.translate(s, "\n\f", "  ").rlike(f"^(?:{SPDX}|{STATED})")
    found = F.flatten(F.transform(found, lambda s: F.when(stated(s), _named(s)).otherwise(F.array(known[plain(s)]))))
    ids = F.when(F.col("text").rlike(HINT), found)
    out = docs.select("doc_id", F.coalesce(ids, F.array().cast("array<string>")).alias("sentence_ids"))
    rules = {" ".join(rule): name for name, rule in RULES}
    names = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    longest = "|".join(x.replace(".", r"\.") for x in sorted(rules, key=lambda x: -x.count(" ")))
    met = F.regexp_extract_all(F.array_join("sentence_ids", " "), F.lit(rf"(?<![^ ])(?:{longest})(?![^ ])"), F.lit(0))
    order = F.array(*(F.lit(name) for name in dict.fromkeys(name for name, _ in RULES)))
    return out.withColumn("licenses", F.array_intersect(order, F.transform(met, lambda x: names[x])))


def run_scan_licenses(spark, tables_dir: str) -> DataFrame:
    """Licences stated in each document."""
    return scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
