"""Quality rules as a short-circuit cascade in the order of rejection per cost."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
SAMPLE_ROWS = 1000


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, though a lambda uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def repeated_words(text: Column) -> Column:
    """Words that lie in an eight-word window found twice or more."""

    def covered(order: Column) -> Column:
        same = lambda x, i: (i >= 0) & (F.get(order, i)["h"] == x["h"])
        twice = F.filter(order, lambda x, i: F.coalesce(same(x, i - 1) | same(x, i + 1), same(x, i - 1), F.lit(False)))
        return F.aggregate(
            F.array_sort(F.transform(twice, lambda x: x["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct(
                (a["n"] + WINDOW - F.greatest(F.lit(0), a["end"] - i)).alias("n"), (i + WINDOW).alias("end")
            ),
            lambda a: a["n"],
        )

    def count(windows: Column) -> Column:
        pairs = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), bound(pairs, covered)).otherwise(0)

    def windows(codes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(codes) - (WINDOW - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(codes, i, WINDOW)))

    codes = F.transform(words(text), lambda w: F.xxhash64(w))
    return bound(codes, lambda c: F.when(F.size(c) > WINDOW, bound(windows(c), count)).otherwise(0)).cast("long")


def measures(text: Column) -> dict[str, Column]:
    """What the rules measure; a null text has no words."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(words(text)).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(text),
        "n_upper": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long"),
    }


#: A document goes if one of these holds of its measures.
RULES: dict[str, Callable[[dict[str, Column]], Column]] = {
    "too_short": lambda m: m["n_words"] < 20,
    "repetitive": lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "odd_word_length": lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"]),
    "repeated_lines": lambda m: (m["n_dup_lines"] > 10) & (20 * m["n_dup_lines"] > m["n_words"]),
    "shouting": lambda m: 2 * m["n_upper"] > m["word_chars"],
}


def cascade_order(docs: DataFrame) -> list[str]:
    """Rules by rejected rows per second on a sample of SAMPLE_ROWS rows.
    The order changes the cost alone, never the verdict."""
    text = measures(F.coalesce("text", F.lit("")))
    sample = docs.select("text").limit(SAMPLE_ROWS)
    gain = {}
    for name, rule in RULES.items():
        start = time.monotonic()
        rejected = sample.agg(F.count_if(rule(text))).first()[0]
        gain[name] = rejected / (time.monotonic() - start)
    return sorted(gain, key=lambda name: -gain[name])


def verdict(order: list[str], m: dict[str, Column]) -> Column:
    """False at the first rule that holds; later ones are not evaluated."""
    kept = F.lit(True)
    for name in reversed(order):
        kept = F.when(RULES[name](m), False).otherwise(kept)
    return kept


def judge(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each row; other columns are left out. Null and
    empty texts fail as too short. Repeated rows are judged alike."""
    text = measures(F.coalesce("text", F.lit("")))
    m = {name: F.col(name) for name in text}
    return docs.select("doc_id", *(c.alias(name) for name, c in text.items())).withColumns(
        {"base_failed": RULES["too_short"](m) | RULES["repetitive"](m), "kept": verdict(cascade_order(docs), m)}
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    return docs.filter(verdict(cascade_order(docs), measures(F.coalesce("text", F.lit("")))))


def run_judge(spark, tables_dir: str) -> DataFrame:
    """Quality measures and verdicts of all documents."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet"))
