"""Remove repeated runs of lines, found by prefix doubling over line ids."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedsql.functions.text import bind
from embedsql.llm.arrays import map_slices, store

MIN_WORDS = 50
PLACE = ["doc_id", "version", "line"]


def shortest_runs(words: np.ndarray, min_words: int) -> list[list[int]]:
    """For each line, the lengths of the runs that start there, have
    ``min_words`` words and would have fewer without their first or last line.

    Every longer run is covered by the shortest runs inside it.
    """
    total = np.r_[0, np.cumsum(words)]
    lines = np.arange(len(words))
    end = np.searchsorted(total, total[:-1] + min_words)  # the first end that suffices for each start
    start = np.searchsorted(total, total[1:] - min_words, side="right") - 1  # the last start for each end
    runs: list[list[int]] = [[] for _ in words]
    ahead, back = end <= len(words), start >= 0
    pairs = np.r_[np.c_[lines, end - lines][ahead], np.c_[start, lines + 1 - start][back]]
    for line, length in np.unique(pairs, axis=0).tolist():
        runs[line].append(length)
    return runs


def line_names(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line: its place, an id of its text, and the runs to look
    for from there. ``version`` tells texts apart that share a doc_id."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        split = pc.split_pattern(batch.column("text"), "\n")
        coded = pc.dictionary_encode(split.flatten())
        at = coded.indices.to_numpy()
        names = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), object), categorize=False).view(np.int64)
        words = pc.count_substring_regex(coded.dictionary, r"[^ \t-\r]+").to_numpy()[at]
        sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        text = np.repeat(np.arange(len(sizes)), sizes)
        runs = [r for end, size in zip(ends, sizes) for r in shortest_runs(words[end - size : end], min_words)]
        columns = [batch.column(c).take(pa.array(text)) for c in ("doc_id", "version")]
        columns += [pa.array(np.arange(len(text)) - (ends - sizes)[text], pa.int32()), pa.array(names[at])]
        return pa.RecordBatch.from_arrays([*columns, pa.array(runs, pa.list_(pa.int32()))], [*PLACE, "name", "runs"])

    texts = docs.filter("doc_id is not null and text <> ''").select("doc_id", F.xxhash64("text").alias("version"), "text")
    return map_slices(texts, run, "doc_id long, version long, line int, name long, runs array<int>")


def repeated(named: DataFrame) -> DataFrame:
    """The rows whose name stands at several places, with the first of them."""
    groups = named.groupBy("name").agg(F.min(F.struct(*PLACE)).alias("first"), F.max(F.struct(*PLACE)).alias("last"))
    return named.join(groups.filter("first < last").drop("last"), "name")


def repeated_runs(lines: DataFrame) -> DataFrame:
    """Lines (start to end, without end) of each document that repeat an
    earlier run of lines.

    Each round names the runs of twice the length by the names of their
    halves, so equal names mean that the suffixes from there share so many
    lines, and drops the suffixes that share them with no other. A run between
    two such lengths is named by the two runs that cover it. Suffixes of one
    name are one interval of common prefixes; all but the first are copies.
    A copy that overlaps the first one loses only what lies behind it.
    """
    size, found = 1, []
    while True:
        names = store(repeated(lines).drop("first"))
        due = names.withColumn("run", F.explode(F.filter("runs", lambda r: r.between(size, 2 * size - 1))))
        tail = names.select("doc_id", "version", F.col("line").alias("tail"), F.col("name").alias("rest"))
        whole = due.withColumn("tail", F.col("line") + F.col("run") - size).join(tail, ["doc_id", "version", "tail"])
        whole = repeated(whole.select(*PLACE, "run", F.xxhash64("name", "rest", "run").alias("name")))
        own = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.version") == F.col("version"))
        start = F.when(own, F.greatest("line", F.col("first.line") + F.col("run"))).otherwise(F.col("line"))
        copies = whole.filter(F.struct(*PLACE) > F.col("first"))
        found.append(store(copies.select("doc_id", "version", start.alias("start"), (F.col("line") + F.col("run")).alias("end"))))
        if names.filter(F.array_max("runs") >= 2 * size).isEmpty():
            break
        half = names.select("doc_id", "version", (F.col("line") - size).alias("line"), F.col("name").alias("next"))
        lines = names.join(half, PLACE).select(*PLACE, F.xxhash64("name", "next").alias("name"), "runs")
        size *= 2
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without later copies of repeated line runs of at least
    ``min_words`` words; the first copy stays, by doc_id and line. All columns
    stay; a document that loses all its lines stays with an empty text.

    Null and empty texts and rows without a doc_id are left alone. Equal rows
    share their places and are treated alike; different texts of one doc_id
    are documents of their own.
    """
    runs = repeated_runs(store(line_names(docs, min_words))).filter("start < end").distinct()
    dropped = F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("end") - 1))))
    cuts = runs.groupBy("doc_id", "version").agg(dropped.alias("lines"))
    cut = "cut" + "_" * max(map(len, docs.columns))  # longer than any name in docs
    cuts = cuts.select(F.struct("doc_id", "version", "lines").alias(cut))

    def rest(parts):
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(cut)["lines"])
        return F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")

    text = F.when(F.col(cut).isNull(), F.col("text")).otherwise(bind(F.split("text", "\n"), rest))
    same = (docs["doc_id"] == cuts[cut]["doc_id"]) & (F.xxhash64(docs["text"]) == cuts[cut]["version"])
    # Sorted whatever their size, so that the disk used grows with the documents.
    return docs.join(cuts.hint("merge"), same, "left").withColumn("text", text).select(*docs.columns)


def run_drop_repeated_lines(spark, tables_dir: str) -> DataFrame:
    """All documents without later copies of repeated passages."""
    return drop_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
