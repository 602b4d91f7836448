"""Draw the documents that look most like a target corpus, by importance
weights over hashed word runs.

Runs of words fall into buckets by CRC-32. A checksum without its length's
constant is the exclusive-or of what each byte adds, and that depends only on
the byte and its distance from the end. So all runs of a slice of text are
hashed at once: look up what their bytes add, and reduce by exclusive-or.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embedsql.llm.arrays import sliced, store

#: Bytes that the position table covers; longer runs are folded in blocks of this size.
REACH = 256
#: Word characters: digits, lower-case ASCII letters and all bytes of other
#: characters. Capitals of ASCII count as their lower-case letters.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def position_table(reach: int = REACH) -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds to a CRC-32 at each distance from the end, and the
    CRC-32 of that many zero bytes, for lengths up to ``reach``."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = np.where(last & 1, last >> 1 ^ np.uint32(0xEDB88320), last >> 1).astype(np.uint32)
    added, zeros = [last], [np.uint32(0xFFFFFFFF)]
    for _ in range(reach):
        added.append(added[-1] >> 8 ^ last[added[-1] & 0xFF])
        zeros.append(zeros[-1] >> 8 ^ last[zeros[-1] & 0xFF])
    return np.array(added[:reach]), np.array(zeros)


ADDED, ZEROS = position_table()


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of the bytes in each span; spans are not empty and may overlap."""
    sizes = ends - starts
    out = np.zeros(len(sizes), np.uint32)
    short = np.flatnonzero(sizes <= REACH)
    if len(short):
        out[short] = _added(data, starts[short], ends[short]) ^ ZEROS[sizes[short]] ^ np.uint32(0xFFFFFFFF)
    long = np.flatnonzero(sizes > REACH)
    if len(long):
        # The first block takes what is over, so that all others are full.
        at = starts[long] + (sizes[long] - 1) % REACH + 1
        state = _added(data, starts[long], at) ^ ZEROS[at - starts[long]]
        while len(long):
            state = _moved(state) ^ _added(data, at, at + REACH)
            at = at + REACH
            done = at == ends[long]
            out[long[done]] = state[done] ^ np.uint32(0xFFFFFFFF)
            long, at, state = long[~done], at[~done], state[~done]
    return out


def _added(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The exclusive-or over each span of what its bytes add."""
    sizes = ends - starts
    stops = np.cumsum(sizes)
    left = np.repeat(stops, sizes) - np.arange(stops[-1]) - 1  # distance from the end
    return np.bitwise_xor.reduceat(ADDED[left, data[np.repeat(ends, sizes) - 1 - left]], stops - sizes)


def _moved(state: np.ndarray) -> np.ndarray:
    """The checksum state after REACH more zero bytes."""
    return (
        ADDED[REACH - 1, state & 0xFF]
        ^ ADDED[REACH - 2, state >> 8 & 0xFF]
        ^ ADDED[REACH - 3, state >> 16 & 0xFF]
        ^ ADDED[REACH - 4, state >> 24]
    )


def word_runs(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to ``longest`` words of each text, where
    each text starts among them, and the words of each text."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = LOWER[np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = IN_WORD[data]
    change = np.flatnonzero(np.diff(np.r_[False, inside, False].view(np.int8)))
    starts, ends = change[::2], change[1::2]
    # A word that runs over the border of two texts is two words.
    cut = np.unique(offsets[1:-1])
    cut = cut[(cut > 0) & (cut < len(data))]
    cut = cut[inside[cut - 1] & inside[cut]] if len(cut) else cut
    starts, ends = np.sort(np.r_[starts, cut]), np.sort(np.r_[ends, cut])
    first = np.searchsorted(starts, offsets)
    words = np.diff(first)
    if longest > 1:  # one blank between words
        sizes = ends - starts
        packed = np.full(int(sizes.sum()) + len(sizes), 32, np.uint8)
        places = np.cumsum(sizes + 1) - sizes - 1
        packed[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = data[
            np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        ]
        data, starts, ends = packed, places, places + sizes
    owner = np.repeat(np.arange(len(texts)), words)
    found, owners = [], []
    for n in range(1, longest + 1):
        a = np.arange(max(len(starts) - n + 1, 0))
        a = a[owner[a] == owner[a + n - 1]]
        found.append(span_checksums(data, starts[a], ends[a + n - 1]) % np.uint32(buckets))
        owners.append(owner[a])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable") if longest > 1 else slice(None)
    return np.concatenate(found)[order], np.r_[0, np.cumsum(np.bincount(owner, minlength=len(texts)))], words


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> dict[int, int]:
    """How many word runs of the column ``text`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in sliced(batches, "text"):
            total += np.bincount(word_runs(part.column("text"), longest, buckets)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counted = texts.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, "bucket long, n long")
    return {r.bucket: r.n for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(source: dict[int, int], target: dict[int, int], buckets: int) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in
    the target than in the source, one run added to each bucket; rounded down."""
    s, t = (float(sum(x.values()) + buckets) for x in (source, target))
    ratios = [(target.get(b, 0) + 1) * s / ((source.get(b, 0) + 1) * t) for b in range(buckets)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def importance(
    docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of
    each document. The weight is the mean gain of its word runs, rounded down
    (0 if it has none). The score adds Gumbel noise drawn from the seed and
    doc_id, so the best scores are a sample without replacement in proportion
    to the exponential of the weights. Only one number for each bucket passes
    through the driver."""
    gains = bucket_gains(
        bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets), buckets
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sliced(batches, "text"):
            found, starts, words = word_runs(part.column("text"), longest, buckets)
            total = np.r_[0, np.cumsum(gains[found])]
            n = np.diff(starts)
            weight = np.diff(total[starts]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words), pa.array(n), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    weighed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long"
    )
    name = F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    return weighed.withColumn("score", F.col("weight") + noise.cast("long"))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    seed: int = 2024,
    least_words: int = 20,
) -> DataFrame:
    """Every document with its importance and its ``rank`` in the draw.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred (rounded down) with the highest scores are drawn; ties go to the
    smaller doc_id. ``rank`` counts from 1 and is null for all others.

    A null text counts as empty and is never drawn. Rows without a doc_id, and
    repeated rows, are documents of their own; equal ones are ranked in any
    order. Other columns are left out.

    Documents are ordered by ranges, each range numbers its own, and the sizes
    of the ranges before it are added: no task sees more than one range.
    """
    scored = importance(docs, target, longest, buckets, seed).withColumn("_fit", F.col("n_words") >= least_words)
    keys = [F.desc("_fit"), F.desc("score"), F.asc_nulls_last("doc_id"), F.desc("n_features"), F.desc("weight")]
    ordered = store(
        store(scored)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_place", F.monotonically_increasing_id())
        .withColumns({"_range": F.shiftright("_place", 33), "_place": F.col("_place").bitwiseAND((1 << 33) - 1)})
    )
    sizes = ordered.groupBy("_range").agg(F.count("*").alias("n"), F.count_if("_fit").alias("fit")).collect()
    drawn, before, starts = sum(r.fit for r in sizes) * percent // 100, 0, []
    for r in sorted(sizes):  # one row for each range
        starts.append((r._range, before))
        before += r.n
    spark = docs.sparkSession
    ranges = F.broadcast(spark.createDataFrame(starts, "_range long, _before long"))
    rank = F.col("_before") + F.col("_place") + 1
    return ordered.join(ranges, "_range").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )


def run_resample(spark, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to look like the benchmark's texts, by single words."""
    docs, target = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target, longest=1)
