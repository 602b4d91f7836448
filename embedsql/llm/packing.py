"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedsql.llm.arrays import documents, map_slices, store
from embedsql.llm.bpe import gather, spaced_units, vocabulary, vocabulary_path

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
GROUP_PIECES = 50_000


class OpenBins:
    """Open sequences by free space, under a segment tree that finds the
    tightest one that still fits in logarithmic time."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, free: int, n: int) -> None:
        node = free + self.size
        while node:
            self.count[node] += n
            node >>= 1

    def put(self, free: int, number: int) -> None:
        self.bins[free].append(number)
        self._add(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The free space and number of the tightest bin with ``need`` free."""
        node = need + self.size
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        free = node - self.size
        self._add(free, -1)
        return free, self.bins[free].pop()


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each length, the lengths given longest first."""
    bins, where, offsets, n = OpenBins(capacity), [], [], 0
    for length in lengths:
        free, number = bins.take(length) or (capacity, n)
        n += number == n
        where.append(number)
        offsets.append(capacity - free)
        if free > length:
            bins.put(free - length, number)
    return where, offsets


def token_pieces(docs: DataFrame, vocabulary_file: str, capacity: int, separator: int) -> DataFrame:
    """Tokens of each document with ``separator`` at the end, cut into pieces
    only where longer than ``capacity``; then the first piece is the short one."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        units, at, starts = spaced_units(batch.column("text"))
        ids, offsets, place = vocabulary(vocabulary_file).encode_again(units)
        at = place[at]
        ends = np.r_[0, np.cumsum(np.diff(offsets)[at])][starts]
        tokens = gather(ids, offsets, at).astype("<u4")
        tokens = np.insert(tokens, ends[1:], separator)
        rows = []
        for k, doc in enumerate(batch.column("doc_id").to_pylist()):
            own = tokens[ends[k] + k : ends[k + 1] + k + 1]
            start, end = 0, len(own) % capacity or capacity
            for piece in range(-(-len(own) // capacity)):
                rows.append((doc, piece, start, end - start, zlib.crc32(own[start:end].tobytes())))
                start, end = end, end + capacity
        columns = zip(*rows) if rows else [[]] * 5
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return map_slices(documents(docs), run, PIECES)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset. Pieces are dealt at random into groups of
    about GROUP_PIECES, each packed by itself, so no task grows with the
    input; each group leaves about one sequence unfilled."""
    stored = store(pieces)
    groups = max(1, -(-stored.count() // GROUP_PIECES))

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        where, offsets = best_fit(part["length"].tolist(), capacity)
        ids = np.array(where, np.int64) * groups + part["bin_group"].to_numpy()
        return part.drop(columns="bin_group").assign(sequence_id=ids, offset=np.array(offsets, np.int64))

    dealt = stored.withColumn("bin_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("bin_group").applyInPandas(run, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, vocabulary_file: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """One row per piece with its place in a sequence. A null or empty text is
    the separator alone; repeated rows are packed each."""
    return pack(token_pieces(docs, vocabulary_file, capacity, separator), capacity)


def run_pack_documents(spark, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, vocabulary_path("byte_bpe_50k.json"))
