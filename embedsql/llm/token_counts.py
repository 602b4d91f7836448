"""Exact token counts at every prefix of a text by dynamic programming.

The encoding of a prefix ends in one certain token: the one token of the
vocabulary that ends there and that byte-pair merging leaves apart from the
last token of the rest. So the count at a place is one more than the count
where that token starts, and no prefix is encoded anew.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedsql.llm.arrays import documents, map_slices
from embedsql.llm.bpe import BYTE_PIECES, spaced_units, vocabulary, vocabulary_path

BASE = np.uint64(0x9E3779B97F4A7C15)
KNOWN_UNITS = 400_000


class PrefixCounter:
    """Counts for one byte-level vocabulary. Tokens are numbered in the order
    in which merging makes them, single bytes first."""

    def __init__(self, path: str):
        vocab = vocabulary(path)
        self.special = vocab.special
        byte_of = {t: b for b, t in enumerate(vocab.byte_ids.tolist())}
        pairs = vocab.keys[np.argsort(vocab.order)]
        number = dict(byte_of) | {t: 256 + r for r, t in enumerate(vocab.merged.tolist())}
        left = [number[t] for t in (pairs >> 32).tolist()]
        right = [number[t] for t in (pairs & 0xFFFFFFFF).tolist()]
        self.left, self.right = np.r_[np.arange(256), left], np.r_[np.arange(256), right]
        code = self.left[256:] << 32 | self.right[256:]
        self.pair_order = np.argsort(code)
        self.pairs = code[self.pair_order]
        texts = [bytes([b]) for b in range(256)]
        for a, b in zip(left, right):
            texts.append(texts[a] + texts[b])
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        sums = self._sums(np.frombuffer(b"".join(texts), np.uint8))
        hashes = self._between(sums, ends - sizes, ends)
        order = np.argsort(hashes)
        self.hashes, self.numbers, self.longest = hashes[order], order, int(sizes.max())
        self.known: dict[str, int] = {}

    @staticmethod
    def _sums(data: np.ndarray) -> np.ndarray:
        """Prefix sums of a polynomial hash modulo 2**64."""
        power = np.cumprod(np.full(len(data), BASE))
        mixed = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        return np.r_[np.uint64(0), np.cumsum((mixed ^ mixed >> np.uint64(32)) * power)]

    @staticmethod
    def _between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
        back = np.r_[np.uint64(1), np.cumprod(np.full(len(sums) - 1, inverse))]
        return (sums[end] - sums[start]) * back[start]

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves the tokens a and b as they are side by side:
        no merge across the border comes before one inside them."""
        result = np.ones(len(a), bool)
        at, limit = np.arange(len(a)), np.full(len(a), 1 << 40)
        while len(at):
            code = a << 32 | b
            k = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
            joined = (self.pairs[k] == code) & (256 + self.pair_order[k] < limit)
            result[at[joined]] = False
            first = ((a > b) & (a > 255)) | (b < 256)
            limit = np.where(first, a, b + 1)
            more = ~joined & ((a > 255) | (b > 255))
            a, b = np.where(first, self.right[a], a), np.where(first, b, self.left[b])
            at, a, b, limit = at[more], a[more], b[more], limit[more]
        return result

    def prefixes(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Count after each byte of the words in a row, and their offsets.
        Each word is one piece of the vocabulary's split pattern."""
        encoded = [w.encode() for w in words]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        offsets = np.r_[0, np.cumsum(sizes)]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        place = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
        sums = self._sums(data)
        found = []
        for n in range(1, min(self.longest, int(sizes.max(initial=0))) + 1):
            ends = np.flatnonzero(place >= n - 1)
            code = self._between(sums, ends + 1 - n, ends + 1)
            k = np.minimum(np.searchsorted(self.hashes, code), len(self.hashes) - 1)
            hit = self.hashes[k] == code
            found.append((ends[hit], np.full(hit.sum(), n), self.numbers[k[hit]]))
        counts, last = np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        if found:
            end, size, token = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(place[end], kind="stable")
            end, size, token = end[order], size[order], token[order]
            steps = np.r_[0, np.cumsum(np.bincount(place[end]))]
            for i in range(len(steps) - 1):
                e, n, t = (x[steps[i] : steps[i + 1]] for x in (end, size, token))
                whole = n == i + 1
                before = np.where(whole, e, e - n)
                ok = whole.copy()
                ok[~whole] = self.apart(last[before[~whole]], t[~whole])
                e, before, whole = e[ok], before[ok], whole[ok]
                counts[e] = np.where(whole, 1, counts[before] + 1)
                last[e] = t[ok]
        return counts, offsets

    def totals(self, units: list[str]) -> np.ndarray:
        """Tokens of whole units; the last KNOWN_UNITS ones are remembered."""
        new = [u for u in units if u not in self.known]
        parts = [[u] if u in self.special else BYTE_PIECES.findall(u) for u in new]
        flat = list(dict.fromkeys(p for x in parts for p in x if p not in self.special))
        counts, offsets = self.prefixes(flat)
        own = dict(zip(flat, counts[offsets[1:] - 1].tolist())) | dict.fromkeys(self.special, 1)
        if len(self.known) + len(new) > KNOWN_UNITS:
            self.known = {u: self.known[u] for u in units if u in self.known}
        self.known.update((u, sum(own[p] for p in x)) for u, x in zip(new, parts))
        return np.fromiter((self.known[u] for u in units), np.int64, len(units))


@functools.lru_cache(maxsize=1)
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def longest_prefix(text: str, budget: int, path: str) -> str:
    """The longest run of whole pieces from the start of ``text``, and of
    characters in the next piece, that has at most ``budget`` tokens."""
    end = 0
    for piece in BYTE_PIECES.findall(text):
        counts, _ = counter(path).prefixes([piece])
        if counts[-1] > budget:
            fits = np.flatnonzero(counts <= budget)
            cut = piece.encode()[: fits[-1] + 1 if len(fits) else 0].decode(errors="ignore")
            return text[: end + len(cut)]
        budget -= int(counts[-1])
        end += len(piece)
    return text


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 512) -> DataFrame:
    """UTF-8 bytes and tokens of each text, and whether it has over ``limit``
    tokens. Null counts as empty; every row gives one row, repeated ones too;
    other columns are left out."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        units, at, starts = spaced_units(batch.column("text"))
        total = np.r_[0, np.cumsum(counter(vocabulary_file).totals(units)[at])][starts]
        columns = [batch.column("doc_id"), batch.column("n_bytes"), pa.array(np.diff(total), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens"])

    sized = documents(docs).withColumn("n_bytes", F.octet_length("text").cast("long"))
    counted = map_slices(sized, run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_count_tokens(spark, tables_dir: str) -> DataFrame:
    """Token counts of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs, vocabulary_path("byte_bpe_50k.json"))
