"""Byte-pair encoding of many short words at once.

Each word is a run of parts in one flat array, beside the ranks of all
adjacent pairs. A pass finds the lowest rank of every word, deletes the
boundary inside that pair and refreshes the ranks next to it, until no word
has a pair left that the vocabulary merges.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

NO_MERGE = np.int32(2**31 - 1)
#: Units whose ids a Python worker remembers.
KNOWN_UNITS = 600_000
BYTE_PIECES = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORD_PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+""")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary:
    printable Latin-1 for itself, all others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Vocabulary:
    """A tokenizer file of the ``tokenizers`` library with a BPE model."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        chars = byte_characters()
        self.byte_ids = np.array([vocab[c] for c in chars], np.int32)
        self.last_ids = np.array([vocab[c + self.suffix] for c in chars], np.int32)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self.order = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int32)
        self._forget()
        self.tokens = [""] * (max(*vocab.values(), *self.special.values()) + 1)
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NO_MERGE)

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and the offsets between words."""
        encoded = [x.encode() for x in words]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        data = np.frombuffer(b"".join(encoded), np.uint8)
        word = np.repeat(np.arange(len(words)), sizes)
        ids = self.byte_ids[data]
        if self.suffix:
            last = np.cumsum(sizes)[sizes > 0] - 1
            ids[last] = self.last_ids[data[last]]
        rank = np.full(len(ids), NO_MERGE, np.int32)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self.ranks(ids[inside], ids[inside + 1])
        done = []
        while len(ids):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, len(ids)]))
            ready = lowest == NO_MERGE
            done.append((word[ready], ids[ready]))
            ids, word, rank, lowest = (x[~ready] for x in (ids, word, rank, lowest))
            hit = np.flatnonzero(rank == lowest)
            if not len(hit):
                break
            run = np.r_[True, np.diff(hit) != 1]
            hit = hit[(hit - hit[run][np.cumsum(run) - 1]) % 2 == 0]  # of overlapping pairs the left one
            ids[hit] = self.merged[rank[hit]]
            keep = np.ones(len(ids), bool)
            keep[hit + 1] = False
            at = (np.cumsum(keep) - 1)[hit]
            ids, word, rank = ids[keep], word[keep], rank[keep]
            at = np.r_[at, at[at > 0] - 1]
            rank[at] = NO_MERGE
            at = at[at < len(ids) - 1]
            at = at[word[at] == word[at + 1]]
            rank[at] = self.ranks(ids[at], ids[at + 1])
        words_done = np.concatenate([w for w, _ in done]) if done else word
        ids_done = np.concatenate([i for _, i in done]) if done else ids
        order = np.argsort(words_done, kind="stable")
        counts = np.bincount(words_done, minlength=len(words))
        return ids_done[order], np.r_[0, np.cumsum(counts)]

    def encode_units(self, units: Sequence[str], pieces) -> tuple[np.ndarray, np.ndarray]:
        """Ids of units that hold several pieces each: ``pieces(unit)`` lists
        them. Special strings become their own ids."""
        parts: list[str] = []
        counts = np.zeros(len(units) + 1, np.int64)
        special = []
        for k, unit in enumerate(units):
            if "<|" in unit and self.special_split.search(unit):
                for text in self.special_split.split(unit):
                    if text in self.special:
                        special.append((len(parts), self.special[text]))
                        parts.append("")
                    elif text:
                        parts += pieces(text)
            else:
                parts += pieces(unit)
            counts[k + 1] = len(parts)
        ids, offsets = self.encode_words(parts)
        if special:
            ids = np.insert(ids, [offsets[p] for p, _ in special], [i for _, i in special])
            sizes = np.diff(offsets)
            sizes[[p for p, _ in special]] = 1
            offsets = np.r_[0, np.cumsum(sizes)]
        return ids.astype(np.int64), offsets[counts]

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_ids, self.known_offsets = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def encode_again(self, units: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and offsets of all remembered byte-level units, and which of
        them each given unit is. Most units return from slice to slice, so
        only the new ones are encoded."""
        new = [u for u in units if u not in self.known]
        if len(self.known) + len(new) > KNOWN_UNITS:
            self._forget()
            new = list(dict.fromkeys(units))
        ids, offsets = self.encode_units(new, BYTE_PIECES.findall)
        self.known.update(zip(new, range(len(self.known_offsets) - 1, len(self.known_offsets) - 1 + len(new))))
        self.known_ids = np.r_[self.known_ids, ids]
        self.known_offsets = np.r_[self.known_offsets, self.known_offsets[-1] + offsets[1:]]
        place = np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))
        return self.known_ids, self.known_offsets, place


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """Each Python worker reads a vocabulary file once."""
    return Vocabulary(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def spaced_units(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct units of the texts, the unit at each place, and where each
    text starts. A unit starts at a blank that a word follows, where the
    byte-level pattern always starts a new piece too."""
    lists = []
    irregular = pc.match_substring_regex(texts, r" \s|\x01|<\|| \p{Z}|^ | $").to_pylist()
    plain = pc.split_pattern(pc.binary_join_element_wise(pa.scalar("\x01"), texts, ""), " ")
    if any(irregular):
        lists = plain.to_pylist()
        for k, odd in enumerate(irregular):
            if odd:
                lists[k] = ["\x01" + x for x in byte_pieces(texts[k].as_py())]
        plain = pa.array(lists, pa.list_(pa.string()))
    coded = pc.dictionary_encode(plain.flatten())
    units = [x[1:] if x[:1] == "\x01" else " " + x for x in coded.dictionary.to_pylist()]
    sizes = pc.list_value_length(plain).to_numpy(zero_copy_only=False)
    return units, coded.indices.to_numpy(), np.r_[0, np.cumsum(sizes)]


def byte_pieces(text: str) -> list[str]:
    """Pieces of a whole text, with the special string kept in one piece."""
    if "<|endoftext|>" not in text:
        return BYTE_PIECES.findall(text)
    out: list[str] = []
    for k, part in enumerate(text.split("<|endoftext|>")):
        out += (["<|endoftext|>"] if k else []) + BYTE_PIECES.findall(part)
    return out


def gather(ids: np.ndarray, offsets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Concatenate the id runs of the units in ``at``."""
    sizes = np.diff(offsets)[at]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return ids[np.arange(total) + np.repeat(offsets[at] - ends + sizes, sizes)]
