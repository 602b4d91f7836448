"""Encode whole texts with a SentencePiece BPE model, keeping for every piece
the bytes of the text that it stands for, and decode them.

The model's compiled character map replaces the longest matching prefix at
each place of a text. Every character of the result remembers where its source
starts, so the span of a piece follows from the characters it covers.
"""

from __future__ import annotations

import codecs
import functools
import hashlib
import re
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_format

from embedsql.llm.arrays import documents, map_slices
from embedsql.llm.bpe import gather, vocabulary_path

SPACE = "▁"
NORMAL, CONTROL, BYTE = 1, 3, 6
NEVER = np.int32(2**31 - 1)
#: A Python worker forgets the units it has merged once they hold this many characters.
KNOWN_CHARACTERS = 6_000_000
#: Units of up to this many characters are merged together.
WIDEST = 32

codecs.register_error("byte by byte", lambda e: ("�", e.start + 1))


class CharacterMap:
    """A compiled character map: a double-array trie over UTF-8 bytes, then
    the replacements, each ended by a zero byte. An empty map changes nothing."""

    def __init__(self, compiled: bytes):
        compiled = compiled or bytes([4, 0, 0, 0, 0, 0, 0, 0])
        size = int.from_bytes(compiled[:4], "little")
        self.nodes: list[int] = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.texts = compiled[4 + size :]
        plain = [bytes([b]) for b in range(128)]
        if any(self.longest(a + b)[2] > 1 for a in plain for b in plain):
            starts = rb"[\x00-\x7f\xc0-\xff]"
        else:  # an ASCII character is changed alone or with what follows it
            alone = b"".join(re.escape(b) for b in plain if self.longest(b)[1])
            starts = rb"[\x00-\x7f](?=[\x80-\xff])|[\xc0-\xff]" + (b"|[" + alone + b"]" if alone else b"")
        self.starts = re.compile(starts)

    def longest(self, data: bytes, at: int = 0) -> tuple[bytes, int, int]:
        """The replacement of the longest known prefix at a place, the length
        of that prefix (0: none) and how many bytes the trie could follow."""
        node, found, size, i = 0, 0, 0, at
        child = self._child(0, self.nodes[0])
        while i < len(data):
            node = child ^ data[i]
            if node >= len(self.nodes) or self.nodes[node] & 0x800000FF != data[i]:
                break
            i += 1
            child = self._child(node, self.nodes[node])
            if self.nodes[node] >> 8 & 1:
                found, size = self.nodes[child] & 0x7FFFFFFF, i - at
        return self.texts[found : self.texts.index(b"\0", found)] if size else b"", size, i - at

    @staticmethod
    def _child(node: int, value: int) -> int:
        return node ^ (value >> 10) << ((value & 1 << 9) >> 6)

    def apply(self, text: str) -> tuple[str, list[int]]:
        """The replaced text, and for each of its characters the byte where
        its source starts."""
        data, out, origin, at = text.encode(), [], [], 0
        while at < len(data):
            match = self.starts.search(data, at)
            start = match.start() if match else len(data)
            out.append(data[at:start].decode())
            origin += range(at, start)
            if match:
                new, size, _ = self.longest(data, start)
                if not size:
                    size = 1 + (data[start] >= 0xC0) + (data[start] >= 0xE0) + (data[start] >= 0xF0)
                    new = data[start : start + size]
                out.append(new.decode())
                origin += [start] * len(out[-1])
                start += size
            at = start
        return "".join(out), origin


class PieceModel:
    """A SentencePiece model file of the BPE kind with byte fallback."""

    def __init__(self, path: str):
        spec = model_format.ModelProto()
        with open(path, "rb") as f:
            spec.ParseFromString(f.read())
        kinds = {p.type for p in spec.pieces[1:]}
        trainer, rules = spec.trainer_spec, spec.normalizer_spec
        if trainer.model_type != 2 or not trainer.byte_fallback or not kinds <= {NORMAL, CONTROL, BYTE}:
            raise ValueError("only BPE models with byte fallback and without user-defined pieces are supported")
        if trainer.treat_whitespace_as_suffix or not rules.escape_whitespaces:
            raise ValueError("white space must be marked in front of a word")
        self.map = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.verbatim = not rules.precompiled_charsmap and not self.squeeze
        self.begin, self.end = trainer.bos_id, trainer.eos_id
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.cost = {p.piece: -p.score for p in spec.pieces if p.type == NORMAL and len(p.piece) > 1}
        self.bytes = [i for i, p in enumerate(spec.pieces) if p.type == BYTE]
        byte_of = {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.surfaces = pa.array(
            [
                byte_of[i] if i in byte_of else b"" if p.type == CONTROL else p.piece.replace(SPACE, " ").encode()
                for i, p in enumerate(spec.pieces)
            ],
            pa.binary(),
        )
        neighbours = {pair for piece in self.cost for pair in zip(piece, piece[1:])}
        chars = {c: k for k, c in enumerate(sorted({c for pair in neighbours for c in pair}), 1)}
        self.kind = np.zeros(0x110000, np.int16)
        self.kind[[ord(c) for c in chars]] = list(chars.values())
        self.joined = np.zeros((len(chars) + 1, len(chars) + 1), bool)
        for a, b in neighbours:
            self.joined[chars[a], chars[b]] = True
        self.characters = np.full(0x110000, -1, np.int32)
        self.lengths = np.array([len(p.piece) for p in spec.pieces], np.int32)
        single = [(ord(p), i) for p, i in self.ids.items() if len(p) == 1]
        self.characters[[c for c, _ in single]] = [i for _, i in single]
        made = sorted(
            (self.ids[p[:k]] << 32 | self.ids[p[k:]], cost, self.ids[p])
            for p, cost in self.cost.items()
            for k in range(1, len(p))
            if p[:k] in self.ids and p[k:] in self.ids
        )
        self.pair_keys, self.pair_ids = np.array([m[0] for m in made]), np.array([m[2] for m in made], np.int32)
        self.pair_ranks = np.unique([m[1] for m in made], return_inverse=True)[1].astype(np.int32)
        self._forget()

    def normalised(self, text: str) -> tuple[str, list[int], int]:
        """The text as the model reads it, with blanks for white-space marks;
        the source byte of each character; and where the last source ends."""
        new, origin = self.map.apply(text)
        end = len(text.encode())
        if self.squeeze:
            kept = [i for i, c in enumerate(new) if c != " " or (i and new[i - 1] != " ")]
            while kept and new[kept[-1]] in (" ", SPACE):
                end = origin[kept.pop()]
            new, origin = "".join(new[i] for i in kept), [origin[i] for i in kept]
        if new and self.prefix:
            new, origin = " " + new, origin[:1] + origin
        return new, origin, end

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of merging two pieces (the best-scored first, NEVER if
        they make none) and the piece they make."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NEVER), self.pair_ids[at]

    def merge_grid(self, grid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge many units of equal length, one to a row. Each pass merges in
        every row the best-scored neighbours, and of equal ones the leftmost.
        Returns all pieces, and the row of each."""
        row, done = np.arange(len(grid)), []
        rank = self.pairs(grid[:, :-1], grid[:, 1:])[0]
        while grid.shape[1] > 1:
            at = rank.argmin(1)
            ready = rank[np.arange(len(grid)), at] == NEVER
            done.append((np.repeat(row[ready], grid.shape[1]), grid[ready].ravel()))
            grid, rank, row, at = (x[~ready] for x in (grid, rank, row, at))
            r, width = np.arange(len(grid)), grid.shape[1] - 1
            grid[r, at] = self.pairs(grid[r, at], grid[r, at + 1])[1]
            keep = np.ones(grid.shape, bool)
            keep[r, at + 1] = False
            grid = grid[keep].reshape(len(r), width)
            keep = np.ones(rank.shape, bool)
            keep[r, at] = False
            rank = rank[keep].reshape(len(r), width - 1)
            for side in (at - 1, at):
                some = (side >= 0) & (side < width - 1)
                x, y = r[some], side[some]
                rank[x, y] = self.pairs(grid[x, y], grid[x, y + 1])[0]
        done.append((row, grid[:, 0]))
        rows, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(rows, kind="stable")
        return ids[order], rows[order]

    def merge_long(self, unit: str) -> list[tuple[int, int]]:
        """Id and number of characters of each piece of one unit, by a queue
        whose time grows little faster than the unit. Unknown characters fall
        back to their bytes, of which the last one stands for the character."""
        parts, cost = list(unit), self.cost
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue = [(cost[p], i, p) for i, p in enumerate(map("".join, zip(unit, unit[1:]))) if p in cost]
        heapify(queue)
        while queue:
            _, i, merged = heappop(queue)
            j = after[i]
            if j == len(parts) or not parts[i] or parts[i] + parts[j] != merged:
                continue
            parts[i], parts[j] = merged, ""
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
                if (p := merged + parts[k]) in cost:
                    heappush(queue, (cost[p], i, p))
            if (h := before[i]) >= 0 and (p := parts[h] + merged) in cost:
                heappush(queue, (cost[p], h, p))
        out = []
        for part in filter(None, parts):
            if part in self.ids:
                out.append((self.ids[part], len(part)))
            else:
                out += [(self.bytes[b], 0) for b in part.encode()]
                out[-1] = (out[-1][0], 1)
        return out

    def merge_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Id and number of characters of each piece of all units in a row,
        and where each unit starts."""
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        starts = np.cumsum(sizes) - sizes
        chars = self.characters[np.frombuffer("".join(units).encode("utf-32-le"), "<u4")]
        even = (sizes <= WIDEST) & (np.minimum.reduceat(chars, starts) >= 0) if len(units) else sizes > 0
        owners, tokens = [], []
        for n in np.unique(sizes[even]).tolist():
            rows = np.flatnonzero(even & (sizes == n))
            ids, row = self.merge_grid(chars[starts[rows][:, None] + np.arange(n)])
            owners.append(rows[row])
            tokens.append(np.column_stack([ids, self.lengths[ids]]))
        for k in np.flatnonzero(~even).tolist():
            tokens.append(np.array(self.merge_long(units[k]), np.int32))
            owners.append(np.full(len(tokens[-1]), k))
        if not units:
            return np.zeros((0, 2), np.int32), np.zeros(1, np.int64)
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(tokens)[order], np.r_[0, np.cumsum(np.bincount(owner, minlength=len(units)))]

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_size = 0
        self.known_tokens, self.known_starts = np.zeros((0, 2), np.int32), np.zeros(1, np.int64)

    def remembered(self, units: list[str]) -> np.ndarray:
        """Which of the remembered units each one is. Most units return from
        slice to slice, so only the new ones are merged."""
        if self.known_size > KNOWN_CHARACTERS:
            self._forget()
        new = [u for u in units if u not in self.known]
        tokens, starts = self.merge_units(new)
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.known_size += sum(map(len, new))
        self.known_tokens = np.concatenate([self.known_tokens, tokens])
        self.known_starts = np.r_[self.known_starts, self.known_starts[-1] + starts[1:]]
        return np.fromiter(map(self.known.__getitem__, units), np.int64, len(units))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, begin and end ids included, the source
        bytes from which and up to which each one stands, and where each text
        starts among them."""
        if not self.verbatim:
            read = [self.normalised(t) for t in texts]
            strings = [r[0] for r in read]
            source = np.fromiter(chain.from_iterable(r[1] for r in read), np.int32)
            ends = np.array([r[2] for r in read], np.int32)
        else:
            strings = [" " + t if t and self.prefix else t for t in texts]
        codes = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").copy()
        first = np.r_[0, np.cumsum([len(s) for s in strings], dtype=np.int64)]
        full = first[:-1][np.diff(first) > 0]
        if self.verbatim:
            sizes = utf8_sizes(codes)
            if self.prefix:
                sizes[full] = 0
            total = np.r_[np.int64(0), np.cumsum(sizes, dtype=np.int64)]
            source = (total[:-1] - np.repeat(total[first[:-1]], np.diff(first))).astype(np.int32)
            ends = np.diff(total[first]).astype(np.int32)
        codes[codes == 32] = ord(SPACE)

        # A unit ends where no piece of the model holds both neighbours.
        kind = self.kind[codes]
        apart = np.ones(len(codes), bool)
        apart[1:] = ~self.joined[kind[:-1], kind[1:]]
        apart[full] = True
        start = np.flatnonzero(apart)
        offsets = np.r_[0, np.cumsum(utf8_sizes(codes), dtype=np.int32)][np.r_[start, len(codes)]].astype(np.int32)
        data = codes.tobytes().decode("utf-32-le").encode()
        coded = pc.dictionary_encode(
            pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data))
        )
        at = self.remembered(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        tokens = gather(self.known_tokens, self.known_starts, at)

        counts = np.r_[0, np.cumsum(np.diff(self.known_starts)[at])][np.searchsorted(start, first)]
        place = np.r_[0, np.cumsum(tokens[:, 1], dtype=np.int64)]
        edge = np.r_[source, np.int32(0)]
        begins, stops = edge[place[:-1]], edge[place[1:]]
        some = np.diff(counts) > 0
        stops[counts[1:][some] - 1] = ends[some]
        row = np.arange(len(texts))
        starts = counts + 2 * np.arange(len(counts))
        inner = np.arange(len(tokens)) + 2 * np.repeat(row, np.diff(counts)) + 1
        ids, left, right = (np.zeros(starts[-1], np.int32) for _ in range(3))
        ids[inner], left[inner], right[inner] = tokens[:, 0], begins, stops
        ids[starts[:-1]], ids[starts[1:] - 1] = self.begin, self.end
        left[starts[1:] - 1] = right[starts[1:] - 1] = ends
        return ids, left, right, starts

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[bytes]:
        """UTF-8 text of each run of ids; a byte that belongs to no character
        becomes U+FFFD. The blank put before a text is taken off."""
        surfaces = self.surfaces.take(pa.array(ids))
        offsets = np.frombuffer(surfaces.buffers()[1], np.int32)[starts].tolist()
        data = surfaces.buffers()[2]
        view = memoryview(data) if data else memoryview(b"")
        texts = []
        for a, b, first in zip(offsets, offsets[1:], starts.tolist()):
            text = bytes(view[a + self._blanks(ids, first) if a < b else a : b])
            texts.append(text.decode(errors="byte by byte").encode())
        return texts

    def _blanks(self, ids: np.ndarray, at: int) -> int:
        """How many blanks to take off before a text: one, or one from each
        piece up to the first with other text, if the model squeezes blanks."""
        found = 0
        while (self.prefix or self.squeeze) and at < len(ids):
            surface = self.surfaces[int(ids[at])].as_py()
            found += surface[:1] == b" "
            if len(surface) > 1 or surface not in (b"", b" ") or (surface and not self.squeeze):
                break
            at += 1
        return found


def utf8_sizes(codes: np.ndarray) -> np.ndarray:
    return (1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)).astype(np.int8)


@functools.lru_cache(maxsize=1)
def piece_model(path: str) -> PieceModel:
    """Each Python worker reads a model file once."""
    return PieceModel(path)


def encode_decode(docs: DataFrame, model_file: str, digest: bool = False) -> DataFrame:
    """Per document the number of its ids, the ids with begin and end id, the
    UTF-8 bytes of the text from which (``begins``) and up to which (``ends``)
    each id stands, and the decoded text. With ``digest`` the SHA-256 of these
    instead: of ids, and of pairs of begin and end, as little-endian 32-bit
    integers.

    A null or empty text has the begin and end id alone. Every row gives one
    row, repeated ones too; other columns are left out.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = piece_model(model_file)
        ids, begins, ends, starts = model.encode(batch.column("text").to_pylist())
        decoded = model.decode(ids, starts)
        counts = pa.array(np.diff(starts), pa.int64())
        if digest:
            columns = [
                _digests(ids.astype("<u4"), starts),
                _digests(np.column_stack([begins, ends]).astype("<u4"), starts),
                pa.array([hashlib.sha256(t).hexdigest() for t in decoded], pa.string()),
            ]
        else:
            lists = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(x)) for x in (ids, begins, ends)]
            columns = [*lists, pa.array(decoded, pa.binary()).cast(pa.string())]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), counts, *columns], names)

    if digest:
        schema = "doc_id long, n_tokens long, ids_sha256 string, spans_sha256 string, decoded_sha256 string"
    else:
        schema = "doc_id long, n_tokens long, ids array<int>, begins array<int>, ends array<int>, decoded string"
    names = [c.split()[0] for c in schema.split(", ")]
    return map_slices(documents(docs), run, schema)


def _digests(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    bounds = starts.tolist()
    return pa.array([hashlib.sha256(values[a:b].tobytes()).hexdigest() for a, b in zip(bounds, bounds[1:])], pa.string())


def run_encode_decode(spark, tables_dir: str) -> DataFrame:
    """Digests of the ids, spans and decoded text of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode_decode(docs, vocabulary_path("piece_bpe_32k.model"), digest=True)
