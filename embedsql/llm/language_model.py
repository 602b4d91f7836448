"""Score texts by prediction by partial matching over their bytes."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedsql.llm.arrays import map_slices, mixed, store

#: Bytes of context. A run of bytes is one integer: the language in the top
#: byte, the context, and last the byte that follows it.
ORDER = 5
KIND = 0xFF << 8 * (ORDER + 1)
#: Contexts up to this length are few, whatever the size of the corpus, and
#: every task has their counts. Longer ones are dealt over PARTS groups by their
#: last SHORT + 1 bytes, so a group holds all that its contexts escape to.
SHORT = 2
PARTS = 1024
#: Ends each text and stands before it; no UTF-8 text holds this byte.
EDGE = b"\xff"
SEGMENT = 1 << 20
#: Runs repeat within a slice, so larger slices send fewer of them per text.
SLICE_BYTES = 16 << 20
PACK = "part int, runs binary, run_counts binary, words binary, word_counts binary, places binary"
BLOCKS = f"""chunk long, doc_ids array<long>, held_out array<boolean>, kinds array<int>, texts binary,
short_runs array<long>, short_counts array<long>, packs array<struct<{PACK}>>"""
VALUES = "chunk long, runs binary, scores binary, places binary, counts binary, distinct long"
SUMS = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double, distinct long"


def byte_runs(texts: pa.Array, kinds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The run that ends at each byte of the texts and at their ends, and the
    number of the text; a segment at a time, so long texts need little memory."""
    encoded = [EDGE * ORDER + t.encode() + EDGE for t in texts.to_pylist()]
    starts = np.cumsum([0, *map(len, encoded)])
    data = np.frombuffer(b"".join(encoded), np.uint8)
    for begin in range(ORDER, len(data), SEGMENT):
        end = min(begin + SEGMENT, len(data))
        first, last = np.searchsorted(starts, [begin, end - 1], side="right") - 1
        inside = np.clip(starts[first : last + 2], begin, end)
        text = np.repeat(np.arange(first, last + 1), np.diff(inside))
        run = kinds.astype(np.int64)[text]
        for back in range(ORDER, -1, -1):
            run <<= 8
            run |= data[begin - back : end - back]
        own = np.arange(begin, end) - starts[text] >= ORDER
        yield run[own], text[own]


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, sorted, and the sum of the counts of each."""
    at, found = pd.factorize(keys)
    order = np.argsort(found)
    return found[order], np.bincount(at, counts, len(found)).astype(np.int64)[order]


def count_runs(texts: pa.Array, kinds: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of the texts, sorted, and how often training texts hold each."""
    each = [summed(run, train[text]) for run, text in byte_runs(texts, kinds)]
    return summed(*(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*each))) if each else (np.zeros(0, np.int64),) * 2


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The text of each token, its place in the list of distinct words, and that
    list; the end of a text is the empty word."""
    split = pc.split_pattern(texts, " ")
    sizes = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    coded = pc.dictionary_encode(pa.concat_arrays([split.flatten(), pa.array([""])]))
    places = coded.indices.to_numpy()[:-1]
    end = coded.indices[-1].as_py()
    document = np.repeat(np.arange(len(sizes)), sizes)
    full = places != end
    every = np.arange(len(sizes))
    return np.r_[document[full], every], np.r_[places[full], np.full(len(every), end)], coded.dictionary


def _cut(runs: np.ndarray, order: int) -> np.ndarray:
    """The runs with ``order`` bytes of context."""
    return runs & ((1 << 8 * (order + 1)) - 1 | KIND)


def packed(values: np.ndarray) -> bytes:
    """The values compressed, first bytes before second ones, since those of
    one place are alike."""
    return zlib.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _dealt(part: np.ndarray) -> list[np.ndarray]:
    """The places of the members of each part, in their order."""
    order = np.argsort(part, kind="stable")
    return np.split(order, np.searchsorted(part[order], np.arange(1, PARTS)))


def _blocks(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row for a slice of documents: their texts, and their distinct runs of
    bytes and distinct words, dealt over the parts. Both have their counts in the
    training documents; words also have their places in the list of words."""
    texts = pc.utf8_trim(pc.replace_substring_regex(pc.ascii_lower(batch.column("text")), r"[ \t-\r]+", " "), " ")
    train = ~batch.column("held_out").to_numpy(zero_copy_only=False)
    document, places, words = word_places(texts)
    word_counts = np.bincount(places[train[document]], minlength=len(words))
    runs, run_counts = count_runs(texts, batch.column("kind").to_numpy(), train)
    short, short_counts = summed(_cut(runs, SHORT), run_counts)
    run_part = mixed((_cut(runs, SHORT + 1) >> 8).astype(np.uint64)) % np.uint64(PARTS)
    word_part = pd.util.hash_array(np.array(words.to_pylist(), object), categorize=False) % np.uint64(PARTS)
    names = np.array(pc.binary_join_element_wise(words, "", " ").to_pylist(), object)
    packs = [
        (part, packed(np.diff(runs[r], prepend=0)), packed(run_counts[r]), zlib.compress("".join(names[w]).encode(), 1),
         packed(word_counts[w]), packed(w.astype(np.int32)))
        for part, (r, w) in enumerate(zip(_dealt(run_part), _dealt(word_part)))
        if len(r) or len(w)
    ]
    columns = [pa.array(x, pa.binary() if i else pa.int32()) for i, x in enumerate(zip(*packs))]
    row = {
        "chunk": uuid.uuid4().int >> 65,
        "doc_ids": batch.column("doc_id"),
        "held_out": batch.column("held_out"),
        "kinds": batch.column("kind"),
        "texts": zlib.compress("\n".join(texts.to_pylist()).encode(), 1),
        "short_runs": pa.array(short),
        "short_counts": pa.array(short_counts),
        "packs": pa.StructArray.from_arrays(columns, [x.split()[0] for x in PACK.split(", ")]),
    }
    whole = [
        pa.array([v]) if isinstance(v, int | bytes) else pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v)
        for v in row.values()
    ]
    return pa.RecordBatch.from_arrays(whole, list(row))


class Level(NamedTuple):
    """What followed the contexts of one length in training: the distinct runs
    with their counts, and for each context the number of bytes that followed it
    (total), of distinct ones (size), and how often the next shorter context was
    followed by one of these (covered)."""

    runs: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    size: np.ndarray
    covered: np.ndarray


def _value(keys: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """The value of each asked key, 0 for those not among the sorted keys."""
    if not len(keys):
        return np.zeros(len(asked))
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, values[at], 0)


def levels(runs: np.ndarray, counts: np.ndarray, orders: range, shorter: list[Level]) -> list[Level]:
    """The levels of ``orders``, which go on from the shorter ones, after those."""
    out = list(shorter)
    for order in orders:
        keys, n = summed(_cut(runs[counts > 0], order), counts[counts > 0])
        contexts, at = np.unique(keys >> 8, return_inverse=True)
        below = _value(out[-1].runs, out[-1].counts, _cut(keys, order - 1)) if out else np.zeros(len(keys))
        total, size, covered = (np.bincount(at, x, len(contexts)) for x in (n, np.ones(len(keys)), below))
        out.append(Level(keys, n, contexts, total, size, covered))
    return out


def short_levels(runs: DataFrame) -> list[Level]:
    """The levels up to SHORT; ``runs`` has columns run and n, also repeated."""
    cut = F.col("run").bitwiseAND(F.lit((1 << 8 * (SHORT + 1)) - 1 | KIND))
    counts = runs.filter("n > 0").groupBy(cut.alias("run")).agg(F.sum("n").alias("n")).toArrow()
    return levels(*(counts.column(c).to_numpy() for c in ("run", "n")), range(SHORT + 1), [])


def byte_scores(runs: np.ndarray, counts: np.ndarray, shorter: list[Level]) -> np.ndarray:
    """Log10 probability of the last byte of each run after the bytes before it;
    each run is given once, with its training count, and with all runs that
    share its last SHORT + 1 bytes of context.

    A context gives one part of its probability for each time a byte followed
    it and one for each distinct byte; the latter are the chance of a byte not
    seen there. Such a byte escapes to the context that is one byte shorter,
    where the bytes seen in the longer one no longer count. After the last, all
    bytes not seen are equally likely.
    """
    score, left = np.zeros(len(runs)), np.arange(len(runs))
    seen = covered = np.zeros(len(runs))
    every = levels(runs, counts, range(SHORT + 1, ORDER + 1), shorter)
    for order in range(ORDER, -1, -1):
        level, run = every[order], _cut(runs[left], order)
        n = _value(level.runs, level.counts, run)
        total, size, below = (_value(level.contexts, x, run >> 8) for x in (level.total, level.size, level.covered))
        fresh = size - seen
        part = np.where(n > 0, n, fresh)
        open_ = fresh > 0
        score[left[open_]] += np.log10(part[open_] / (total - covered + fresh)[open_])
        left, seen, covered = left[n == 0], size[n == 0], below[n == 0]
    score[left] -= np.log10(256 - seen)
    return score


def run_scores(runs: DataFrame) -> DataFrame:
    """``byte_scores`` of a table that has each run once, with its count n."""
    shorter = short_levels(runs)
    context = F.shiftright(F.col("run").bitwiseAND(F.lit((1 << 8 * (SHORT + 2)) - 1 | KIND)), 8)

    def scored(group: pa.Table) -> pa.Table:
        run, n = (group.column(c).to_numpy() for c in ("run", "n"))
        return pa.table({"run": run, "score": byte_scores(run, n, shorter)})

    parts = runs.select("run", "n", F.pmod(F.xxhash64(context), F.lit(PARTS)).alias("part"))
    return parts.groupBy("part").applyInArrow(scored, "run long, score double")


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of each text under the byte model (score) and under
    word frequencies (base_score). Both learn from the documents whose
    crc32(doc_id) mod 7 is not 2; the others are held out. The byte model
    reads on across words, with white space as one blank, and keeps languages
    (lang) apart; null is a language of its own.

    Documents are kept in slices of bounded size. Distinct words and runs of
    bytes leave a slice once each, packed by part, are scored for the
    whole corpus, and come back to be summed by document.

    A null or empty text has the end token alone. Repeated rows count and are
    scored each; other columns are left out.
    """
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    kind = (F.crc32(F.coalesce("lang", F.lit(""))) % 128).cast("int")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), held.alias("held_out"), kind.alias("kind"))
    blocks = store(map_slices(texts, _blocks, BLOCKS, slice_bytes=SLICE_BYTES))
    short = blocks.select(F.explode(F.arrays_zip("short_runs", "short_counts")).alias("x"))
    shorter = short_levels(short.select(F.col("x.short_runs").alias("run"), F.col("x.short_counts").alias("n")))

    def valued(group: pa.Table) -> pa.Table:
        """The scores of the runs and the training counts of the words of a part."""
        column = {c: group.column(c).to_pylist() for c in group.column_names}
        every = [np.cumsum(unpacked(x, np.int64)) for x in column["runs"]]
        runs = np.concatenate(every)
        keys, counts = summed(runs, np.concatenate([unpacked(x, np.int64) for x in column["run_counts"]]))
        scores = byte_scores(keys, counts, shorter).astype(np.float32)[np.searchsorted(keys, runs)]
        word_counts = [unpacked(x, np.int64) for x in column["word_counts"]]
        words = pa.array([w for x in column["words"] for w in zlib.decompress(x).decode().split(" ")[:-1]], pa.string())
        words = pc.dictionary_encode(words)
        at = words.indices.to_numpy()
        n = np.bincount(at, np.concatenate(word_counts), len(words.dictionary)).astype(np.int64)
        split = lambda values, like: [packed(x) for x in np.split(values, np.cumsum([len(x) for x in like])[:-1])]
        distinct = [np.count_nonzero(n)] + [0] * (group.num_rows - 1)
        columns = [column["chunk"], column["runs"], split(scores, every), column["places"], split(n[at], word_counts), distinct]
        return pa.table(dict(zip([x.split()[0] for x in VALUES.split(", ")], columns)))

    def by_document(values: pa.Table, block: pa.Table) -> pa.Table:
        flat = lambda c, kind: [unpacked(x, kind) for x in values.column(c).to_pylist()]
        ids, held, kinds = (block.column(c).combine_chunks()[0].values for c in ("doc_ids", "held_out", "kinds"))
        texts = pa.array(zlib.decompress(block.column("texts")[0].as_py()).decode().split("\n"))
        document, places, words = word_places(texts)
        count = np.zeros(len(words), np.int64)
        count[np.concatenate(flat("places", np.int32))] = np.concatenate(flat("counts", np.int64))
        tokens, known, logs = (
            np.bincount(document, x[places], len(ids)) for x in (np.ones(len(words)), count > 0, np.log10(count + 1))
        )
        runs = pd.Index(np.concatenate([np.cumsum(x) for x in flat("runs", np.int64)]))
        score = np.concatenate(flat("scores", np.float32)).astype(np.float64)
        sums = np.zeros(len(ids))
        for keys, text in byte_runs(texts, kinds.to_numpy()):
            sums += np.bincount(text, score[runs.get_indexer(keys)], len(ids))
        distinct = np.r_[pc.sum(values.column("distinct")).as_py(), np.zeros(len(ids) - 1)]
        columns = [ids, held, *(pa.array(x.astype(np.int64)) for x in (tokens, known)), pa.array(logs), pa.array(sums)]
        return pa.Table.from_arrays([*columns, pa.array(distinct.astype(np.int64))], [x.split()[0] for x in SUMS.split(", ")])

    packs = blocks.select("chunk", F.explode("packs").alias("x")).select("chunk", "x.*")
    values = packs.groupBy("part").applyInArrow(valued, VALUES)
    texts = blocks.select(F.col("chunk").alias("of"), "doc_ids", "held_out", "kinds", "texts")
    out = store(values.groupBy("chunk").cogroup(texts.groupBy("of")).applyInArrow(by_document, SUMS))
    total, distinct = out.agg(F.coalesce(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()
    base = F.col("log_counts") - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return out.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def run_score_texts(spark, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
