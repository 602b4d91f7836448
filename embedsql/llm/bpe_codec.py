"""Encode whole texts with a lower-casing word vocabulary and decode them."""

from __future__ import annotations

import hashlib
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from embedsql.llm.arrays import documents, map_slices
from embedsql.llm.bpe import WORD_PIECES, vocabulary, vocabulary_path

CODES = "doc_id long, n_tokens long, ids string, decoded string"


def word_pieces(text: str) -> list[str]:
    """Pieces of one text: composed characters, lower case one by one (so a
    final sigma stays plain), white space dropped."""
    if text.isascii():
        return WORD_PIECES.findall(text.lower())
    lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
    return WORD_PIECES.findall(lowered)


def _codes(batch: pa.RecordBatch, path: str) -> tuple[np.ndarray, pa.Array, pa.Array]:
    vocab = vocabulary(path)
    split = pc.split_pattern_regex(batch.column("text"), r"[ \n\t\r]+")
    coded = pc.dictionary_encode(split.flatten())
    ids, offsets = vocab.encode_units(coded.dictionary.to_pylist(), word_pieces)
    at = coded.indices.to_numpy()
    sizes = np.diff(offsets)
    full = sizes[at] > 0
    starts = np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]
    kept = np.r_[0, np.cumsum(full)][starts].astype(np.int32)
    counts = np.diff(np.r_[0, np.cumsum(sizes[at])][starts])

    def joined(names: list[str]) -> pa.Array:
        """Names of the tokens, joined by blanks: first in each word, then in each text."""
        words = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(names, pa.string()))
        texts = pc.binary_join(words, " ").take(pa.array(at[full]))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(kept), texts), " ")

    tokens = vocab.tokens
    return counts, joined([str(i) for i in ids.tolist()]), joined([tokens[i] for i in ids.tolist()])


def encode_decode(docs: DataFrame, vocabulary_file: str, digest: bool = False) -> DataFrame:
    """Per document its token count, the ids as decimal text and the decoded
    text; with ``digest`` the SHA-256 of both instead of the long strings.

    A null or empty text has no tokens. Every row gives one row, repeated
    ones too; other columns are left out.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, ids, decoded = _codes(batch, vocabulary_file)
        if digest:
            ids, decoded = (
                pa.array([hashlib.sha256(x.as_buffer() or b"").hexdigest() for x in column]) for column in (ids, decoded)
            )
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), ids, decoded], ["doc_id", "n_tokens", "ids", "decoded"]
        )

    return map_slices(documents(docs), run, CODES)


def run_encode_decode(spark, tables_dir: str) -> DataFrame:
    """Digests of the encoded and decoded text of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    out = encode_decode(docs, vocabulary_path("word_bpe_49k.json"), digest=True)
    return out.withColumnsRenamed({"ids": "ids_sha256", "decoded": "decoded_sha256"})
