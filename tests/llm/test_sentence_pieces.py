"""Ids, spans and decoded texts against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from embedsql.llm import sentence_pieces

PARTS = [
    "a", "b", "th", "e", ".", "1", "▁", " ", "  ", "\n", "\t", "é", "é", "½", "ﬁ", "中", "ｱﾞ", "　", "⁄", "ꙮ",
    "\x00", "<s>", "<0x0A>", "😀", "ſ", "​", "x" * 40, " " * 40,
]


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mixed_texts(n: int) -> list[str]:
    """Made-up texts of difficult characters."""
    dice = random.Random(1)
    return ["".join(dice.choice(PARTS) for _ in range(dice.randint(0, 25))) for _ in range(n)]


def assert_equals_library(path: str, texts: list[str]) -> None:
    library, model = SentencePieceProcessor(model_file=path), sentence_pieces.PieceModel(path)
    ids, begins, ends, starts = model.encode(texts)
    decoded = model.decode(ids, starts)
    for k, text in enumerate(texts):
        own = slice(starts[k] + 1, starts[k + 1] - 1)
        pieces = [(p.id, p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        assert list(zip(ids[own].tolist(), begins[own].tolist(), ends[own].tolist())) == pieces, repr(text)
        whole = library.encode(text, add_bos=True, add_eos=True)
        assert ids[starts[k] : starts[k + 1]].tolist() == whole
        assert decoded[k].decode() == library.decode(whole)


def test_model_without_character_map():
    assert_equals_library(model_path(), mixed_texts(1500) + ["x" * 5000, " " * 999, "ab" * 3000 + " end"])


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("squeeze", [True, False])
def test_compiled_character_maps(tmp_path, rule, squeeze):
    model, rules = model_format.ModelProto(), model_format.ModelProto()
    with open(model_path(), "rb") as f:
        model.ParseFromString(f.read())
    rules.ParseFromString(SentencePieceNormalizer(rule_name=rule).serialized_model_proto())
    model.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    path = tmp_path / "mapped.model"
    path.write_bytes(model.SerializeToString())
    assert_equals_library(str(path), mixed_texts(1500))


def test_bytes_that_form_no_character():
    library, model = SentencePieceProcessor(model_file=model_path()), sentence_pieces.PieceModel(model_path())
    ids = np.array([1, 230, 156, 300, 237, 156, 177, 230, 2], np.int32)
    assert model.decode(ids, np.array([0, len(ids)]))[0].decode() == library.decode(ids.tolist())


def test_documents_with_odd_rows(spark):
    texts = [None, "", "plain words", "plain words", "naïve\n\n text  ", "long " * 20_000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    library = SentencePieceProcessor(model_file=model_path())
    digests = {r.doc_id: r for r in sentence_pieces.encode_decode(docs, model_path(), digest=True).collect()}
    found = sentence_pieces.encode_decode(docs, model_path()).collect()
    assert len(found) == len(digests) == len(texts)
    for r in found:
        text = texts[r.doc_id] or ""
        assert (r.ids, r.decoded) == (library.encode(text, add_bos=True, add_eos=True), text)
        source = text.encode()
        assert b"".join(source[a:b] for a, b in zip(r.begins, r.ends)) == source
        assert digests[r.doc_id].ids_sha256 == hashlib.sha256(np.array(r.ids, "<u4").tobytes()).hexdigest()
        assert digests[r.doc_id].decoded_sha256 == hashlib.sha256(source).hexdigest()
    assert sentence_pieces.encode_decode(docs.limit(0), model_path()).collect() == []
