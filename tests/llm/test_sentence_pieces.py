"""Encoding and decoding against the sentencepiece library, on made-up texts."""

import hashlib
import random

import numpy as np
import pytest

from rollstream.llm import sentence_pieces

ODD = [
    None, "", " ", "   ", "a", "a  b ", "\n", " \n", "\n a\n\n b", "x \n  y", "▁x ▁", "<s> </s><0x41>", "日本語𝒳\x00\t\r\n é", "aaaa" * 3000,
    "  two\n   three    four", "word " * 5000,
]


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=sentence_pieces.read_model())


def test_ids_equal_the_library(library):
    rng = random.Random(1)
    encoder = sentence_pieces.PieceEncoder(sentence_pieces.Pieces(sentence_pieces.read_model()), most=500)
    pieces = list(encoder.pieces.ids)
    texts = [t or "" for t in ODD]
    texts += ["".join(rng.choices(" ▁  \n\tabcdeéB.,;'(=_-01日𝒳eeettthh", k=rng.randint(0, 40))) for _ in range(4000)]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 6))).replace("▁", " ") for _ in range(4000)]
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True), text


def test_documents_decode_as_with_the_library(spark, library):
    rows = [(i, t, "extra") for i, t in enumerate(ODD)] + [(None, "no id", "extra"), (1, "repeated id", "extra")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    model = sentence_pieces.read_model()
    found = sentence_pieces.decode_ids(sentence_pieces.encode_texts(docs, model), model).collect()
    assert len(found) == len(rows)
    want = {(i, library.decode(library.encode(t or "", add_bos=True, add_eos=True))) for i, t, _ in rows}
    assert {(r.doc_id, r.decoded) for r in found} == want
    assert sentence_pieces.encode_texts(docs.limit(0), model).count() == 0


def test_digests_of_stored_documents(spark, small, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()}
    found = sentence_pieces.encoded_documents(spark, small).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(texts[r.doc_id], add_bos=True, add_eos=True)
        digests = [hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), library.decode(ids).encode())]
        assert [r.n_tokens, r.ids_sha256, r.decoded_sha256] == [len(ids), *digests]
