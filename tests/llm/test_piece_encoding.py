"""Pair encoding against the sentencepiece library, on random texts and on documents."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from corpus import documents, frame

from shoplens.llm import piece_encoding as pe

sentencepiece = pytest.importorskip("sentencepiece")


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with vocabulary files")
    return os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def test_ids_and_texts_equal_the_library(model_file, library, monkeypatch):
    model = pe.read_model(model_file)
    encoder, rng, pieces = pe.PieceEncoder(model), random.Random(1), sorted(model.scores)
    texts = [None, ""]
    for _ in range(6000):
        odd = "".join(rng.choices("abc ▁\n\t日éſ<>x\0\U0001f600", k=rng.randint(0, 25)))
        joined = "".join(rng.choices(pieces, k=rng.randint(1, 8)))
        runs = "".join(rng.choices("aaet  -==_", k=rng.randint(1, 60)))
        for text in (odd, joined, runs):
            texts.append(text)
        ids = [rng.randrange(rng.choice([262, 32_000])) for _ in range(rng.randint(0, 8))]
        assert pe.decode(model, ids) == library.decode(ids)
    expected = [library.encode(t) if t else [] for t in texts]
    assert [list(i) for i in encoder.encode(texts)] == expected
    monkeypatch.setattr(pe, "REMEMBERED", 50)
    monkeypatch.setattr(pe, "SEEN_WORDS", 3)
    monkeypatch.setattr(pe, "LONG_WORD", 12)
    parts = [texts[i : i + 700] for i in range(0, len(texts), 700)]
    assert [list(i) for part in parts for i in encoder.encode(part)] == expected


def test_backing_up():
    scores = {"ab": -1.0, "bc": -0.5, "abc": -2.0, "ca": -3.0, "a": -9.0, "b": -9.0, "c": -9.0}
    model = pe.PieceModel(scores, {p: i for i, p in enumerate(scores)}, [9] * 256, [], frozenset(), frozenset(), 0)
    encoder, rng = pe.PieceEncoder(model), random.Random(5)
    words = ["".join(rng.choices("abcx", weights=[9, 9, 9, 1], k=rng.randint(0, 12))) for _ in range(3000)]
    merged = [encoder.merged(w) for w in words]
    assert [encoder.split(w) for w in words] == merged
    assert [list(i) for i in encoder.encode_words(words)] == [[model.ids.get(p, 9) for p in m] for m in merged]


def test_a_word_of_a_million_characters(model_file, library):
    text = "".join(random.Random(3).choices("aeinst", k=1_000_000))
    assert list(pe.PieceEncoder(pe.read_model(model_file)).encode([text])[0]) == library.encode(text)


def test_odd_documents(spark, model_file, library):
    model, rows = pe.read_model(model_file), documents()
    got = pe.with_decoded_text(pe.with_piece_ids(frame(spark, rows), model, "ids", end=True), model, "back", "ids").collect()
    assert sorted((str(r.doc_id), r.ids, r.back) for r in got) == sorted(
        (str(d), ids := library.encode(t or "", add_eos=True), library.decode(ids)) for d, t, *_ in rows
    )
    assert pe.with_piece_ids(frame(spark, []), model, "ids").collect() == []


def test_digests_of_stored_documents(spark, scratch, model_file, library):
    rows = [(1, "Ein Satz,  zwei\nZeilen ▁ und 日本"), (2, ""), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in pe.document_piece_ids(spark, scratch, model_file).collect()}
    for doc_id, text in rows:
        ids = library.encode(text or "", add_eos=True)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids))]
        assert got[doc_id] == (len(ids), *digests)


def test_other_models_are_refused(scratch):
    from sentencepiece import sentencepiece_model_pb2

    path = f"{scratch}/unigram.model"
    with open(path, "wb") as file:
        file.write(sentencepiece_model_pb2.ModelProto().SerializeToString())
    with pytest.raises(ValueError):
        pe.read_model(path)
