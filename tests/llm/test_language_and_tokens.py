"""Language by held-out accuracy and exact probabilities; tokens against a public unigram tokenizer."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from corpus import documents, frame
from tokenizers import Tokenizer, models

from shoplens.llm import language_id, token_counts

SYLLABLES = {"aa": "ka lo mi tu ren sa", "bb": "sch ung ein über tz ka", "cc": "что это мир как не ли"}


def _texts(n=240):
    rng = random.Random(2)
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(rng.choice([5, 50]))]
        yield (i, " ".join(words), lang, "s", 0, "x", 0.0)


def test_held_out_languages(spark):
    rows = list(_texts())
    docs = frame(spark, [*rows, (998, None, "aa", None, None, None, None), (999, "12 !", None, None, None, None, None)])
    for most in (language_id.MAX_CONTEXTS, 20, 0):
        model = language_id.learn(docs.filter("doc_id % 3 != 1"), most)
        share = np.exp2(-model.bits.astype(np.float64))
        share[:, -1] *= 256 - (share.shape[1] - 1)
        assert np.allclose(share.sum(axis=1), 1, atol=1e-3)
        got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs.select("doc_id", "text"), model).collect()}
        assert np.mean([got[r[0]][0] == r[2] for r in rows if r[0] % 3 == 1]) > 0.98
        assert got[998] == got[999] == ("und", 0.0)


def test_every_context_is_kept(spark):
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    text = "".join(random.Random(3).choices(letters, k=100_000))
    model = language_id.learn(spark.createDataFrame([(text, "aa")], "text string, lang string"))
    before = "\n\n\n" + text[:-1]
    contexts = {before[i + 3 - n : i + 3] for n in range(4) for i in range(len(text))}
    assert len(contexts) > 30_000 and len(model.bits) == len(contexts)


def test_code_lengths_do_not_depend_on_other_rows(spark):
    model = language_id.learn(frame(spark, list(_texts(60))))
    texts = ["kalo miß", None, "", "x", "что это\n", "ka" * 3000]
    alone = np.concatenate([model.code_lengths(pa.array([t], pa.string())) for t in texts])
    assert np.allclose(model.code_lengths(pa.array(texts, pa.string())), alone, rtol=1e-5)


def test_odd_documents_and_no_labels(spark):
    docs = frame(spark, documents())
    none = language_id.learn(docs.limit(0))
    found = language_id.identify(docs.select("doc_id", "text"), none).collect()
    assert {(r.lang_pred, r.score) for r in found} == {("und", 0.0)} and len(found) == docs.count()


@pytest.mark.parametrize("by_bytes", [True, False])
def test_counts_equal_a_unigram_tokenizer(by_bytes):
    rng = random.Random(4)
    pieces = {"".join(rng.choices("abcé▁", k=rng.randint(1, 4))) for _ in range(60)} | {"▁", "a"}
    pieces = sorted(p for p in pieces if "▁" not in p[1:])
    vocab = [("<unk>", 0.0)] + [(f"<0x{i:02X}>", -50.0) for i in range(256)] * by_bytes + [(p, -float(rng.randint(1, 6))) for p in pieces]
    reference = Tokenizer(models.Unigram(vocab, 0, by_bytes))
    mine = token_counts.PieceCounter(vocab[1 + 256 * by_bytes :], by_bytes)
    mine.unknown = min(s for _, s in vocab) - 10
    for _ in range(2000):
        text = "".join(rng.choices("abcéx \n漢", weights=[9, 9, 9, 3, 1, 5, 1, 1], k=rng.randint(1, 40)))
        assert mine.count(text) == len(reference.encode("▁" + text.replace(" ", "▁")).ids), text


def test_token_counts_of_odd_documents(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with vocabulary files")
    pieces, by_bytes = token_counts.read_pieces(os.path.join(folder, "piece_bpe_32k.model"))
    rows = documents()
    got = token_counts.with_token_counts(frame(spark, rows), pieces, by_bytes, "n").collect()
    counter = token_counts.PieceCounter(pieces, by_bytes)
    assert all(r.n == (counter.solve("▁" + r.text.replace(" ", "▁")) if r.text else 0) for r in got)
    assert len(got) == len(rows)


def test_a_very_long_word_needs_little_memory():
    counter = token_counts.PieceCounter([("a", -2.0), ("ab", -2.5), ("bab", -9.0), ("▁", -1.0)], by_bytes=False)
    word = "ab" * 200_000
    tracemalloc.start()
    whole = counter.solve(word)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # The automaton copies the word at four bytes a character; nothing else grows with it.
    assert peak < 5 * len(word) and whole == 200_000
