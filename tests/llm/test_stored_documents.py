"""The jobs over stored tables: the training mix stage by stage, and digests against brute force."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from hashlib import sha256

import corpus_pipeline
import pytest
from corpus import documents, frame
from test_substring_dedup import _brute
from test_toxicity import _rows

from shoplens.llm import decontamination, language_id, substring_dedup, toxicity

ITEM = "which of the seven painted boats left the harbour before the storm came in"


def _store(spark, folder, rows, labels, items):
    docs = frame(spark, rows).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    rows = [r for r in documents(40) if len(r[1] or "") < 50_000]
    texts = [r[1] for r in rows if r[1] and len(r[1]) > 300]
    items = [("b", " ".join(texts[0].split()[5:30])), ("a", " ".join(texts[1].split()[3:16])), ("c", "No such words"), ("d", None)]
    return rows, items, *_store(spark, str(tmp_path_factory.mktemp("corpus") / "t"), rows, [(1, 1, 0), (2, 0, 1)], items)


def test_each_stage_of_the_mix_takes_its_case(spark, tmp_path):
    rows, labels = _rows(400)
    clean = [r for r in rows if not labels[r[0]][1] and len(r[1].split()) == 300]
    exact, near, leak = clean[0], clean[1], clean[2]
    words = near[1].split()
    words[150] = words[150] + "q"
    rows += [(900, exact[1].replace(" ", "\n"), *exact[2:]), (901, " ".join(words), *near[2:]), (902, f"{leak[1][:200]} {ITEM}", *leak[2:])]
    rows += [(903, None, None, None, None, None, None), (904, "", *leak[2:]), rows[0]]
    folder, docs = _store(spark, str(tmp_path / "t"), rows, [(i, 1, t) for i, t in labels], [("x", ITEM)])
    toxic, kept = {i for i, t in labels if t}, {r[0] for r in rows}
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left = {r.doc_id for r in docs.collect()}
        gone[name], kept = kept - left, left
    assert len(gone["toxicity"] & toxic) > 0.97 * len(toxic) and len(gone["toxicity"] - toxic) < 5
    assert 900 in gone["exact dedup"] or exact[0] in gone["exact dedup"]
    assert gone["near dedup"] & {901, near[0]} and gone["benchmark decontamination"] == {902}
    mix = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in mix.collect()} <= kept and mix.count() > 0


def test_items_and_hits_equal_brute_force(spark, stored):
    rows, items, folder, _ = stored
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    want = Counter()
    for r in rows:
        own, hit, found = words(r[1]), set(), set()
        for item, text in items:
            asked = words(text)
            size = min(10, len(asked))
            windows = {tuple(asked[i : i + size]) for i in range(len(asked) - size + 1)} if size else set()
            at = [i for i in range(len(own) - size + 1) if tuple(own[i : i + size]) in windows]
            hit |= {i + k for i in at for k in range(size)}
            found |= {item} if at else set()
        digest = sha256(",".join(sorted(found)).encode()).hexdigest()
        want[r[0], len(own), len(hit), len(found), digest, bool(hit)] += 1
    got = decontamination.document_contamination(spark, folder)
    columns = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert Counter(map(tuple, got.select(columns).collect())) == want


def test_digests_of_what_is_left_equal_brute_force(spark, stored):
    rows, _, folder, _ = stored
    want = Counter((*r[:4], sha256(r[4]).hexdigest()) for r in _brute(rows, 50))
    assert Counter(map(tuple, substring_dedup.document_repeats(spark, folder).collect())) == want


def test_held_out_documents_are_told_by_id(spark, stored):
    rows, _, folder, _ = stored
    for job, parts, part in ((toxicity.document_toxicity, 4, 2), (language_id.document_languages, 3, 1)):
        got = job(spark, folder).collect()
        assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
        assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % parts == part) for r in got)
