"""Spelling variants against all pairs of words, and the documents they come from."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from corpus import documents, frame

from shoplens.llm import spelling_variants as sv


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def forms(counts: dict[str, int]) -> set[tuple]:
    """word, n, n_near, form, form_n, root, by comparing every two words."""
    near = {w: set() for w in counts}
    for a, b in combinations(counts, 2):
        if one_edit(a, b):
            near[a].add(b)
            near[b].add(a)
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 2 * counts[w]}
    root = {}
    for w in counts:
        end = w
        while end in form:
            end = form[end]
        root[w] = end
    return {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root[w]) for w, n in counts.items()}


def words_with_errors(rng: random.Random, letters: str, size: int) -> dict[str, int]:
    words = {"".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(size)}
    for w in list(words) * 2:
        i = rng.randrange(len(w))
        words |= {w[:i] + w[i + 1 :], w[:i] + rng.choice(letters) + w[i:], w[:i] + rng.choice(letters) + w[i + 1 :]}
    return {w: rng.choice([1, 2, 3, 4, 8, 16, 64]) for w in words if len(w) >= 5}


@pytest.mark.parametrize("letters,size", [("ab", 60), ("abcdé", 120), ("abcdefghijklmnopßü", 150)])
def test_forms_equal_brute_force(spark, letters, size):
    counts = words_with_errors(random.Random(len(letters)), letters, size)
    got = sv.spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert {tuple(r[c] for c in ("word", "n", "n_near", "form", "form_n", "root")) for r in got.collect()} == forms(counts)


def test_a_long_chain_of_forms(spark):
    chain = {"a" * 5 + "b" * i: 3 * 2**i for i in range(21)}
    got = sv.spelling_forms(spark.createDataFrame(list(chain.items()), "word string, n long")).collect()
    assert {r.root for r in got} == {"a" * 5 + "b" * 20} and len(got) == 21


def test_pivots_are_the_cheapest_that_do_not_overlap():
    rng = random.Random(4)
    for _ in range(500):
        costs = [rng.choice([None, *range(9)]) for _ in range(rng.randint(4, 9))]
        open_pairs = [(costs[i] + costs[j]) for i, j in combinations(range(len(costs)), 2)
                      if j - i > 1 and None not in (costs[i], costs[j])]
        if open_pairs:
            i, j = sv.pivots(costs)
            assert j - i > 1 and costs[i] + costs[j] == min(open_pairs)


def test_words_of_odd_documents(spark):
    rows = [*documents(), (500, "Straße STRASSE İstanbul ÀÉ naïve-naïve x2y", "de", None, 0, None, None)]
    got = {r.word: r.n for r in sv.word_counts(sv.text_words(frame(spark, rows))).collect()}
    found = Counter()
    for _, text, *_ in rows:
        word = ""
        for c in (text or "") + " ":
            if c.isascii() and c.isalpha() or "À" <= c <= "ÿ":
                word += c.lower() if c.isascii() else c
            elif word:
                found[word] += 1
                word = ""
    assert got == {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}


def test_no_documents_and_no_near_words(spark):
    assert sv.spelling_forms(sv.word_counts(sv.text_words(frame(spark, [])))).collect() == []
    alone = sv.spelling_forms(spark.createDataFrame([("orange", 5), ("lemon", 9)], "word string, n long")).collect()
    assert {(r.word, r.n_near, r.form, r.form_n, r.root) for r in alone} == {
        ("orange", 0, None, None, "orange"), ("lemon", 0, None, None, "lemon")
    }
