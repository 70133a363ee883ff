"""Repeated substrings of many strings by merging Burrows-Wheeler transforms.

Every shard of strings has a transform of its own. Merging starts with the
shards one after another and refines their interleave: each pass reads the
merged transform and deals its rows to the symbols in front, so after ``k``
passes rows are in order of their first ``k`` symbols, and rows that agree in
all of them form one run. No suffix is sorted again.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SHARD_SYMBOLS = 1 << 15


@dataclass
class Shard:
    """Transform of a shard, and the text position of each of its rows.

    Symbols are bytes plus one; zero ends a string.
    """

    transform: np.ndarray
    places: np.ndarray


def transform(symbols: np.ndarray) -> Shard:
    """Suffixes of a shard's strings in order, by doubling; equal ones by position of their end."""
    n = len(symbols)
    ends = symbols == 0
    rank = symbols.astype(np.int64) + ends.sum()
    rank[ends] = np.arange(ends.sum())
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - step] = rank[step:] if step < n else 0
        key = rank * (n + 257) + after
        key[ends] = rank[ends] * (n + 257)
        places = np.argsort(key, kind="stable")
        ordered = key[places]
        rank = np.empty(n, np.int64)
        rank[places] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[places[-1]] == n - 1:
            return Shard(symbols[places - 1], places)
        step *= 2


def repeated_runs(shards: list[Shard], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all shards in merged order, and the run of equal first ``length`` symbols each is in.

    Rows are numbered through the shards. Two rows share a run only if
    ``length`` symbols agree before either string ends.
    """
    sizes = [len(s.transform) for s in shards]
    before = np.concatenate([s.transform for s in shards])
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), sizes)
    n_ends = int((before == 0).sum())
    ends = source[before == 0]  # the rows that begin with an end come first, shard by shard
    run = np.zeros(len(source), np.int64)
    for _ in range(length):
        front = np.empty_like(before)
        front[np.argsort(source, kind="stable")] = before
        order = np.argsort(front, kind="stable")[n_ends:]
        front, old = front[order], run[order]
        source = np.concatenate([ends, source[order]])
        new = np.ones(len(source), np.int64)
        new[n_ends + 1 :] = (front[1:] != front[:-1]) | (old[1:] != old[:-1])
        run = np.cumsum(new) - 1
    return np.argsort(np.argsort(source, kind="stable"), kind="stable"), run


def least_owner(strings: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For each window of ``length`` bytes of each string, the least owner of a string that contains it."""
    sizes = np.array([len(s) + 1 for s in strings])
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.uint16) + 1
    starts = np.cumsum(sizes) - sizes
    text[starts + sizes - 1] = 0
    shard = starts // SHARD_SYMBOLS
    first = starts[np.append(True, shard[1:] != shard[:-1])]
    shards = [transform(part) for part in np.split(text, first[1:])]
    rows, run = repeated_runs(shards, length)
    places = np.concatenate([s.places + a for s, a in zip(shards, first, strict=True)])[rows]
    owner = np.repeat(owners, sizes)[places]
    least = np.minimum.reduceat(owner, np.flatnonzero(np.append(True, run[1:] != run[:-1])))
    found = np.empty(len(text), owners.dtype)
    found[places] = least[run]
    return [found[a : a + max(0, n - length)] for a, n in zip(starts, sizes, strict=True)]
