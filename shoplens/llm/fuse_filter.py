"""Binary fuse filters over 64-bit keys: static sets of 9 bits a key.

A key sits in three slots of neighbouring segments; the xor of the three
bytes there is the key's fingerprint. Members always pass, other keys pass
with probability 1/256. Slots are solved by peeling: keys that have a slot to
themselves are set aside in rounds, then bytes are written in reverse order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

U = np.uint64


@dataclass
class FuseFilter:
    seed: int
    segment: int
    slots: np.ndarray

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Which of ``keys`` may be members; False is certain."""
        if not len(self.slots):
            return np.zeros(len(keys), bool)
        print_, places = _places(keys, self.seed, self.segment, len(self.slots))
        return (self.slots[places[0]] ^ self.slots[places[1]] ^ self.slots[places[2]]) == print_


def _places(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    h = keys + U(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> U(shift))) * U(factor)
    h ^= h >> U(33)
    first = ((h >> U(32)) * U(size - 2 * segment)) >> U(32)
    mask = U(segment - 1)
    second = (first + U(segment)) ^ ((h >> U(18)) & mask)
    third = (first + U(2 * segment)) ^ (h & mask)
    return ((h ^ (h >> U(32))) & U(255)).astype(np.uint8), np.stack([first, second, third]).astype(np.int64)


def build(keys: np.ndarray) -> FuseFilter:
    """A filter that holds ``keys`` (uint64, repeats allowed)."""
    keys = np.unique(np.asarray(keys, U))
    n = len(keys)
    if n == 0:
        return FuseFilter(0, 4, np.zeros(0, np.uint8))
    segment = 1 << max(2, min(18, int(math.log(max(n, 2)) / math.log(3.33) + 2.25)))
    factor = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 3)))
    size = (max(1, math.ceil(n * factor / segment) - 2) + 2) * segment
    for seed in range(1, 1000):
        if (order := _peel(keys, seed, segment, size)) is not None:
            slots = np.zeros(size, np.uint8)
            print_, places = _places(keys, seed, segment, size)
            for members, own in reversed(order):
                a, b, c = places[:, members]
                slots[own] = print_[members] ^ slots[a] ^ slots[b] ^ slots[c]
            return FuseFilter(seed, segment, slots)
        if seed % 10 == 0:
            size += segment
    raise RuntimeError("no seed separates the keys")


def _peel(keys: np.ndarray, seed: int, segment: int, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    _, places = _places(keys, seed, segment, size)
    index = np.arange(len(keys))
    count = np.bincount(places.ravel(), minlength=size)
    mixed = np.zeros(size, np.int64)
    for row in places:
        np.bitwise_xor.at(mixed, row, index)
    order, left, single = [], len(keys), np.flatnonzero(count == 1)
    while len(single):
        members, at = np.unique(mixed[single], return_index=True)
        order.append((members, single[at]))
        left -= len(members)
        touched = places[:, members]
        np.subtract.at(count, touched.ravel(), 1)
        for row in touched:
            np.bitwise_xor.at(mixed, row, members)
        touched = np.unique(touched)
        single = touched[count[touched] == 1]
    return order if left == 0 else None
