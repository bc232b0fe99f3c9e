"""Binary fuse filters: static approximate sets at about nine bits a key.

A filter answers "maybe" for every key it was built from and "no" for all but
about one in 256 other keys.  Each key maps to three slots in neighbouring
segments whose fingerprints combine to its own.
"""

from __future__ import annotations

import struct

import numpy as np

from tarmac.llm.words import mix

_HEADER = "<QIQ"  # seed, slots of a segment, segments


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """(three slots of each key, fingerprint of each key)"""
    h = mix(keys + np.uint64(seed))
    low, mask = h & np.uint64(0xFFFFFFFF), np.uint64(segment - 1)
    first = ((h >> np.uint64(32)) * np.uint64(segments * segment)) >> np.uint64(32)
    second = (first + np.uint64(segment)) ^ (low & mask)
    third = (first + np.uint64(2 * segment)) ^ ((low >> np.uint64(14)) & mask)
    return np.stack([first, second, third]).astype(np.int64), mix(h).astype(np.uint8)


def build_filter(keys: np.ndarray) -> bytes:
    """The filter of some uint64 keys, as bytes to store."""
    keys = np.unique(keys)
    n = len(keys)
    segment = 1 << int(np.clip(np.log(max(n, 2)) / np.log(3.33) + 2.25, 2, 17))
    capacity = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    segments = max(1, int(np.ceil(capacity / segment)) - 2)
    for seed in range(1, 1000):
        slots, marks = _slots(keys, seed, segment, segments)
        order = _peel(slots, (segments + 2) * segment)
        if order is not None:
            break
        segments += seed % 4 == 0  # a little more room after repeated failures
    else:
        raise ValueError("no filter found for these keys")
    table = np.zeros((segments + 2) * segment, np.uint8)
    for peeled, free in reversed(order):
        a, b, c = slots[:, peeled]
        table[free] = marks[peeled] ^ table[a] ^ table[b] ^ table[c]
    return struct.pack(_HEADER, seed, segment, segments) + table.tobytes()


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, a slot that no key left after them uses), or None."""
    n = slots.shape[1]
    used = np.bincount(slots.ravel(), minlength=size)
    holder = np.zeros(size, np.int64)  # XOR of the keys in a slot: the key itself once it is alone
    for row in slots:
        np.bitwise_xor.at(holder, row, np.arange(n))
    rounds, left = [], n
    touched = np.flatnonzero(used == 1)
    while len(touched):
        peeled, at = np.unique(holder[touched], return_index=True)
        rounds.append((peeled, touched[at]))
        left -= len(peeled)
        for row in slots[:, peeled]:
            np.subtract.at(used, row, 1)
            np.bitwise_xor.at(holder, row, peeled)
        touched = np.unique(slots[:, peeled])
        touched = touched[used[touched] == 1]
    return rounds if left == 0 else None


def may_contain(stored: bytes, keys: np.ndarray) -> np.ndarray:
    """For each uint64 key, False only if the filter was built without it."""
    seed, segment, segments = struct.unpack_from(_HEADER, stored)
    table = np.frombuffer(stored, np.uint8, offset=struct.calcsize(_HEADER))
    slots, marks = _slots(keys, seed, segment, segments)
    return (table[slots[0]] ^ table[slots[1]] ^ table[slots[2]]) == marks
