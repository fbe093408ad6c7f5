"""Static binary-fuse filters over 64-bit keys, built and probed with numpy."""

from __future__ import annotations

import math

import numpy as np

_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_S32, _S33, _S40 = np.uint64(32), np.uint64(33), np.uint64(40)


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finaliser over keys and seed; overflow wraps, as it should."""
    h = keys + np.uint64((seed * 0x9E3779B97F4A7C15) & (2**64 - 1))
    h = (h ^ (h >> _S33)) * _M1
    h = (h ^ (h >> _S33)) * _M2
    return h ^ (h >> _S33)


def _slots(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots for each key, in three consecutive segments."""
    first = ((h >> _S32) * np.uint64(segments)) >> _S32
    mask = np.uint64(segment - 1)
    within = np.stack([h & mask, (h >> np.uint64(18)) & mask, (h >> np.uint64(36)) & mask])
    return ((first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(segment) + within).astype(np.int64)


def _prints(h: np.ndarray) -> np.ndarray:
    return ((h ^ (h >> _S40)) & np.uint64(0xFF)).astype(np.uint8)


def build(keys: np.ndarray) -> tuple[int, int, int, bytes]:
    """(seed, segment length, start segments, table) of a filter that holds every key.

    Keys are peeled in waves: a slot that a single key uses is reserved for that key, which
    frees its other slots. Going back through the waves, each key's reserved slot is set so that
    its three slots combine to the key's print. A seed whose keys do not peel is replaced.
    """
    keys = np.unique(keys.astype(np.int64)).view(np.uint64)
    n = max(1, len(keys))
    segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    room = max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(max(n, 3))) * n
    segments = max(1, math.ceil(room / segment) - 2)
    for seed in range(1, 1000):
        h = _mix(keys, seed)
        at = _slots(h, segment, segments)
        size = (segments + 2) * segment
        count = np.bincount(at.ravel(), minlength=size)
        held = np.zeros(size, np.int64)  # the XOR of the indexes of the keys that use a slot
        np.bitwise_xor.at(held, at, np.broadcast_to(np.arange(len(keys)), at.shape))
        waves, solo, left = [], np.flatnonzero(count == 1), len(keys)
        while len(solo):
            who, first = np.unique(held[solo], return_index=True)
            waves.append((who, solo[first]))
            left -= len(who)
            gone = at[:, who]
            np.subtract.at(count, gone, 1)
            np.bitwise_xor.at(held, gone, np.broadcast_to(who, gone.shape))
            touched = np.unique(gone)
            solo = touched[count[touched] == 1]
        if left == 0:
            table, prints = np.zeros(size, np.uint8), _prints(h)
            for who, slot in reversed(waves):
                a, b, c = at[:, who]
                table[slot] = prints[who] ^ table[a] ^ table[b] ^ table[c]
            return seed, segment, segments, table.tobytes()
        segments += 1
    raise ValueError("no seed fits the keys")


def contains(filter_: tuple[int, int, int, bytes], keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter: never false for a key that it holds."""
    seed, segment, segments, table = filter_
    h = _mix(keys.astype(np.int64).view(np.uint64), int(seed))
    a, b, c = _slots(h, int(segment), int(segments))
    t = np.frombuffer(table, np.uint8)
    return (t[a] ^ t[b] ^ t[c]) == _prints(h)
