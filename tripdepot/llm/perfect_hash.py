"""Minimal perfect hashing of 32-byte digests, based on BBHash (Limasset et al., 2017).

Keys are hashed into a bit array with two bits per key. Keys that do not collide set their bit, and
colliding keys move on to a smaller array at the next level. A key's slot is the number of set bits
before its own, so ``n`` keys map to slots 0 to ``n - 1`` using just over three bits per key.
"""

from typing import NamedTuple, Self

import numpy as np

from tripdepot.llm.hashing import mix64

DIGEST_WORDS = 4
_BITS_PER_KEY = 2
_MAX_LEVELS = 200


def digests_to_keys(digests: bytes) -> np.ndarray:
    """Convert concatenated digests to an array with one row of 64-bit words per digest."""
    return np.frombuffer(digests, "<u8").reshape(-1, DIGEST_WORDS)


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    state = np.full(len(keys), level + 1, np.uint64)
    for word in keys.T:
        state = mix64(state) ^ word
    return (mix64(state) % np.uint64(size)).astype(np.int64)


class PerfectHash(NamedTuple):
    bits: bytes
    level_sizes: list[int]

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a perfect hash from one or more distinct keys."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct.")
            size = _BITS_PER_KEY * len(keys)
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            np.packbits(np.concatenate(levels)).tobytes(),
            [len(bits) for bits in levels],
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key.

        Unknown keys map to arbitrary slots, so callers must check the key stored in the slot.
        """
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = offset + _hash_positions(keys[pending], level, size)
            found = bits[positions]
            slots[pending[found]] = ranks[positions[found]]
            pending, offset = pending[~found], offset + size
        return slots
