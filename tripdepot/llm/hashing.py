"""Deterministic, platform-independent hashing of integer arrays."""

import numpy as np

# The shifts and multipliers of the SplitMix64 finaliser.
_MIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_FINAL_SHIFT = 31


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with a bijective mixing function that has full avalanche."""
    for shift, multiplier in _MIX_ROUNDS:
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(_FINAL_SHIFT))
