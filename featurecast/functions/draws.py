"""Deterministic pseudo-random numbers derived from a seed and a key.

``rand`` depends on partitioning, so a task retry or a different cluster size could change its
output. Hashing the key gives each row the same value wherever and whenever it is computed.
"""

import math

from featurecast.functions.sql import double


def uniform(seed: int, *key: str, bits: int = 52) -> str:
    """Sample uniformly from ``2**bits`` evenly spaced values in the open interval (0, 1)."""
    hashed = f"xxhash64({int(seed)}L, {', '.join(key)})"
    return f"((shiftrightunsigned({hashed}, {64 - bits}) + {double(0.5)}) * {double(2.0**-bits)})"


def gaussian(seed: int, *key: str) -> str:
    """Sample a standard normal using the Box-Muller transform. The magnitude never exceeds 7.6."""
    radius = uniform(seed, *key, "0", bits=40)
    angle = uniform(seed, *key, "1")
    return f"(sqrt({double(-2)} * ln({radius})) * cos({double(math.tau)} * {angle}))"
