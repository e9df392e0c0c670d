"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand()``, they do not depend on partitioning or row order, so a task retried after executor
loss produces the same values. ``salt`` keeps different uses of one seed independent, so that, for
example, split assignment is not correlated with resampling.
"""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_FRACTION_BITS = 53
# The five primes of the XXH64 specification.
_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def random_bigint(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom bigint. For a single bigint key the hash is one-to-one, so there are no collisions."""
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *keys)


def uniform(salt: str, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    bits = F.shiftrightunsigned(random_bigint(salt, seed, *keys), 64 - _FRACTION_BITS)
    return bits * 2.0**-_FRACTION_BITS


def random_normal_vector(dim: int, seed: int, key: Column | str) -> Column:
    """Generate ``dim`` independent standard normal values using the Box-Muller transform."""

    def sample_normal(position: Column) -> Column:
        radius = F.sqrt(-2 * F.log(1 - uniform("radius", seed, key, position)))
        return radius * F.cos(2 * math.pi * uniform("angle", seed, key, position))

    return F.transform(F.sequence(F.lit(1), F.lit(dim)), sample_normal)


def sample_positions(
    items: Column, fraction: float, seed: int, *keys: Column | str
) -> Column:
    """Sample each zero-based position of ``items`` independently with probability ``fraction``, preserving order."""
    positions = F.transform(items, lambda _, position: position)
    return F.filter(
        positions,
        lambda position: uniform("positions", seed, *keys, position) < fraction,
    )


def position_seed(seed: int, *keys: Column | str) -> Column:
    return random_bigint("positions", seed, *keys)


def position_random_values(seeds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Reproduce the random values of ``sample_positions`` in vectorized NumPy, from each row's ``position_seed``.

    ``xxhash64`` seeds each column's hash with the previous hash, so only one XXH64 of the 32-bit position is needed.
    """
    state = (seeds.view(np.uint64) + _PRIMES[4] + 4) ^ (
        positions.astype(np.uint64) * _PRIMES[0]
    )
    state = (state << 23 | state >> 41) * _PRIMES[1] + _PRIMES[2]
    state = (state ^ state >> 33) * _PRIMES[1]
    state = (state ^ state >> 29) * _PRIMES[2]
    return ((state ^ state >> 32) >> (64 - _FRACTION_BITS)) * 2.0**-_FRACTION_BITS


def items_at(items: Column, positions: Column) -> Column:
    return F.transform(positions, lambda position: items[position])
