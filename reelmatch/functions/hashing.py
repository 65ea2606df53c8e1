"""Deterministic pseudo-random values derived from keys, independent of row order and partitioning."""

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Split hash constants: the prime modulus, the multipliers for both ids and the seed, and the mixing offset.
MODULUS = 2147483647
FIRST_MULTIPLIER = 1000003
SECOND_MULTIPLIER = 7919
SEED_MULTIPLIER = 104729
HASH_OFFSET = 12345

NUM_BUCKETS = 100
# The probability of a higher count is less than one in a billion.
MAX_POISSON = 12


def split_bucket(first_col: str, second_col: str, seed: int) -> Column:
    """Hash a pair of 64-bit ids to a bucket from 0 to 99.

    Uses only overflow-safe integer arithmetic, so any database can reproduce a split.
    """
    modulus = F.lit(MODULUS).cast("long")
    hash_value = (
        F.pmod(first_col, modulus) * FIRST_MULTIPLIER
        + F.pmod(second_col, modulus) * SECOND_MULTIPLIER
        + seed * SEED_MULTIPLIER % MODULUS
    ) % modulus
    for _ in range(2):
        hash_value = (hash_value * hash_value + HASH_OFFSET) % modulus
    return (hash_value % NUM_BUCKETS).cast("int")


def uniform_hash(key: Column | str, *seeds: int) -> Column:
    """Hash a key to a uniformly distributed value in [0, 1). Different seeds give independent values."""
    return F.shiftrightunsigned(F.xxhash64(key, *map(F.lit, seeds)), 11) / 2.0**53


def poisson_hash(key: Column | str, *seeds: int) -> Column:
    """Hash a key to a Poisson-distributed count with mean 1."""
    uniform = uniform_hash(key, *seeds)
    cdf = itertools.accumulate(
        1 / (math.e * math.factorial(count)) for count in range(MAX_POISSON)
    )
    return F.coalesce(
        *[F.when(uniform < cum_prob, count) for count, cum_prob in enumerate(cdf)],
        F.lit(MAX_POISSON)
    )
