"""Pseudorandom values hashed from row keys, deterministic across retries and row orderings."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

SEED = 42


def shuffle_key(*keys: Column | str, seed: int = SEED) -> Column:
    """Return a 64-bit hash for sorting rows in pseudorandom order.

    For a single integer key the hash is a permutation, so distinct keys never collide.
    """
    return xxhash64(lit(seed), *keys)


def random_int(
    upper_bound: Column | int, *keys: Column | str, seed: int = SEED
) -> Column:
    """Return an integer sampled uniformly from [0, `upper_bound`)."""
    return pmod(shuffle_key(*keys, seed=seed), lit(upper_bound))


def random_uniform(*keys: Column | str, seed: int = SEED) -> Column:
    """Return a double sampled uniformly from [0, 1)."""
    return shiftrightunsigned(shuffle_key(*keys, seed=seed), 11) / float(2**53)
