"""Deterministic random variates derived from a seed and a row's key.

`rand(seed)` depends on partitioning and row order, so a retried task could produce different values.
Hashing the row's key avoids this. `purpose` salts the hash so that different draws on one key are independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 52


def seeded_hash(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    """Hash the key columns to a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{seed}|{purpose}"), *key_cols)


def uniform(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    """Return a uniform variate in the open interval (0, 1)."""
    bits = F.shiftrightunsigned(
        seeded_hash(seed, purpose, *key_cols), 64 - _MANTISSA_BITS
    )
    return (bits.cast("double") + 0.5) / float(2**_MANTISSA_BITS)


def exponential(seed: int, purpose: str, *key_cols: Column | str) -> Column:
    """Return an exponential variate with rate 1."""
    return -F.log(uniform(seed, purpose, *key_cols))
