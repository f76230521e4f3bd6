"""Pseudorandom values hashed from a row's key, deterministic across retries, reordering and repartitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

SEED = 42


def hash_uniform(key_cols: Sequence[str], salt: str, seed: int = SEED) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts or seeds give independent values."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *key_cols), 11) / float(
        2**53
    )
