"""Deterministic random values hashed from a row's key, so they do not depend on retries, row order or cluster size."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakesift.functions.sql_text import literal, identifier_list

RANDOM_KEY_BITS = 53


def random_sort_key(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return a uniform integer in ``[0, 2 ** RANDOM_KEY_BITS)``. Different salts give independent values."""
    return F.expr(
        f"shiftrightunsigned(xxhash64({literal(salt)}, {seed}L, {identifier_list(keys)}), {64 - RANDOM_KEY_BITS})"
    )


def uniform(keys: Sequence[str], seed: int, salt: str) -> Column:
    """Return ``random_sort_key`` scaled to [0, 1)."""
    return random_sort_key(keys, seed, salt) / float(2**RANDOM_KEY_BITS)
