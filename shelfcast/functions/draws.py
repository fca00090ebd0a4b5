"""Deterministic pseudorandom values derived by hashing a row's key.

Unlike ``rand()``, they are stable across row ordering, partitioning and task retries.
Values generated for different purposes are independent of each other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when, xxhash64

# A Poisson variable with mean 1 exceeds this about once in a hundred million draws.
_MAX_POISSON_COUNT = 10


def random_bits(key_cols: Sequence[Column | str], seed: int, purpose: str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return xxhash64(lit(f"{purpose}:{seed}"), *key_cols)


def random_bucket(
    key_cols: Sequence[Column | str], seed: int, purpose: str, num_buckets: int
) -> Column:
    """Return a uniformly distributed integer from 0 to ``num_buckets - 1``."""
    return pmod(random_bits(key_cols, seed, purpose), lit(num_buckets)).cast("int")


def poisson_count(bits: Column) -> Column:
    """Convert ``random_bits`` to a Poisson count with mean 1, used as the row's weight in a bootstrap sample."""
    probabilities = (
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_COUNT)
    )
    first_bound, *remaining_bounds = (
        int(cdf * 2**64) - 2**63 for cdf in accumulate(probabilities)
    )
    count_expr = when(bits < first_bound, 0)
    for count, bound in enumerate(remaining_bounds, start=1):
        count_expr = count_expr.when(bits < bound, count)
    return count_expr.otherwise(_MAX_POISSON_COUNT)
