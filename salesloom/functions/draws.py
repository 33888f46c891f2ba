"""Deterministic pseudorandom values derived from a row's key and a seed.

``rand()`` depends on a row's position in its partition, so a task retry or a different file layout
can change its output. These functions hash instead: the same key and seed give the same value.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, pmod, shiftrightunsigned, xxhash64

# Different seeds, such as (7, "price") and (7, "day"), give independent values for the same key.
Seed = int | tuple

_DOUBLE_BITS = 53


def random_sort_key(key: Column | str, seed: Seed) -> Column:
    """Return a hash that sorts keys in random order. Distinct bigint keys never collide."""
    return xxhash64(lit(str(seed)), key)


def uniform(key: Column | str, seed: Seed) -> Column:
    """Return a uniformly distributed value in [0, 1)."""
    bits = shiftrightunsigned(random_sort_key(key, seed), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def random_int(key: Column | str, seed: Seed, low: int, high: int) -> Column:
    """Return a random integer between ``low`` and ``high``, inclusive."""
    return pmod(random_sort_key(key, seed), lit(high - low + 1)).cast("int") + low


def weighted_choice(
    key: Column | str, seed: Seed, weights: Mapping[str, int]
) -> Column:
    """Sample a label in proportion to its weight. Weights must be small integers."""
    population = [label for label, weight in weights.items() for _ in range(weight)]
    return get(lit(population), random_int(key, seed, 0, len(population) - 1))
