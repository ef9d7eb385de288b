"""Deterministic random splits based only on a row's id and a seed.

``randomSplit`` samples by row position, so its splits change with the file layout and may overlap
after an executor is lost. Hashing the id assigns each row to the same split on every run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DEFAULT_TEST_FRACTION = 0.2

_HASH_BUCKETS = 1_000_000


def assign_fold(id_col: str, num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign each row to one of ``num_folds`` equally likely folds, numbered from 0."""
    return F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(num_folds)).cast("int")


def assign_split(
    id_col: str, test_fraction: float = DEFAULT_TEST_FRACTION, seed: int = DEFAULT_SEED
) -> Column:
    """Assign each row to 'test' with probability ``test_fraction``, otherwise to 'train'."""
    return F.when(
        assign_fold(id_col, _HASH_BUCKETS, seed) < test_fraction * _HASH_BUCKETS, "test"
    ).otherwise("train")
