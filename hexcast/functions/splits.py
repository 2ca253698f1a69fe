"""Deterministic, hash-based dataset splits.

Rows are assigned by hashing their key. Unlike `rand`, this is stable across reruns, task retries and
repartitioning, and all rows with the same key are assigned to the same split.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring, when

from hexcast.domain import FIT, HOLDOUT, SEED, TRAIN, VALIDATION


def _hash_to_unit_interval(key: Column, salt: str) -> Column:
    digest = md5(concat(lit(salt), key.cast("string")))
    return conv(substring(digest, 1, 8), 16, 10).cast("long") / 2**32


def assign_split(key: Column, train_fraction: float = 0.8, seed: int = SEED) -> Column:
    """Assign each key to the `train` or `holdout` split."""
    return when(
        _hash_to_unit_interval(key, f"{seed}:") < train_fraction, TRAIN
    ).otherwise(HOLDOUT)


def validation_split(
    key: Column, validation_fraction: float = 0.2, seed: int = SEED
) -> Column:
    """Assign each key to the `validation` or `fit` split, independently of `assign_split`."""
    return when(
        _hash_to_unit_interval(key, f"{seed}:val:") < validation_fraction, VALIDATION
    ).otherwise(FIT)
