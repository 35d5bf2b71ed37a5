"""Deterministic hash-based sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, when, xxhash64

DEFAULT_SEED = 42

_DOUBLE_PRECISION_BITS = 53


def hash_uniform(key: Column | str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the key, salt and seed to a uniform value in [0, 1).

    Unlike ``rand``, the result is reproducible regardless of partitioning or row order. Different
    salts produce independent values.
    """
    hashed = xxhash64(lit(f"{salt}:{seed}"), key)
    return (
        shiftrightunsigned(hashed, 64 - _DOUBLE_PRECISION_BITS)
        / 2.0**_DOUBLE_PRECISION_BITS
    )


def assign_split(uniform_value: Column, train_fraction: float) -> Column:
    """Assign ``train`` to uniform values below ``train_fraction`` and ``test`` to the rest."""
    return when(uniform_value < train_fraction, "train").otherwise("test")


def assign_fold(uniform_value: Column, num_folds: int) -> Column:
    """Map a uniform value to one of ``num_folds`` equally likely zero-based fold indices."""
    return floor(uniform_value * num_folds).cast("int")
