"""Reproducible randomness: draws keyed by (seed, row key).

``rand(seed)`` depends on how rows fall into partitions, so a rerun on a
different cluster (or after a lost executor) would draw differently.
Hashing the seed with the row's own key gives the same draw wherever the
row is processed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, *keys) -> Column:
    """A uniform draw in [0, 1) determined by the seed and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return (h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53))


def hash_order(seed: int, *keys) -> Column:
    """A 64-bit sort key for ranking rows at random (ties broken by the keys)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), *cols)
