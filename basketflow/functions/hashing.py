"""Repeatable pseudo-random numbers derived from row keys.

Seeded ``sample`` and ``randomSplit`` depend on how rows are partitioned; a hash of the
key does not, so sampling and splitting give the same rows on every run and cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1 << 53


def unit_hash(salt: str, *cols: Column | str) -> Column:
    """A number in [0, 1) fixed by ``salt`` and the key columns; different salts are
    independent of each other."""
    keys = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(F.lit(salt), *keys)
    return F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))
