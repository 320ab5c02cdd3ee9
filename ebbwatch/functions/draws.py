"""Deterministic pseudorandom values computed by hashing a seed and a row key.

Unlike `rand`, `sample` and `randomSplit`, they do not depend on partitioning or row order, so
they are reproducible across task retries and clusters.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def hash_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def hash_percent_bucket(seed: int, *keys: Column | str) -> Column:
    """Return a bucket from 0 to 99, using the MD5 of `seed:key:key` for portability across tools."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *keys))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100
