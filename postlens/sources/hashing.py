"""Hash-prefix sharding: each extra bit splits every shard in two without moving rows between existing shards."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default scan partition size, and therefore the most a single-key lookup should have to read.
SHARD_BYTES = 128 * 1024 * 1024


def hash_prefix(bits: int, *keys: Column | str) -> Column:
    """Return the leading ``bits`` of the keys' hash as an integer."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - bits) if bits else F.lit(0)


def required_hash_bits(total_size: float, max_shard_size: float) -> int:
    """Return the number of bits needed to split ``total_size`` into shards of at most ``max_shard_size``."""
    return max(math.ceil(total_size / max_shard_size) - 1, 0).bit_length()
