"""Efficient joins for very large tables and skewed keys."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.binding import with_column_once

# At maximum size, the Bloom filter has a 24 MB bit array (about 32 MB when broadcast) and fits 12 million keys.
FILTER_WORDS = 3 << 20
_MIN_FILTER_WORDS = 4096
_WORDS_PER_ROW = 32
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. A lookup table just grouped by the join key would reuse its partitioning, so the key is
    recomputed to hide that partitioning from the optimizer and force a new shuffle.
    """
    return df.join(with_column_once(lookup_df, on[0], F.col(on[0])), list(on), how)


def with_group_totals(df: DataFrame, group_key: str, **aggregates: Column) -> DataFrame:
    """Add group-level aggregates to each row. Unlike a window, this does not move a whole group to one task."""
    group_totals = df.groupBy(group_key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(df, group_totals, [group_key]).select(*df.columns, *aggregates)


def prefilter(
    df: DataFrame, requests: DataFrame, key: str, max_words: int = FILTER_WORDS
) -> DataFrame:
    """Drop most unrequested rows from a large table without shuffling it, before an exact join on ``key``.

    The requested keys are counted and added to a broadcast Bloom filter sized at 16 bits per key. There are
    no false negatives, and the false positive rate is about 0.5%. The filter is capped at ``max_words`` 64-bit
    words; beyond that capacity the rate rises gradually. For integer ids, see ``IdFilter``.
    """
    return make_prefilter(requests, key, max_words)(df)


def make_prefilter(
    requests: DataFrame, key: str, max_words: int = FILTER_WORDS
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies ``prefilter``, for reuse across several tables."""
    bloom, might_contain = _build_bloom_filter(requests, key, max_words)
    return lambda df: df.join(bloom, might_contain, "left_semi")


def split_by_requests(
    df: DataFrame, requests: DataFrame, key: str, max_words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that pass ``prefilter`` and the rest, which are definitely not requested.

    Neither output is shuffled. Each evaluates ``df`` and ``requests``, so both inputs must be deterministic.
    """
    bloom, might_contain = _build_bloom_filter(requests, key, max_words)
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def _build_bloom_filter(
    requests: DataFrame, key: str, num_words: int
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter as a broadcast DataFrame, and the join condition that tests key membership."""
    num_words = min(
        num_words, max(requests.count() // _KEYS_PER_WORD, _MIN_FILTER_WORDS)
    )
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    row = F.floor(word_index / _WORDS_PER_ROW)
    column = (word_index % _WORDS_PER_ROW).cast("int")
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ),
    )
    # Each broadcast row has several words of overhead, so pack many filter words into each row.
    packed_sql = ", ".join(
        f"bit_or(if(place = {slot}, bits, 0))" for slot in range(_WORDS_PER_ROW)
    )
    key_masks = requests.select(
        row.alias("_word"), column.alias("place"), mask.alias("bits")
    )
    bloom = key_masks.groupBy("_word").agg(
        F.expr(f"array({packed_sql})").alias("_bits")
    )
    return F.broadcast(bloom), (row == F.col("_word")) & (
        F.col("_bits")[column].bitwiseAND(mask) == mask
    )
