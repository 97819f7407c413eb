"""Bloom filter pre-filtering for joins, to avoid shuffling rows that cannot match."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Split block Bloom filter stored as a table: a key hashes to one block and sets one bit per word.
_BLOOM_WORD_COLUMNS = [f"_sieve_word_{i}" for i in range(8)]
_KEYS_PER_BLOCK = 48
# Caps the broadcast bitset at 32 MB, which is enough for 25 million keys.
_MAX_BLOCKS = 1 << 19


def split_by_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `build_df` and rows whose key definitely is not.

    Null keys match, and `df` is not shuffled. The first result contains every match plus false
    positives (about 1% of non-matching rows, or more once `build_df` exceeds the filter's
    capacity), so it still needs an exact join. Use an outer join: the optimizer pushes a semi or
    anti join below the split.

    This call counts `build_df`, so it should be materialized. Its key types must match `df`.
    """
    num_blocks = min(build_df.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
    key_hash = F.xxhash64(*keys)
    block_id = F.pmod(key_hash, F.lit(num_blocks))
    bit_positions = {
        word: F.shiftright(F.xxhash64(key_hash), 6 * i).bitwiseAND(63).cast("int")
        for i, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
    one = F.lit(1).cast("long")
    word_aggs = [
        F.bit_or(F.call_function("shiftleft", one, bit_positions[word])).alias(word)
        for word in _BLOOM_WORD_COLUMNS
    ]
    bloom_df = build_df.groupBy(block_id.alias("_sieve_block")).agg(*word_aggs)

    probed_df = df.join(
        F.broadcast(bloom_df), block_id == F.col("_sieve_block"), "left"
    )
    all_bits_set = reduce(
        and_, (F.getbit(word, bit_positions[word]) == 1 for word in _BLOOM_WORD_COLUMNS)
    )
    might_match = F.col("_sieve_block").isNotNull() & all_bits_set
    temp_cols = ["_sieve_block", *_BLOOM_WORD_COLUMNS]
    return probed_df.filter(might_match).drop(*temp_cols), probed_df.filter(
        ~might_match
    ).drop(*temp_cols)
