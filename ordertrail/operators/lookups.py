"""Look up a batch of new rows in a large historical table.

Spark would shuffle the whole table for an anti or outer join, however small the batch is. To avoid
that, the table is prefiltered without a shuffle, using a Bloom filter of the batch's keys.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# The Bloom filter is broadcast as at most this many (word index, bit mask) pairs for any batch size.
# With ten million keys, the false positive rate is still only about 1%.
FILTER_WORDS = 2**21

_BITS_PER_KEY = 5


def split_by_keys(
    table: DataFrame,
    batch: DataFrame,
    key_columns: Sequence[str],
    filter_words: int = FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split `table` into rows that may match a key in `batch` and rows that definitely do not."""
    dtypes = dict(table.dtypes)
    key_hash = xxhash64(*[col(name).cast(dtypes[name]) for name in key_columns])
    word_index = shiftrightunsigned(key_hash, 32) % filter_words
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [_bloom_bit_mask(key_hash, n) for n in range(_BITS_PER_KEY)],
    )
    bloom_filter = broadcast(
        batch.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    may_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return table.join(bloom_filter, may_match, "left_semi"), table.join(
        bloom_filter, may_match, "left_anti"
    )


def prefilter_by_keys(
    table: DataFrame, batch: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `table` that match a key in `batch`, possibly with false positives."""
    return split_by_keys(table, batch, key_columns)[0]


def find_unmatched_rows(
    batch: DataFrame, table: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in `table`. The batch is read twice."""
    return batch.join(
        prefilter_by_keys(table.select(*key_columns), batch, key_columns),
        list(key_columns),
        "left_anti",
    )


def _bloom_bit_mask(key_hash: Column, probe_index: int) -> Column:
    bit_position = shiftright(key_hash, 6 * probe_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_position)
