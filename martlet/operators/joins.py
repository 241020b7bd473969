"""Joins optimized for skewed keys and for inputs of very different sizes.

The join key is hashed, so its columns must have the same types on both sides.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.numbers import integer_divide
from martlet.operators.sizing import get_input_bytes

# Maximum number of tasks that the rows of one hot key are spread across.
SALT_BUCKETS = 4_096

# Prefilter an input by the other side's keys only if it is at least this many times as large.
NARROWING_FACTOR = 4
# Maximum Bloom filter size in 64-bit words. The false positive rate is about 3% at 16 million keys.
FILTER_WORDS = 2**21
_BITS_PER_KEY, _WORDS_PER_ROW = 4, 8


def lookup_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` that has few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition across tasks, but only if both
    sides come directly from a shuffle and nothing downstream relies on the join's partitioning. A
    table that was just aggregated by the key, or a later step on the same key, silently disables
    this. Adding a temporary hash to the join key forces dedicated shuffles, so a hot key can always
    be split. Spark still broadcasts ``table`` if its measured size is small.

    Partition sizes are measured in compressed bytes, so a hot key with near-identical rows is not
    detected. Aggregate such rows first, or use ``salted_lookup``.
    """
    key_hash = F.xxhash64(*key)
    return (
        rows.withColumn("key_hash", key_hash)
        .join(table.withColumn("key_hash", key_hash), ["key_hash", *key], how)
        .drop("key_hash")
    )


def salted_lookup(
    rows: DataFrame, table: DataFrame, key: str, hot: Sequence, spread_by: str
) -> DataFrame:
    """Run a left ``lookup_join``, salting the ``hot`` keys by a hash of the ``spread_by`` column.

    Only the lookup table's rows for those keys are replicated, once per salt value.
    """
    num_salts = F.when(F.col(key).isin(*hot), SALT_BUCKETS).otherwise(1)
    return lookup_join(
        rows.withColumn("salt", F.pmod(F.hash(spread_by), num_salts)),
        table.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [key, "salt"],
    ).drop("salt")


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``rows`` whose key is in ``other``, without shuffling ``rows``.

    If the two sides are of similar size, all rows are returned.
    """
    return (
        apply_bloom_filter(rows, other, key) if should_prefilter(rows, other) else rows
    )


def should_prefilter(rows: DataFrame, other: DataFrame) -> bool:
    """Return whether ``rows`` is large enough relative to ``other`` to be worth prefiltering."""
    return get_input_bytes(rows) >= NARROWING_FACTOR * get_input_bytes(other)


def apply_bloom_filter(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` that pass a Bloom filter built from the keys of ``other``.

    The filter is safe to broadcast because it is capped at ``FILTER_WORDS`` words, packed several
    per row. More keys only increase the false positive rate.
    """
    return rows.join(*_build_bloom_filter(other, key), "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those passing ``apply_bloom_filter`` and definite non-matches."""
    bloom_filter = _build_bloom_filter(other, key)
    return rows.join(*bloom_filter, "left_semi"), rows.join(*bloom_filter, "left_anti")


def bloom_anti_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Anti join ``rows`` to ``other``, reading ``rows`` twice to shuffle only possible matches."""
    possible_matches, non_matches = split_by_bloom_filter(rows, other, key)
    return possible_matches.join(other, list(key), "left_anti").unionByName(non_matches)


def _build_bloom_filter(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, Column]:
    key_hash = F.xxhash64(*key)
    empty_mask = F.lit(0).cast("bigint")
    one_bit = F.lit(1).cast("bigint")
    word_index = F.pmod(key_hash, FILTER_WORDS)
    mask = empty_mask
    # The hash's low bits select the word, and each group of six high bits selects a bit within it.
    for index in range(1, _BITS_PER_KEY + 1):
        bit_index = F.shiftright(key_hash, 64 - 6 * index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one_bit, bit_index))
    row_index = integer_divide(word_index, F.lit(_WORDS_PER_ROW))
    slot = word_index % _WORDS_PER_ROW
    words = (
        F.expr(f"bit_or(IF(slot = {index}, mask, 0L))")
        for index in range(_WORDS_PER_ROW)
    )
    bloom_filter = (
        df.select(row_index.alias("filter_row"), slot.alias("slot"), mask.alias("mask"))
        .groupBy("filter_row")
        .agg(F.array(*words).alias("filter_words"))
    )
    word = F.col("filter_words")[slot.cast("int")]
    might_contain = (row_index == F.col("filter_row")) & (
        mask.bitwiseAND(F.bitwise_not(word)) == 0
    )
    return F.broadcast(bloom_filter), might_contain


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return exactly the ``rows`` whose key is in ``other``. Both sides may have duplicate keys."""
    return lookup_join(
        prefilter_by_keys(rows, other, key),
        other.select(*key).distinct(),
        key,
        "left_semi",
    )
