"""Join narrow results back to wide rows, avoiding a shuffle of the text where possible.

A lookup table within the broadcast limit is broadcast. For a larger table, a Bloom filter of its
join keys is broadcast instead, and only rows that pass the filter are shuffled. If the filter would
also exceed the limit, all rows are shuffled. All three strategies produce the same result.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.workspace import materialize

BROADCAST_SETTING = "spark.shelfcast.maxBroadcastBytes"
_MAX_BROADCAST_BYTES = 64 << 20

# Blocked Bloom filter: a table of 64-bit words, where each key sets a few bits in a single word.
_BITS_PER_KEY, _BYTES_PER_WORD = 3, 48

# The false positive rate is about 1% at the target density and 50% at the maximum density.
_KEYS_PER_WORD, _MAX_KEYS_PER_WORD = 4, 32


def document_key() -> Column:
    """Return a sortable key that distinguishes texts even when ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash")
    )


DOCUMENT_KEY_TYPE = "struct<doc_id: long, hash: long>"


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_SETTING, str(_MAX_BROADCAST_BYTES)))


def _measure_table_size(df: DataFrame, row_bytes: Column | int) -> tuple[int, int]:
    return df.agg(F.count("*"), F.zeroifnull(F.sum(F.lit(row_bytes)))).first()


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its size is within the limit.

    Above the limit, joins shuffle and adaptive query execution (AQE) splits skewed partitions.
    `row_bytes` is the size of one row in a hash table. Configure the limit with `BROADCAST_SETTING`.
    """
    df = materialize(df)
    _, size_bytes = _measure_table_size(df, row_bytes)
    return F.broadcast(df) if size_bytes <= _get_broadcast_limit(df) else df


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Column
) -> tuple[DataFrame, Column]:
    """Left join `lookup_df` on its `key` column, adding the match as a struct (null if unmatched).

    Returns the joined DataFrame and the struct column, which is named to avoid collisions.
    """
    name = unique_column_name(df, "found")
    struct_df = lookup_df.select(F.struct("*").alias(name))
    return df.join(struct_df, key == F.col(name)["key"], "left"), F.col(name)


def _bloom_filter_position(key: Column, n_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for `key`."""
    key_hash = F.xxhash64(key)
    offsets = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), offset)
        for offset in offsets
    )
    word_idx = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words
    return word_idx, reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _prefilter_join(
    df: DataFrame, key: Column, lookup_df: DataFrame, on: str, row_bytes: Column | int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the prepared `lookup_df`, rows whose `key` may match its `on` column, and the rest."""
    lookup_df, limit = materialize(lookup_df), _get_broadcast_limit(lookup_df)
    n_keys, size_bytes = _measure_table_size(lookup_df, row_bytes)
    if size_bytes <= limit:
        return F.broadcast(lookup_df), df, df.limit(0)
    n_words = min(math.ceil(n_keys / _KEYS_PER_WORD), limit // _BYTES_PER_WORD)
    if n_keys > n_words * _MAX_KEYS_PER_WORD:
        return lookup_df, df, df.limit(0)
    word_idx, mask = _bloom_filter_position(F.col(on), n_words)
    bloom_df = lookup_df.groupBy(word_idx).agg(F.bit_or(mask)).toDF("key", "bits")
    word_idx, mask = _bloom_filter_position(key, n_words)
    df, match = lookup_join(df, F.broadcast(materialize(bloom_df)), word_idx)
    is_candidate = match["bits"].bitwiseAND(mask).eqNullSafe(mask)
    return (
        lookup_df,
        df.filter(is_candidate).drop(match),
        df.filter(~is_candidate).drop(match),
    )


def join_sparse(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str,
    row_bytes: Column | int,
    how: str = "inner",
) -> DataFrame:
    """Run an `inner`, `left` or `left_semi` join where few rows of `df` are expected to match.

    The join key `on` must have the same type on both sides, since different types hash differently.
    """
    lookup_df, candidate_df, unmatched_df = _prefilter_join(
        df, F.col(on), lookup_df, on, row_bytes
    )
    joined_df = candidate_df.join(lookup_df, on, how)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how == "left"
        else joined_df
    )


def lookup_join_documents(
    documents: DataFrame, lookup_df: DataFrame, row_bytes: Column | int
) -> tuple[DataFrame, Column]:
    """Run `lookup_join` on `document_key` where few documents are expected to match."""
    lookup_df, candidate_df, unmatched_df = _prefilter_join(
        documents, document_key(), lookup_df, "key", row_bytes
    )
    joined_df, match = lookup_join(candidate_df, lookup_df, document_key())
    return joined_df.union(unmatched_df.select("*", F.lit(None))), match
