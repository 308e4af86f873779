"""Bounded-size Bloom filters over hash keys, with no false negatives and few false positives.

Each hash sets several bits in a single 64-bit word. Spark aggregates the words, so the hashes are
never collected to the driver. An undersized filter only raises the false positive rate.
"""

import functools

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import unique_column_name

JOINED_ADDRESS_BITS = 18
MAX_ADDRESS_BITS = 24

_SHIFTS = range(0, 36, 6)


def apply_bloom_filter(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Keep the rows whose hash ``key`` might occur in ``keys_df``, without shuffling ``df``."""
    word_col = unique_column_name(df, "filter_word")
    bits_col = unique_column_name(df, "filter_bits")
    words = _build_filter_words(keys_df, key, JOINED_ADDRESS_BITS).toDF(
        word_col, bits_col
    )
    all_bits_set = F.col(bits_col).bitwiseAND(_key_bitmask(key)) == _key_bitmask(key)
    index_matches = _word_index(key, JOINED_ADDRESS_BITS) == F.col(word_col)
    return df.join(F.broadcast(words), index_matches & all_bits_set, "semi")


def single_bit_mask(place: Column) -> Column:
    """Return a 64-bit mask with only bit ``place`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int")
    )


def broadcast_bloom_filter(keys_df: DataFrame, key: Column) -> Broadcast:
    """Build and broadcast a filter for ``may_hold``, using 4 to 8 bytes per hash, up to 128 MB."""
    address_bits = min(max(keys_df.count().bit_length() - 1, 12), MAX_ADDRESS_BITS)
    nonzero_words = _build_filter_words(keys_df, key, address_bits).toArrow()
    words = np.zeros(1 << address_bits, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return keys_df.sparkSession.sparkContext.broadcast(words)


def may_hold(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes in the 1-D array ``keys`` that might be in the filter."""
    word_indices = keys.view(np.uint64) >> (65 - len(words).bit_length())
    words = words.take(word_indices.view(np.int64))
    might_contain = ((words >> (keys & 63)) & 1).astype(bool)
    candidates = np.flatnonzero(might_contain)
    words, keys = words[candidates], keys[candidates]
    probes = (words >> ((keys >> shift) & 63) for shift in _SHIFTS[1:])
    might_contain[candidates] = functools.reduce(np.bitwise_and, probes) & 1
    return might_contain


def _word_index(key: Column, address_bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - address_bits)


def _key_bitmask(key: Column) -> Column:
    bits = (single_bit_mask(F.shiftright(key, shift)) for shift in _SHIFTS)
    return functools.reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _build_filter_words(
    keys_df: DataFrame, key: Column, address_bits: int
) -> DataFrame:
    by_word = keys_df.groupBy(_word_index(key, address_bits).alias("word"))
    return by_word.agg(F.bit_or(_key_bitmask(key)).alias("bits"))
