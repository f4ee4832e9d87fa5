"""Keeping the rows whose key may be in a set, without shuffling the others.

The set becomes a bitmap: one bit for each hash value, so its size is fixed however many keys there are. It
is small enough to broadcast. A key of the set always passes; another key passes if its bit is taken by
chance, so an exact step has to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A bitmap has 2**27 bits in at most 2**21 rows of 64, some tens of megabytes. Ten million keys let 7 % of the others pass.
BITS = 27


def _word_and_bit(hashed: Column) -> tuple[Column, Column]:
    place = F.shiftrightunsigned(hashed, 64 - BITS)
    return F.shiftrightunsigned(place, 6), place.bitwiseAND(F.lit(63)).cast("int")


def key_bitmap(keys: DataFrame, key: str) -> DataFrame:
    """The bitmap of a table's keys, at most 2**21 rows; a null key is a key like any other. It is checkpointed."""
    return hash_bitmap(keys.select(F.xxhash64(key).alias("_hash")), "_hash")


def hash_bitmap(hashes: DataFrame, column: str) -> DataFrame:
    """The bitmap of keys of which only the ``xxhash64`` is given."""
    word, bit = _word_and_bit(F.col(column))
    one = F.lit(1).cast("long")
    bits = F.call_function("bit_or", F.call_function("shiftleft", one, F.col("_bit")))
    return hashes.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(bits.alias("_bits")).checkpoint()


def _looked_up(rows: DataFrame, bitmap: DataFrame, key: str, how: str) -> DataFrame:
    word, bit = _word_and_bit(F.xxhash64(key))
    found = F.call_function("getbit", F.col("_bits"), bit) == 1
    return rows.join(F.broadcast(bitmap), (word == F.col("_word")) & found, how)


def maybe_in(rows: DataFrame, bitmap: DataFrame, key: str) -> DataFrame:
    """The rows whose key is in the bitmap: all that are in its set and a few others."""
    return _looked_up(rows, bitmap, key, "left_semi")


def surely_not_in(rows: DataFrame, bitmap: DataFrame, key: str) -> DataFrame:
    """The rows that :func:`maybe_in` leaves out; none of their keys is in the set."""
    return _looked_up(rows, bitmap, key, "left_anti")
