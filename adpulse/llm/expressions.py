"""Column helpers shared by the operators that use built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with the value computed once.

    The optimizer may copy a column's definition to wherever the column is used, for instance into a
    filter. Within a loop over an array that would compute the value again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_hashes(words: Column, size: int) -> Column:
    """Hash of each run of `size` words by its start; null where there are fewer words."""

    def hashes(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - size)
        return F.when(F.size(w) >= size, F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)])))

    return let(words, hashes)
