"""Shows what each of several document filters removes in every order in which they can be applied.

Which filters a document fails is measured once and counted as a set of bits; no filter is run again for an
order. The sets of filters already applied form a lattice, and an order is a path through it. Each edge, one
filter applied after a set of others, removes a number of documents that follows from the counts. Counting the
paths that reach an edge from the empty set and those that leave it for the full set tells how many orders
use it: removals weighted by that number add up to each filter's Shapley share, and every order reads its
steps from the same edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.textbytes import text_slices, word_hashes, word_starts

#: A document fails
#: A with fewer than 200 words,
#: B if fewer than 50 % of its words are distinct,
#: C if more than 2 % of its characters are A-Z,
#: D if it holds one of #$%&*|,
#: E if a document with a smaller id has the same text.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT, SYMBOLS = 200, 50, 2, b"#$%&*|"

_COPY = 1 << FILTERS.index("E")


def _failures(texts: pa.Array) -> tuple[np.ndarray, list[bytes]]:
    """Bits of the filters A to D that each text fails, and a digest of it. Distinct words are told by 64-bit hashes."""
    bits, digests = [np.zeros(0, np.int64)], []
    capital = np.zeros(256, np.int64)
    capital[ord("A") : ord("Z") + 1] = 1
    character, symbol = np.ones(256, np.int64), np.zeros(256, np.int64)
    character[0x80:0xC0] = 0  # the later bytes of a character
    symbol[list(SYMBOLS)] = 1

    for _, _, data, offs in text_slices(texts):
        starts, first_word = word_starts(data, offs)
        words = word_hashes(data, starts)
        n_words = np.diff(first_word)
        distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first_word[:-1], first_word[1:], strict=True)])
        n_capitals, n_characters, n_symbols = (np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offs]) for kind in (capital, character, symbol))
        failed = (n_words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * n_words, 100 * n_capitals > MAX_CAPITAL_PERCENT * n_characters, n_symbols > 0)
        bits.append(sum(f.astype(np.int64) << i for i, f in enumerate(failed)))
        digests += [hashlib.sha256(data[a:b]).digest() for a, b in zip(offs[:-1], offs[1:], strict=True)]
    return np.concatenate(bits), digests


def count_failures(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Columns part, failed, n, n_good and n_toxic: how many documents of each part fail exactly the filters in `failed`.

    n_good and n_toxic count those that `labels` (doc_id, quality, toxic) gives a 1 in any row. A null text
    counts as empty, a null part too. Repeated rows count each; with the same id they are no copies of each
    other. A row without an id is measured like the others, but is neither a copy nor copied.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, digests = _failures(batch.column(2))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(bits, pa.int64()), pa.array(digests, pa.binary())], ["doc", "part", "failed", "digest"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).cast("string").alias("text"))
    rows = rows.mapInArrow(measure, "doc long, part string, failed long, digest binary")
    marks = [F.coalesce(F.max((F.col(c) == 1).cast("long")), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc")).agg(*marks)
    rows = rows.join(marks, "doc", "left").fillna(0, ["good", "toxic"])

    # Copies of a text shrink to one row for each part before they meet.
    same = rows.groupBy("doc", "part", "failed", "digest", "good", "toxic").agg(F.count("*").alias("n"))
    numbers = (F.col("n"), (F.col("n") * F.col("good")).alias("n_good"), (F.col("n") * F.col("toxic")).alias("n_toxic"))
    same = same.select("doc", "part", "failed", "digest", F.col("doc").isNotNull().alias("has_id"), *numbers)
    names = ("n", "n_good", "n_toxic")
    texts = same.groupBy("digest", "has_id", "part", "failed").agg(*[F.sum(c).alias(c) for c in names], F.min(F.struct("doc", *names)).alias("first"))
    texts = texts.withColumn("least", F.min("first.doc").over(Window.partitionBy("digest", "has_id")))
    original = [F.when(~F.col("has_id"), F.col(c)).when(F.col("first.doc") == F.col("least"), F.col(f"first.{c}")).otherwise(0).alias(c) for c in names]
    texts = texts.select("part", "failed", *names, F.struct(*original).alias("original"))
    kinds = F.array(
        F.struct("failed", *[F.col(f"original.{c}").alias(c) for c in names]),
        F.struct((F.col("failed") + _COPY).alias("failed"), *[(F.col(c) - F.col(f"original.{c}")).alias(c) for c in names]),
    )
    counted = texts.select("part", F.inline(kinds)).where("n > 0")
    return counted.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in names])


def _left_after(counts: np.ndarray) -> np.ndarray:
    """For each set of filters, how many documents pass all of them; counts are by the exact set failed."""
    inside = counts.copy()  # becomes: documents whose failures all lie within a set
    for bit in (1 << i for i in range(len(counts).bit_length() - 1)):
        sets = np.flatnonzero(np.arange(len(counts)) & bit)
        inside[sets] += inside[sets ^ bit]
    return inside[::-1]  # the complement of a set has the mirrored index


def _paths(n_filters: int) -> np.ndarray:
    """In how many orders the filters of each set can be applied: paths from the empty set to it."""
    paths = np.zeros(1 << n_filters, np.int64)
    paths[0] = 1
    for state in range(1, len(paths)):
        paths[state] = sum(paths[state ^ 1 << i] for i in range(n_filters) if state >> i & 1)
    return paths


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row for each part, filter_order and step (from 1) of the counts that `count_failures` gives.

    kept: documents left after the step. removed: taken away by it. redundant: those failing its filter that
    were gone before. unique_fails: those failing no other filter. good_lost, toxic_lost: removed ones with
    these labels. shapley: what its filter removes, summed over all orders. Bit i of `failed` stands for the
    i-th letter of `filters`. All orders are listed, so this is for a handful of filters.
    """
    if len(filters) > 8:
        raise ValueError(f"{len(filters)} filters have too many orders to list")
    n_states = 1 << len(filters)
    reaching = _paths(len(filters))
    leaving = reaching[::-1]  # from a set to the full one there are as many as to its complement
    orders = ["".join(order) for order in permutations(filters)]
    bits = np.array([[filters.index(c) for c in order] for order in orders])
    after = np.cumsum(1 << bits, axis=1)
    before = after - (1 << bits)

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        n, good, toxic = (np.bincount(rows["failed"], rows[c], n_states).astype(np.int64) for c in ("n", "n_good", "n_toxic"))
        left, left_good, left_toxic = _left_after(n), _left_after(good), _left_after(toxic)
        shapley, failing = np.zeros(len(filters), np.int64), np.zeros(len(filters), np.int64)
        for i in range(len(filters)):
            start = np.flatnonzero(~np.arange(n_states) & 1 << i)
            end = start | 1 << i
            shapley[i] = (reaching[start] * (left[start] - left[end]) * leaving[end]).sum()
            failing[i] = n[end].sum()
        removed = left[before] - left[after]
        columns = {
            "part": rows["part"].iloc[0],
            "filter_order": np.repeat(orders, len(filters)),
            "step": np.tile(np.arange(1, len(filters) + 1), len(orders)),
            "kept": left[after].ravel(),
            "removed": removed.ravel(),
            "redundant": (failing[bits] - removed).ravel(),
            "unique_fails": n[1 << bits].ravel(),
            "good_lost": (left_good[before] - left_good[after]).ravel(),
            "toxic_lost": (left_toxic[before] - left_toxic[after]).ravel(),
            "shapley": shapley[bits].ravel(),
        }
        return pd.DataFrame(columns)

    numbers = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return counts.groupBy("part").applyInPandas(audit, f"part string, filter_order string, step int, {numbers}")
