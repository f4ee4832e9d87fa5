"""Removes passages that repeat, word for word, anywhere in the corpus.

A window of 35 words is removed if the same words also start somewhere else. Counting all windows exactly
would shuffle one row for each word of the corpus, so a count-min sketch goes first. It counts anchors: the
least hash among the short word runs of a window. Equal windows have equal anchors, so an anchor's count is
never below that of its windows, and neighbouring windows mostly share one. Windows whose anchor is
estimated to occur once are unique; only the others are grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.cell_counts import merged_counts
from adpulse.llm.textbytes import inside_text, text_slices, window_hashes, word_hashes, word_starts

WINDOW = 35

#: Words in the runs among which a window's anchor is chosen.
ANCHOR = 8

#: The sketch has two rows of 2**25 cells, of which executors get one bit each: 8 MB.
SKETCH_BITS = 26

_PLACE_BITS = np.uint64(28)  # an anchor's low bits hold its place, so that each occurrence is counted


def _anchors(words: np.ndarray, window: int) -> np.ndarray:
    """For each window, its anchor's hash with the place of the first such run in the low bits."""
    size = min(ANCHOR, window)
    least = window_hashes(words, size) >> _PLACE_BITS << _PLACE_BITS | np.arange(len(words) - size + 1, dtype=np.uint64)
    reach, want = 1, window - size + 1
    while reach < want:
        step = min(reach, want - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def _cells(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An anchor's cell in each row of the sketch."""
    hashes = anchors >> _PLACE_BITS
    half = np.uint64(1 << (SKETCH_BITS - 1))
    return hashes & (half - np.uint64(1)), half + (hashes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - SKETCH_BITS))


def repeated_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Columns doc and starts: the words, from 0, at which windows start that also start elsewhere."""
    rows = docs.select(F.col(doc_id).alias("doc"), F.col(text).cast("string").alias("text"))

    def sliced(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        for first, _, data, offs in text_slices(batch.column(1)):
            starts, first_word = word_starts(data, offs)
            if len(starts) >= window:
                words = word_hashes(data, starts)
                yield first, first_word, words, inside_text(first_word, window)

    def anchor_cells(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, _, words, whole in sliced(batch):
            yield np.concatenate(_cells(np.unique(_anchors(words, window)[whole])))

    counts = merged_counts(rows, anchor_cells, SKETCH_BITS, most=2)
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(counts >= 2, bitorder="little"))
    del counts

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = shared.value
        for batch in batches:
            for first, first_word, words, whole in sliced(batch):
                at = np.flatnonzero(whole)
                anchors = _anchors(words, window)[at]
                hits = [repeated[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & 1 for cells in _cells(anchors)]
                at = at[np.minimum(*hits) == 1]
                row = np.searchsorted(first_word, at, side="right") - 1
                keys = [window_hashes(words, window, which)[at] for which in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + row)), pa.array((at - first_word[row]).astype(np.int32)), pa.array(keys[0].view(np.int64)), pa.array((keys[1] >> np.uint64(48)).astype(np.uint16).view(np.int16))],
                    ["doc", "at", "key", "check"],
                )

    schema = rows.select("doc").schema.add("at", "integer").add("key", "long").add("check", "short")
    found = rows.mapInArrow(candidates, schema)
    repeated = found.groupBy("key", "check").count().where("count > 1").drop("count")
    return found.join(repeated, ["key", "check"]).groupBy("doc").agg(F.collect_list("at").alias("starts"))


def remove_repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: n_words, n_removed, kept_sha256 and kept_text.

    Words are runs without ASCII white space; the kept ones are joined by single spaces. A null text has no
    words, and a text shorter than a window loses none. Of documents with the same id, each also loses the
    words at the places that are repeated in the others.
    """
    starts = repeated_windows(docs, doc_id, text, window).withColumnsRenamed({"doc": "_doc"})
    rows = docs.select(F.col(doc_id), F.col(text).cast("string").alias("_text"))
    joined = rows.join(starts, rows[doc_id] == F.col("_doc"), "left").select(doc_id, "_text", "starts")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, digests, texts = [], [], [], []
            for value, starts in zip(batch.column(1), batch.column(2), strict=True):
                words = (value.as_py() or "").encode().split()
                n_words.append(len(words))
                if starts.is_valid:
                    edge = np.zeros(len(words) + window + 1, np.int64)
                    places = starts.values.to_numpy()
                    places = places[places < len(words)]
                    np.add.at(edge, places, 1)
                    np.add.at(edge, places + window, -1)
                    words = [*compress(words, np.cumsum(edge)[: len(words)] == 0)]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words))
                digests.append(hashlib.sha256(texts[-1]).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests, pa.string()), pa.array(texts, pa.binary()).cast(pa.string())],
                [doc_id, "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    schema = rows.select(doc_id).schema.add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string").add("kept_text", "string")
    return joined.mapInArrow(remove, schema)
