"""Language identification: multinomial naive Bayes over hashed character n-grams.

N-grams of two to four characters, with A-Z in lower case, are hashed into a fixed number of buckets.
Training adds up bucket counts per language on the executors; the driver gets one matrix of languages
by buckets, whose size does not depend on the corpus. Prediction broadcasts its logarithms. It counts the
buckets of a batch of documents sparsely, each document's distinct ones once, and multiplies these counts
with the matrix, so memory doesn't grow with the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from adpulse.llm.textbytes import LOWER, text_slices
from adpulse.session import small_batches

#: Predicted where a text is null or has no letter.
UNKNOWN = "und"

BUCKET_BITS = 15
SIZES = (2, 3, 4)
#: Characters whose n-grams are counted at once.
CHUNK = 1 << 18
#: Bytes of short texts handled at once; what is made of them takes some hundred times as much memory.
SLICE = 1 << 17
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, and for each bucket the logarithm of its share in each language."""

    languages: tuple[str, ...]
    log_shares: np.ndarray
    log_priors: np.ndarray


def _characters(data: np.ndarray, offs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character of UTF-8 texts, and for each text the index of its first one (one entry more than texts)."""
    data = LOWER[data]
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    sizes = np.diff(starts, append=len(data))
    characters = data[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(sizes > k)
        characters[longer] = characters[longer] * np.uint32(257) + data[starts[longer] + k]
    return characters, np.searchsorted(starts, offs)


def _counts(data: np.ndarray, offs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, bucket and count of the n-grams of a slice of texts, in order of text; long slices come in several parts."""
    characters, first = _characters(data, offs)
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    for start in range(0, len(characters), CHUNK):
        part = characters[start : start + CHUNK + max(SIZES) - 1] + np.uint32(1)
        own = texts[start : start + len(part)]
        total, keys = np.zeros(len(part), np.uint32), []
        for k, factor in enumerate(_FACTORS[: len(part)]):
            total = total[: len(part) - k] + part[k:] * factor
            if k + 1 in SIZES:
                mixed = total ^ (total >> np.uint32(15))
                buckets = (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BUCKET_BITS)
                whole = own[: len(total)] == own[k:]
                whole[CHUNK:] = False  # these start in the next part
                keys.append((own[: len(total)][whole] << BUCKET_BITS) | buckets[whole])
        if keys:
            found, n = np.unique(np.concatenate(keys), return_counts=True)
            yield found >> BUCKET_BITS, found & ((1 << BUCKET_BITS) - 1), n


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from every row with a text and a language. Without any, the model knows no language."""
    size = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by("l")  # texts of a language lie side by side
            names = table["l"].to_numpy()
            edges = [*np.flatnonzero(np.r_[True, names[1:] != names[:-1]]), len(names)] if len(names) else []
            for a, b in zip(edges, edges[1:]):
                own = counts.setdefault(names[a], np.zeros(size + 1, np.int64))
                own[size] += b - a
                for *_, data, offs in text_slices(table["t"].slice(a, b - a), SLICE):
                    for _, buckets, n in _counts(data, offs):
                        own[:size] += np.bincount(buckets, n, size).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([*counts], pa.string()), pa.array([x.tobytes() for x in counts.values()], pa.binary())], ["l", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[name] = sums.get(name, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([*sums], pa.string()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["l", "counts"])

    labelled = docs.select(F.col(text).cast("string").alias("t"), F.col(lang).cast("string").alias("l")).dropna()
    partial = labelled.mapInArrow(count, "l string, counts binary")
    with small_batches(docs.sparkSession):
        rows = partial.repartition(F.col("l")).mapInArrow(add, "l string, counts binary").collect()  # a row per language
    if not rows:
        return LanguageModel((), np.zeros((size, 0), np.float32), np.zeros(0))
    rows.sort(key=lambda r: r["l"])
    counts = np.stack([np.frombuffer(r["counts"], np.int64) for r in rows]).astype(np.float64)
    shares = (counts[:, :size] + 0.5) / (counts[:, :size].sum(1, keepdims=True) + 0.5 * size)
    return LanguageModel(tuple(r["l"] for r in rows), np.log(shares).T.astype(np.float32), np.log(counts[:, size] / counts[:, size].sum()))


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred and score to the documents.

    lang_pred is a learned language, or `und` where the text is null or has no letter. score, from 0 to 1,
    is the language's share of the likelihood of an average n-gram, so it doesn't saturate on long texts:
    it is one over the number of languages where none fits better than another, and 0 for `und`.
    Ties go to the alphabetically first language. A model that knows no language gives `und` throughout.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            *columns, letters = batch.columns
            best, share = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for first, end, data, offs in text_slices(columns[place], SLICE):
                total = np.zeros((end - first, len(model.languages)))
                grams = np.zeros(end - first)
                for texts, buckets, n in _counts(data, offs):
                    if len(texts):
                        edges = np.flatnonzero(np.diff(texts, prepend=-1))
                        total[texts[edges]] += np.add.reduceat(model.log_shares[buckets] * n[:, None], edges)
                        grams[texts[edges]] += np.add.reduceat(n, edges)
                best[first:end] = np.argmax(total + model.log_priors, axis=1)
                mean = total / np.maximum(grams, 1)[:, None]
                odds = np.exp(mean - mean.max(1, keepdims=True))
                share[first:end] = np.take_along_axis(odds, best[first:end, None], 1)[:, 0] / odds.sum(1)
            letters = np.asarray(letters.to_numpy(zero_copy_only=False), bool)
            found = pa.array(np.where(letters, np.array(model.languages, object)[best], UNKNOWN), pa.string())
            yield pa.RecordBatch.from_arrays([*columns[: len(names)], found, pa.array(np.where(letters, share, 0.0))], [*names, "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    if not model.languages:
        return kept.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    names = kept.columns
    schema = kept.schema.add("lang_pred", "string").add("score", "double")
    has_letter = F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False))
    # Texts are most of a batch, so a column of strings is not sent a second time.
    is_string = text in names and kept.schema[text].dataType == StringType()
    place = names.index(text) if is_string else len(names)
    read = [] if is_string else [F.col(text).cast("string").alias("_text")]
    return kept.select("*", *read, has_letter.alias("_letter")).mapInArrow(score, schema)
