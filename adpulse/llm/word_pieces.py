"""Encodes texts with a byte-pair vocabulary whose words have an end mark, and decodes them again.

The distinct words of many texts are merged together: their symbols lie in one flat array, and each round
finds the lowest-ranked pair of every word by binary search over the sorted keys of all pairs. A worker
remembers the words that it has met, so a common word is merged once and looked up from then on.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer

from adpulse.llm.encoding import byte_letters

#: Characters after which a long text is cut at the next white space, to bound the memory for its words.
PART_CHARS = 1 << 20
#: Ids or characters handled at once.
SLICE = 1 << 20
#: Distinct words that a worker remembers before it starts anew.
MAX_REMEMBERED = 1 << 19

_NO_RANK = np.int64(2**62)
_GAP = re.compile("[ \n]")


def default_tokenizer() -> str:
    """The tokenizer file used where none is named: word_bpe_49k.json in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class PairMerger:
    """Merges the bytes of words into vocabulary ids by ranked pairs."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str):
        letters = {b: c for c, b in byte_letters().items()}
        self._inner = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        self._final = np.array([vocab[letters[b] + end] for b in range(256)], np.int64)
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        first_use = np.full(max(vocab.values()) + 1, len(pairs))
        np.minimum.at(first_use, pairs[:, :2].ravel(), np.repeat(np.arange(len(pairs)), 2))
        if (first_use[pairs[:, 2]] < np.arange(len(pairs))).any():
            raise ValueError("a merged token takes part in a pair of lower rank, so equal pairs can't be merged in one round")
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self._ranks = np.argsort(keys)
        self._keys, self._merged = keys[self._ranks], pairs[self._ranks, 2]
        # Where no pair ever joins two neighbouring bytes, a word falls into parts with merges of their own.
        byte_of = byte_letters()
        self._meet = np.zeros((256, 256), bool)
        self._meet[[byte_of[a[-1]] for a, _ in merges], [byte_of[b[0]] for _, b in merges]] = True

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words (none of them empty), one after another, and how many each word has."""
        if not words:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        symbols = self._inner[data]
        symbols[ends - 1] = self._final[data[ends - 1]]
        apart = np.ones(len(data), bool)
        apart[1:] = ~self._meet[data[:-1], data[1:]]
        apart[ends[:-1]] = True

        place, part, done = np.arange(len(data)), np.cumsum(apart) - 1, []
        while len(symbols):
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            keys = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            ranks = np.full(len(symbols), _NO_RANK)
            ranks[:-1] = np.where((self._keys[at] == keys) & (part[:-1] == part[1:]), self._ranks[at], _NO_RANK)
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols)))
            final = lowest == _NO_RANK
            done.append((place[final], symbols[final]))
            # Of overlapping equal pairs, every second one is merged, from the left.
            found = np.flatnonzero((ranks == lowest) & ~final)
            new_run = np.diff(found, prepend=-2) != 1
            number = np.arange(len(found))
            found = found[(number - np.maximum.accumulate(np.where(new_run, number, 0))) % 2 == 0]
            symbols[found] = self._merged[at[found]]
            stays = ~final
            stays[found + 1] = False
            symbols, place, part = symbols[stays], place[stays], part[stays]
        places, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(places)
        return ids[order].astype(np.int32), np.diff(np.searchsorted(places[order], ends), prepend=0)


class _Numbers(dict):
    """Numbers words from 0 in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class WordEncoder:
    """Encodes texts as the `tokenizers` library does with the same file, without special tokens of its own."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._merger = PairMerger(model["vocab"], pairs, model["end_of_word_suffix"])
        self._library = Tokenizer.from_file(path)
        splits = [s["pattern"]["Regex"] for s in spec["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
        if len(splits) != 1 or [n["type"] for n in spec["normalizer"]["normalizers"]] != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
            raise ValueError(f"{path} doesn't prepare texts in the way that this encoder knows")
        self._words = regex.compile(splits[0])
        self._ascii_words = re.compile(splits[0].replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"), re.ASCII)
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_split = regex.compile("(" + "|".join(regex.escape(s) for s in self._special) + ")") if self._special else None
        self._assigned: set[str] = set()
        self._letters = {c: b for c, b in byte_letters().items()}
        names = {i: t for t, i in {**model["vocab"], **self._special}.items()}
        self.tokens = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())
        self._forget()

    def _forget(self) -> None:
        self._number = _Numbers()
        self._ids, self._counts = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _split(self, text: str) -> list[str]:
        """The words of a text without special tokens."""
        if text.isascii():
            return self._ascii_words.findall(text.lower())
        if new := set(text) - self._assigned:
            self._assigned |= {c for c in new if unicodedata.category(c) != "Cn"}
        if not self._assigned.issuperset(new):  # newer than this Python's character tables; the library may know it
            found = self._library.pre_tokenizer.pre_tokenize_str(self._library.normalizer.normalize_str(text))
            return [bytes(self._letters[c] for c in word).decode("utf-8") for word, _ in found]
        # Every letter is lowered by itself: a capital sigma gives the same letter at the end of a word.
        return self._words.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def _parts(self, text: str) -> Iterator[tuple[str, bool]]:
        """Special tokens (True) and the texts between them, those cut at white space into parts of bounded length."""
        for piece in self._special_split.split(text) if self._special_split else [text]:
            if piece in self._special:
                yield piece, True
                continue
            start = 0
            while start < len(piece):
                gap = _GAP.search(piece, start + PART_CHARS)
                end = gap.end() if gap else len(piece)
                yield piece[start:end], False
                start = end

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has. Null counts as empty."""
        if len(self._number) > MAX_REMEMBERED:
            self._forget()
        number, found = self._number, []
        for row, text in enumerate(texts):
            for part, special in self._parts(text or ""):
                words = [] if special else self._split(part)
                found.append((row, np.array([self._special[part]], np.int32) if special else None, np.fromiter(map(number.__getitem__, words), np.int64, len(words))))
        new = [word.encode("utf-8") for word in islice(number, len(self._counts), None)]
        ids, counts = self._merger.merge(new)
        self._ids, self._counts = np.concatenate([self._ids, ids]), np.concatenate([self._counts, counts])

        starts = np.cumsum(self._counts) - self._counts
        out, n_ids = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for row, ids, words in found:
            if ids is None:
                n = self._counts[words]
                ids = self._ids[np.repeat(starts[words] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            n_ids[row] += len(ids)
            out.append(ids)
        return np.concatenate(out), n_ids


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file; later tasks of the same worker use it again."""
    return WordEncoder(path)


def _slices(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of rows (first, end) whose sizes add up to about SLICE; a larger row is a run of its own."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    first = 0
    while first < len(sizes):
        end = max(first + 1, int(np.searchsorted(total, total[first] + SLICE, side="right")) - 1)
        yield first, end
        first = end


def encode_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """Columns doc_id and ids, an array of the text's token ids.

    The ids are those of the `tokenizers` library with the same file and no special tokens added; the special
    tokens' own strings in a text count as such tokens. A null text, or one of white space, has no ids.
    Each row is encoded by itself, so repeated and null ids come through.
    """
    path = tokenizer or default_tokenizer()
    rows = docs.select(F.col(doc_id), F.col(text).cast("string").alias("_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            for first, end in _slices(sizes):
                part = batch.slice(first, end - first)
                ids, n = encoder.encode(part.column(1).to_pylist())
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], [doc_id, "ids"])

    return rows.mapInArrow(encode, rows.select(doc_id).schema.add("ids", ArrayType(IntegerType())))


def decode_documents(encoded: DataFrame, ids: str = "ids", tokenizer: str | None = None) -> DataFrame:
    """The encoded rows with their text in a column `decoded`, in place of one of that name.

    The text is what the library's decoder gives, special tokens included: the tokens, with their end marks,
    joined by blanks. Ids that the vocabulary lacks are left out, and null or empty ids give an empty text.
    """
    path = tokenizer or default_tokenizer()
    rows = encoded.drop("decoded")
    column = rows.columns.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_encoder(path).tokens
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            for first, end in _slices(sizes):
                part = batch.slice(first, end - first)
                numbers = part.column(column).flatten().to_numpy(zero_copy_only=False)
                known = (numbers >= 0) & (numbers < len(tokens))
                found = tokens.take(pa.array(np.where(known, numbers, 0).astype(np.int32)))
                known &= found.is_valid().to_numpy(zero_copy_only=False)
                total = np.concatenate([[0], np.cumsum(known)])
                offsets = total[np.concatenate([[0], np.cumsum(sizes[first:end])])]
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found.filter(pa.array(known)))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(lists, " ")], [*part.schema.names, "decoded"])

    return rows.mapInArrow(decode, rows.select("*").schema.add("decoded", "string"))
