"""Finds licences in texts: three plain phrases, and wording given as templates with gaps.

A template (see licences.txt) has mandatory words, regions that may be missing and regions that may be
replaced. It is compiled into an automaton over words, which accepts a passage only if every mandatory
word stands there in order and nothing else lies between, whatever the punctuation or letter case.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.textbytes import LOWER, text_slices, word_starts

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: ASCII characters other than letters and digits separate words; all others belong to them.
GAPS = np.zeros(256, dtype=bool)
GAPS[[b for b in range(0x80) if not chr(b).isalnum()]] = True

#: Every phrase and template holds one of these; other texts need no search.
SIGNS = (b"license", b"permission", b"redistribut")


def compile_template(template: str) -> re.Pattern[bytes]:
    """An automaton over words, each of which stands in the searched bytes with a space before it."""
    pattern = ""
    for optional, gap, word in re.findall(r"\[([^\]]+)\]|<(\d+)>|([^\s\[\]<>]+)", template):
        if optional:
            pattern += "(?:" + "".join(f" {re.escape(w)}" for w in optional.split()) + ")?"
        else:
            pattern += f"(?: [^ ]+){{0,{gap}}}?" if gap else f" {re.escape(word)}"
    return re.compile(f"{pattern}(?= )".encode())


@lru_cache(maxsize=1)
def templates() -> tuple[tuple[str, re.Pattern[bytes]], ...]:
    lines = resources.files("adpulse.llm").joinpath("licences.txt").read_text(encoding="utf-8").splitlines()
    pairs = (line.split(":", 1) for line in lines if line and not line.startswith("#"))
    return tuple((label, compile_template(template)) for label, template in pairs)


_PHRASES = tuple((label, compile_template(phrase)) for phrase, label in PHRASES.items())


def find_licences(words: bytes) -> tuple[list[int], set[str], set[str]]:
    """Word positions of all phrases, their labels, and the templates' labels; each word has a space before it, and one ends the text."""
    places, base, own = [], set(), set()
    for label, pattern in _PHRASES:
        place, counted = -1, 0
        for m in pattern.finditer(words):
            place += words.count(b" ", counted, m.start() + 1)
            counted = m.start() + 1
            places.append(place)
            base.add(label)
    for label, pattern in templates():
        if pattern.search(words):
            own.add(label)
    return places, base, own


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: n_words; n_base, first_word and last_word of the phrases' places; base_labels, labels, score.

    Labels are distinct, sorted and joined by commas; empty where there are none. The score is 1 where a
    template accepts a passage, 0.5 where only a phrase is found, else 0. A null text counts as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, rows = [], []
            for first, end, data, offs in text_slices(batch.column(1)):
                data = LOWER[data]
                n_words.append(np.diff(word_starts(data, offs, GAPS)[1]))
                raw = data.tobytes()
                spaced = np.where(GAPS[data], np.uint8(0x20), data).tobytes() if any(s in raw for s in SIGNS) else b""
                for a, b in zip(offs[:-1].tolist(), offs[1:].tolist(), strict=True):
                    if not spaced or all(raw.find(s, a, b) < 0 for s in SIGNS):
                        rows.append((0, None, None, "", "", 0.0))
                        continue
                    places, base, own = find_licences(b" " + b" ".join(spaced[a:b].split()) + b" ")
                    score = 1.0 if own else 0.5 if base else 0.0
                    rows.append((len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | own)), score))
            counts = pa.array(np.concatenate(n_words) if n_words else [], pa.int64())
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
            found = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True) if rows else [()] * 6, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, *found], [doc_id, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    rows = docs.select(F.col(doc_id), F.col(text).cast("string").alias("_text"))
    schema = rows.select(doc_id).schema
    for name, kind in (("n_words", "long"), ("n_base", "long"), ("first_word", "long"), ("last_word", "long"), ("base_labels", "string"), ("labels", "string"), ("score", "double")):
        schema = schema.add(name, kind)
    return rows.mapInArrow(scan, schema)
