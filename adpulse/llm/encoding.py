"""Byte-pair token ids, equal to those of the `tokenizers` library but four times as fast."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import regex
import tiktoken

#: How the vocabulary's own tokenizer cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG_BLANKS = regex.compile(r"\s{10000,}")


def default_tokenizer() -> str:
    """The tokenizer file used where none is named: byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes texts with the vocabulary and special tokens of a byte-level tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._model = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._unsplit = tiktoken.Encoding("unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str | None) -> np.ndarray:
        """All ids of a text as 32-bit numbers; none for null."""
        try:
            return self._encode(text or "")
        except ValueError:  # the pattern gives up on very long runs of white space
            return self._encode_around_blanks(text)

    def _encode(self, text: str) -> np.ndarray:
        return self._model.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)

    def _encode_around_blanks(self, text: str) -> np.ndarray:
        """The same ids, with each long run of white space but its last character, which may belong to the next word, as one piece."""
        parts, start = [], 0
        for run in LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [self._encode(text[start : run.start()]), self._unsplit.encode_to_numpy(text[run.start() : end]).astype("<u4")]
            start = end
        return np.concatenate([*parts, self._encode(text[start:])])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file; later tasks of the same worker use it again."""
    return Encoder(path)
