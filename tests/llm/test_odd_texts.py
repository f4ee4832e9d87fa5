"""Texts that are long or regular enough to bring simple scanners to a halt, and searches against plain ones."""

import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from adpulse.llm import language, license_scan, secret_scan
from adpulse.llm.decontamination import find_leaks, remove_leaks
from adpulse.llm.encoding import default_tokenizer, encoder
from adpulse.llm.packing import pack


def test_long_runs_of_blanks_have_the_ids_of_the_library():
    library = Tokenizer.from_file(default_tokenizer())
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 1_100_000, "x \t" * 20 + "\n" * 1_100_000 + "y<|endoftext|>", " " * 1_100_000 + " " * 3 + "\nz"):
        assert encoder(default_tokenizer()).ids(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_pieces_are_numbered_by_integers(documents):
    assert dict(pack(documents()).dtypes)["piece"] == "int"


def test_many_secrets_take_linear_time():
    # Made up: lines in the form of credentials with random values.
    rng = random.Random(2)
    lines = "".join(f"token: {rng.getrandbits(64):016x}{rng.getrandbits(20)}\n" for _ in range(40_000))
    start = time.monotonic()
    found = secret_scan.find_secrets(lines)
    assert sum(kind == 0 for _, kind, _ in found) == 40_000
    assert time.monotonic() - start < 60


def test_many_licence_names_take_linear_time():
    start = time.monotonic()
    places, labels, _ = license_scan.find_licences(b" " + b"mit license " * 200_000)
    assert (places, labels) == (list(range(0, 400_000, 2)), {"mit"})
    assert time.monotonic() - start < 20


@pytest.mark.parametrize(("name", "label"), [("Attribution", "cc-by-text"), ("Attribution-NonCommercial", "cc-by-nc-text"), ("Attribution-NonCommercial-NoDerivatives", "cc-by-nc-nd-text"), ("Attribution-ShareAlike", "cc-by-sa-text"), ("Attribution-Whatever", None)])
def test_each_creative_commons_licence_has_its_own_label(name, label):
    text = f"Licensed under a Creative Commons {name} 4.0 International License."
    words = " ".join(re.findall("[a-z0-9]+", text.lower()))
    assert license_scan.find_licences(f" {words} ".encode())[2] == ({label} if label else set())


def test_items_are_found_as_a_plain_search_finds_them(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = {i: rng.choices(vocabulary, k=rng.choice((0, 3, 40, 200))) for i in range(60)}
    items = [(i if i % 7 else None, rng.choices(vocabulary, k=n)) for i, n in enumerate([1, 2, 3, 4, 5, 6, 12, 30, 60] * 3)]
    for place, (_, item) in enumerate(items):
        copy = item[: max(1, len(item) - place % 4 * (len(item) > 20))]
        texts[place * 2][5:5] = copy

    def shingles(words, size):
        return {tuple(words[a : a + size]) for a in range(len(words) - size + 1)}

    expected = Counter()
    for doc_id, words in texts.items():
        for item_id, item in items:
            size = min(len(item), 5)
            own = shingles(item, size)
            if 10 * len(own & shingles(words, size)) >= 8 * len(own):
                expected[doc_id, item_id, len(own), len(own & shingles(words, size))] += 1
    docs = spark.createDataFrame([(i, " ".join(w).upper(), "x") for i, w in texts.items()] + [(3, None, "x"), (None, "w1", "x")], "doc_id long, text string, _item string")
    known = spark.createDataFrame([(i, ", ".join(w)) for i, w in items] + [(99, None), (98, "?!")], "item_id long, text string")
    found = Counter((r.doc_id, r.item_id, r.n_shingles, r.n_shared) for r in find_leaks(docs, known).collect())
    assert found == expected
    assert len({i for _, i, *_ in expected}) > 15
    left = {r.doc_id for r in remove_leaks(docs, known).collect()}
    assert left == (set(texts) | {None}) - {d for d, *_ in expected}
    assert find_leaks(docs, known.where("false")).count() == find_leaks(docs.where("false"), known).count() == 0


def test_language_scores_are_those_of_plain_naive_bayes(spark, monkeypatch):
    monkeypatch.setattr(language, "CHUNK", 7)
    texts = ["Grün ist schön", "ab", "a", "Съешь же ещё", "日本語の本", "", "Grün ist"]
    data = "".join(texts).encode()
    offs = np.cumsum([0, *[len(t.encode()) for t in texts]])
    counted = Counter()
    for owners, buckets, n in language._counts(np.frombuffer(data, np.uint8), offs):
        assert (np.diff(owners) >= 0).all()
        for owner, bucket, k in zip(owners.tolist(), buckets.tolist(), n.tolist(), strict=True):
            counted[owner, bucket] += k
    sizes = Counter()
    for (owner, _), k in counted.items():
        sizes[owner] += k
    assert sizes == Counter({i: sum(max(len(t) - n + 1, 0) for n in language.SIZES) for i, t in enumerate(texts)} | {}) - Counter()
    same = {b: k for (o, b), k in counted.items() if o == 6}
    assert all(counted[0, b] >= k for b, k in same.items())
