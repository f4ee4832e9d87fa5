"""Word-piece ids and decoded texts against the `tokenizers` library."""

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adpulse.llm import queries
from adpulse.llm.word_pieces import WordEncoder, decode_documents, default_tokenizer, encode_documents


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(default_tokenizer())


# Made up to hold contractions, special tokens, final sigmas, combining marks, newer letters and long words.
TEXTS = {
    1: "Hello's WORLD's they'll I'd 12345 ...!?",
    2: "ΑΣ ΑΣΑ İstanbul é ﬁne Straße",
    3: "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    4: "aaaa" * 7777,
    5: "日本語のテキスト" * 3000,
    6: "a՘b Ƛ c\x1cd\x85e f",
    7: "twice the same text",
    8: "twice the same text",
}


def _ids(encoder, texts):
    ids, n = encoder.encode(texts)
    return [part.tolist() for part in np.split(ids, np.cumsum(n)[:-1])]


def test_odd_texts_get_the_ids_and_decoded_texts_of_the_library(spark, documents, library):
    docs = documents(TEXTS)
    rows = decode_documents(encode_documents(docs)).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(rows) == len(texts)
    for row in rows:
        expected = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(codec="utf-8"), max_size=40) | st.text("aAsSΣ'lL1 \n.é́", max_size=60), min_size=1, max_size=5))
def test_any_text_gets_the_ids_of_the_library(encoder, library, texts):
    assert _ids(encoder, texts) == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_long_texts_are_cut_only_between_words(encoder, library, monkeypatch):
    monkeypatch.setattr("adpulse.llm.word_pieces.PART_CHARS", 5)
    text = "wonderful  words\nwithout end é ́x " * 20
    assert _ids(encoder, [text]) == [library.encode(text, add_special_tokens=False).ids]


def test_a_full_memory_starts_anew(encoder, library, monkeypatch):
    monkeypatch.setattr("adpulse.llm.word_pieces.MAX_REMEMBERED", 2)
    for text in ("one two three four", "three four five", "one"):
        assert _ids(encoder, [text]) == [library.encode(text, add_special_tokens=False).ids]


def test_unknown_and_missing_ids_decode_to_nothing(spark):
    rows = spark.createDataFrame([(1, [0, -5, 10**6, 1]), (2, None), (3, [])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.decoded or "" for r in decode_documents(rows).collect()} == {1: "! \"", 2: "", 3: ""}


def test_an_empty_table_gives_no_rows(spark, documents):
    assert decode_documents(encode_documents(documents(odd=False).where("false"))).count() == 0


def test_digests_cover_whole_texts(spark, library):
    base_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{base_dir}/documents.parquet").collect()}
    rows = queries.word_piece_digests(spark, base_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected = (len(ids), *(hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), decoded)))
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == expected
