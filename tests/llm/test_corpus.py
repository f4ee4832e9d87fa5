"""The operators against plain Python over small tables, odd rows included."""

import hashlib
import os
import random
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from adpulse.llm import language, packing, quality_ledger, secret_scan
from adpulse.llm.decontamination import find_leaks
from adpulse.llm.encoding import default_tokenizer, encoder
from adpulse.llm.license_scan import scan_licences
from adpulse.llm.repeated_passages import remove_repeated
from adpulse.llm.secret_scan import scan_secrets
from adpulse.llm.shingle_join import similar_documents
from adpulse.llm.token_lengths import context_limits, length_histogram

WORD = re.compile(r"[^\x20\x09-\x0D]+")
needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 7))) for _ in range(n)]


def rows(df):
    return {r.doc_id: r for r in df.collect()}


@needs_tokenizer
def test_ids_equal_the_tokenizers_library():
    own, other = encoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for text in ("", "a  b\n\n c", "it's <|endoftext|> x", "日本 語 é\x1c 12 3,4!!", " ".join(words(50, 1))):
        assert own.ids(text).tolist() == other.encode(text, add_special_tokens=False).ids


@needs_tokenizer
def test_context_limits(documents):
    docs = documents({i: " ".join(words(i * 3, i)) for i in range(1, 30)})
    lengths = [len(encoder(default_tokenizer()).ids(t)) for _, t in docs.select("doc_id", "text").collect()]
    found = context_limits(length_histogram(docs)).collect()
    assert {r.context_limit: r.n_docs for r in found} == Counter(lengths)
    for r in found:
        over = [n for n in lengths if n > r.context_limit]
        assert (r.docs_over, r.tokens_over) == (len(over), sum(over))
        assert r.tokens_kept == sum(min(n, r.context_limit) for n in lengths)
        assert r.share_within == pytest.approx(1 - len(over) / len(lengths))


def test_context_limits_that_no_document_has(spark):
    lengths = [3, 3, 10, 5000, 9000]
    histogram = spark.createDataFrame(list(Counter(lengths).items()), "n_tokens long, n_docs long")
    found = {r.context_limit: r for r in context_limits(histogram, [2, 10, 4096, 8192, 16384]).collect()}
    assert found.keys() == {2, 3, 10, 4096, 5000, 8192, 9000, 16384}
    for limit, r in found.items():
        over = [n for n in lengths if n > limit]
        assert (r.n_docs, r.docs_over, r.tokens_over) == (lengths.count(limit), len(over), sum(over))
        assert r.tokens_kept == sum(min(n, limit) for n in lengths) and r.share_within == pytest.approx(1 - len(over) / len(lengths))
    assert [(r.docs_over, r.share_within) for r in context_limits(histogram.limit(0), [512]).collect()] == [(0, None)]


def test_repeated_passages(documents):
    shared, texts = words(45, 7), {}
    for i in range(12):
        own = words(60, 100 + i)
        texts[i] = " ".join(own[:30] + (shared[i % 8 :] if i % 2 else []) + own[30:])
    texts[20] = texts[21] = "\n".join(words(40, 5))
    docs = documents(texts)
    split = {i: (t or "").encode().split() for i, t in docs.select("doc_id", "text").collect()}
    counts = Counter(tuple(w[a : a + 35]) for w in split.values() for a in range(len(w) - 34))
    found = rows(remove_repeated(docs))
    for i, w in split.items():
        gone = {x for a in range(len(w) - 34) if counts[tuple(w[a : a + 35])] > 1 for x in range(a, a + 35)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert (found[i].n_words, found[i].n_removed, found[i].kept_sha256) == (len(w), len(gone), hashlib.sha256(kept).hexdigest())
    assert found[20].n_removed == 40


def test_quality_measurements_and_ablation(documents):
    again = " ".join(words(6, 3))
    docs = documents({1: " ".join(words(40, 1)), 2: f"{again} and {again} {again}", 3: "A# B$ " * 20, 4: "one two\n" * 9 + "three\n \n"})
    ledger = quality_ledger.ledger(docs)
    found = rows(quality_ledger.apply_policy(ledger, "base"))
    for i, text in docs.select("doc_id", "text").collect():
        w = WORD.findall(text or "")
        grams = Counter(tuple(w[a : a + 5]) for a in range(len(w) - 4))
        repeated = {x for a in range(len(w) - 4) if grams[tuple(w[a : a + 5])] > 1 for x in range(a, a + 5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[i]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.kept == (len(w) >= 10 and 100 * len(repeated) <= 20 * len(w))
    failed = {r.rule: r.n_failed for r in quality_ledger.ablation(ledger, "base").collect()}
    assert failed["few_words"] == sum(r.n_words < 10 for r in found.values())
    assert found[1].kept and rows(quality_ledger.apply_policy(ledger, "v1").where("kept")).keys() <= found.keys()


def test_benchmark_items_in_long_documents(spark, documents):
    items = {k: words(12 + 9 * k, 50 + k) for k in range(4)} | {8: words(3, 9)}
    texts = {1: " ".join(words(3000, 1) + items[0] + words(2000, 2)), 2: " ".join(items[3]).upper().replace(" ", ", "), 3: " ".join(words(500, 3))}
    texts[4] = " ".join(words(200, 4) + items[3][: len(items[3]) // 2] + words(200, 5))  # half an item is no leak
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()] + [(9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in find_leaks(documents(texts), bench).collect()}
    assert found == {(1, 0): 1.0, (2, 3): 1.0}
    assert find_leaks(documents(), bench.limit(0)).count() == 0


def test_packing_is_a_round_trip(documents):
    docs = documents({i: " ".join(words(i * 17 % 400, i)) for i in range(60)})
    pieces = packing.pack(docs, capacity=256).collect()
    ids = {i: [*encoder(default_tokenizer()).ids(t).tolist(), 0] for i, t in docs.select("doc_id", "text").collect()}
    filled = defaultdict(list)
    for p in pieces:
        part = np.array(ids[p.doc_id][p.start : p.start + p.length], "<u4")
        assert len(part) == p.length and zlib.crc32(part.tobytes()) == p.ids_crc32
        filled[p.sequence_id].append((p.offset, p.length))
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    for spans in filled.values():
        ends = [0, *np.cumsum([n for _, n in sorted(spans)]).tolist()]
        assert [a for a, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 256
    assert len(filled) <= -(-sum(map(len, ids.values())) // 256) + 2


def test_dominance_keeps_every_piece():
    rng = random.Random(2)
    for capacity in (7, 64):
        for _ in range(40):
            counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 60)))
            plan = packing.plan(dict(counts), capacity)
            assert all(sum(p) <= capacity for p, _ in plan)
            assert sum((Counter({s: n * p.count(s) for s in set(p)}) for p, n in plan), Counter()) == counts


def test_secrets(documents):
    # All credentials here are made up for the test.
    texts = {1: 'x API_KEY = "abcdefghij12.=" y password:short', 2: "AKIA" + "Q" * 13 + " AKIA" + "Q7" * 8, 3: "é 0123456789abcdef0 deadbeef", 4: "private key: Zk83-xQpL0vR7_tYw2Ns then international_settings_2"}
    found = rows(scan_secrets(documents(texts)))
    assert found[1].spans == "assign:2:27" and found[2].spans == f"access:18:{18 + 20}" and found[3].spans == "hex:2:19"
    assert found[4].spans == "novel:13:33"
    assert found[4].base_sha256 == found[900].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert secret_scan.novelty("the token is ", "authentication_credentials_1") < secret_scan.NOVELTY


def test_secrets_over_line_ends():
    # All keys here are made up for the test: random characters in the form of a key.
    rng = random.Random(6)
    for size in (64, 64 * 3 + 20, 64 * 25 + 40):
        key = "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=size))
        lines = [key[a : a + 64] for a in range(0, size, 64)]
        fields = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC\nComment: written by the key tool of the office\n\n"
        for head in ("", fields):
            text = f"see below\n-----BEGIN RSA PRIVATE KEY-----\n{head}" + "\n".join(lines) + "\n-----END RSA PRIVATE KEY-----\nthe end"
            assert [text[a:b] for a, _, b in secret_scan.find_secrets(text)] == lines
    for name in ("secret:", "credentials:\n  value:", "token: >"):
        text = f"{name}\n    {lines[0]}\n    {lines[1]}\nnext: international_settings_2"
        assert [text[a:b] for a, _, b in secret_scan.find_secrets(text)] == lines[:2]


def test_languages_of_held_out_texts(documents, spark):
    spoken = {"north": ["ska", "vend", "ør", "lig", "tek"], "south": ["mar", "osa", "ilo", "que", "ñan"]}  # invented languages
    rng, texts = random.Random(4), []
    for i in range(300):
        lang = ["north", "south"][i % 2]
        texts.append((i, " ".join("".join(rng.choices(spoken[lang], k=2)) for _ in range(12)), lang if i < 200 else None))
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language.train(docs)
    found = language.predict(docs.where("lang IS NULL"), model).collect()
    assert all(r.lang_pred == ["north", "south"][r.doc_id % 2] and 0 <= r.score <= 1 for r in found)
    odd = rows(language.predict(documents(), model))
    assert {i for i, r in odd.items() if r.lang_pred == language.UNKNOWN} == {900, 901, 902}
    assert language.predict(docs, language.train(docs.limit(0))).where("lang_pred != 'und'").count() == 0


def test_licences(documents):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy"
    texts = {1: "Under the MIT\nLicense. MIT-license!", 2: "Licensed under the Apache License, Version 2.0", 3: mit, 4: "permit licenses", 5: "é GNU general public license"}
    found = rows(scan_licences(documents(texts)))
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word, found[1].labels) == (6, 2, 2, 4, "mit,mit-notice")
    assert found[2].labels == "apache,apache-2.0-notice" and found[2].score == 1
    assert found[3].labels == "" and found[4].n_base == 0  # wording that breaks off is no licence
    assert (found[5].first_word, found[5].base_labels, found[5].score) == (2, "gpl", 0.5)


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
{more}
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
{more}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_licence_texts_are_checked_to_their_end(documents):
    ads = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the Example Group."
    names = "Neither the name of the Example Group nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    whole = {1: MIT.format(more=""), 2: MIT.format(more="The Software shall be used for Good, not Evil."), 3: ISC, 4: BSD.format(more="")}
    whole |= {5: BSD.format(more=f"3. {names}"), 6: BSD.format(more=f"{ads}\n4. {names}")}
    whole[7] = BSD.format(more="3. The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.")
    other = {11: MIT.format(more="The Software shall be used on Mondays only."), 14: BSD.format(more="3. Each copy must be announced.")}
    cut = {20 + i: " ".join(t.split()[:-3]) for i, t in whole.items()}
    found = rows(scan_licences(documents(whole | other | cut)))
    assert [found[i].labels for i in whole] == ["mit-text", "json-text", "isc-text", "bsd-2-clause-text", "bsd-3-clause-text", "bsd-4-clause-text", "bsd-3-clause-text"]
    assert all(found[i].labels == "" and found[i].score == 0 for i in other | cut)


def test_similar_documents(documents):
    texts = {}
    for g in range(6):
        base = words(120 + g, g)
        for k in range(12):
            own = [*base]
            for e in range(k % 4):
                own[(k * 31 + e * 47) % len(own)] = f"edit{g}x{k}x{e}"
            texts[g * 20 + k] = " ".join(own).title()
    docs = documents(texts)
    sets = {}
    for i, text in docs.select("doc_id", "text").collect():
        w = WORD.findall((text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))
        sets[i] = {tuple(w[a : a + 4]) for a in range(max(len(w) - 3, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[i] == group[group[i]] for i in group):
            break
    found = rows(similar_documents(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), group[i]) for i in sets}
