"""Repeated runs of lines against a plain search for every repeated run."""

import random
import re

from adpulse.llm.line_runs import GRAM, WINDOW, remove_repeated_runs


def _worded(text):
    lines = [(i, line.strip(" \t\r\x0b\x0c")) for i, line in enumerate((text or "").split("\n"))]
    return [(i, line) for i, line in lines if re.search(r"[^\W_]", line)]


def _runs(lines, size):
    """All runs of lines that hold `size` bytes."""
    for a in range(len(lines)):
        for b in range(a + 1, len(lines) + 1):
            if sum(len(line.encode()) for _, line in lines[a:b]) >= size:
                yield tuple(line for _, line in lines[a:b]), [i for i, _ in lines[a:b]]


def _repeated(texts, size):
    """By document, the lines in runs of `size` bytes that stand earlier."""
    seen, found = set(), {}
    for doc_id, text in sorted(texts.items()):
        found[doc_id] = set()
        for run, numbers in _runs(_worded(text), size):
            if run in seen:
                found[doc_id] |= set(range(numbers[0], numbers[-1] + 1))
            seen.add(run)
    return found


def _removed(documents, texts, **more):
    rows = {r.doc_id: r for r in remove_repeated_runs(documents(texts, **more)).collect()}
    return {i: (rows[i].text, rows[i].n_lines_removed) for i in texts}


def test_runs_of_short_and_long_lines_go(documents):
    # Made up: passages of one to nine lines, put between lines that differ, with blank lines and brackets at random.
    rng = random.Random(3)

    def line(n_words):
        return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n_words))

    passages = [[line(rng.choice((2, 5, 30))) for _ in range(n)] for n in (1, 1, 2, 2, 3, 5, 9)]
    texts = {}
    for doc_id in range(40):
        lines = []
        for passage in rng.sample(passages, 3):
            lines += [line(rng.choice((2, 20))), *passage]
            lines = [x for part in lines for x in ([part, rng.choice(["", "}", " "])] if rng.random() < 0.2 else [part])]
        texts[doc_id] = "\n".join(lines)
    sure, possible = _repeated(texts, WINDOW), _repeated(texts, GRAM)
    for doc_id, (text, n) in _removed(documents, texts).items():
        lines = texts[doc_id].split("\n")
        gone = {i for i in possible[doc_id]}
        kept = [x for i, x in enumerate(lines) if i not in gone]
        # What is found for sure goes, and nothing goes that isn't repeated.
        assert len(sure[doc_id]) <= n <= len(gone)
        rest = iter(text.split("\n"))
        assert all(x in rest for x in kept)
    assert sum(map(len, sure.values())) > 200


def test_headings_brackets_and_paragraph_breaks_stay(documents):
    texts = {i: f"Summary\n\nthe text of document {i} {'has its own words ' * 5}{i}\n\n}}\n\nSummary\nreturn\nelse:" for i in range(50)}
    assert _removed(documents, texts) == {i: (text, 0) for i, text in texts.items()}


def test_copies_lose_everything_but_the_first(documents):
    text = "\n".join(f"line {i} of a text that others copy, {i * i}" for i in range(30))
    found = _removed(documents, {5: "new\n" + text, 7: text, 9: f"its own start\n{text}\nits own end"})
    assert found == {5: ("new\n" + text, 0), 7: ("", 30), 9: ("its own start\nits own end", 30)}


def test_a_long_line_goes_in_the_same_document_too(documents):
    long = "a single line with more than enough words in it to be called a passage of text that somebody has copied again and again"
    assert _removed(documents, {1: f"{long}\nmiddle\n  {long}\nend"}) == {1: (f"{long}\nmiddle\nend", 1)}


def test_odd_rows_and_an_empty_table(spark, documents):
    docs = documents({})
    before = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r.text for r in remove_repeated_runs(docs).collect()} == before
    assert remove_repeated_runs(docs.where("false")).count() == 0
    same = "one line that is long enough to be removed where it stands in another document too, as it has many words"
    rows = spark.createDataFrame([(1, same), (1, same), (None, same), (2, same)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.text, r.n_lines_removed) for r in remove_repeated_runs(rows).collect())
    assert found == [(0, same, 0), (1, same, 0), (1, same, 0), (2, "", 1)]


def test_many_short_lines_take_linear_time(documents):
    text = "\n".join(f"a{i}" for i in range(60_000))
    assert _removed(documents, {1: text}, odd=False) == {1: (text, 0)}
