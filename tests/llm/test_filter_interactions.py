"""The filter audit against applying the filters one by one in every order."""

import re
from collections import defaultdict
from itertools import permutations

from adpulse.llm.filter_interactions import audit_orders, count_failures


def _expected(docs, labels):
    """All rows of the audit, by applying each order to the documents of each part."""
    good = {i for i, q, _ in labels if q == 1}
    toxic = {i for i, _, t in labels if t == 1}
    failures = defaultdict(list)
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs),
        }
        failures[source or ""].append((doc_id, {f for f, v in failed.items() if v}))
    removed, rows = {}, {}
    for part, members in failures.items():
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                removed[part, order, name] = len(gone)
                failing = sum(name in f for _, f in members)
                alone = sum(f == {name} for _, f in members)
                rows[part, order, step] = [len(left), len(gone), failing - len(gone), alone, sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)]
    for (part, order, step), values in rows.items():
        values.append(sum(removed[part, "".join(o), order[step - 1]] for o in permutations("ABCDE")))
    return rows


def _audited(spark, docs, labels):
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, source string, failed int, part string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = audit_orders(count_failures(table, marks)).collect()
    found = {(r.part, r.filter_order, r.step): list(r[3:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_every_order_matches_filters_applied_one_by_one(spark):
    varied = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", "short", "Short TEXT", "a | b", "a | b", varied, varied, varied + " #", "same " * 300, "same " * 300, "SAME " * 300, varied.upper(), "é" * 60 + " Aé", varied, "", " "]
    docs = [(i, t, ("s1", "s2", None, "")[i % 4]) for i, t in enumerate(texts)]
    docs += [(3, "Short TEXT", "s1"), (3, "Short TEXT", "s2"), (4, "a | b", None), (None, "short", "s1"), (None, "short", "s1")]
    labels = [(i, i % 3 % 2, int(i % 4 == 0)) for i in range(14)] + [(3, 1, None), (2, None, None), (99, 1, 1)]
    assert _audited(spark, docs, labels) == _expected(docs, labels)


def test_a_text_copied_over_many_parts_has_one_original(spark):
    docs = [(i, "copied", f"s{i % 50}") for i in range(500, 0, -1)]
    assert _audited(spark, docs, [(1, 1, 0)]) == _expected(docs, [(1, 1, 0)])


def test_an_empty_table_gives_no_rows(spark):
    assert _audited(spark, [], []) == {}
