"""Filter orders against plain filtering of the same texts, one order after another."""

import re
from collections import Counter
from itertools import permutations

import pytest

from hourglass.llm.filter_audit import FILTERS, audit_filters, neighbour_swaps


@pytest.mark.parametrize("n", range(1, 7))
def test_neighbour_swaps_pass_through_all_orders(n):
    order = list(range(n))
    seen = {tuple(order)}
    for level in neighbour_swaps(n):
        order[level], order[level + 1] = order[level + 1], order[level]
        seen.add(tuple(order))
    assert seen == set(permutations(range(n)))


def failures(text: str, copy: bool) -> dict[str, bool]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}


def test_steps_match_plain_filtering(spark):
    # Invented texts around the limits of every filter, some of them copies.
    long = " ".join(f"w{n}" for n in range(200))
    texts = [long, long, long[:-5], long + " $", "ab " * 200, "ab " * 200, "AB cd ef", "", None, "x", long + "X" * 20, "ab\x1ccd " * 200]
    docs = [(n, text, (None, "", "s1", "s2")[n % 4]) for n, text in enumerate(texts * 3)]
    labels = [(n, (0, 1, None)[n % 3], (1, 0)[n % 2]) for n in range(0, 36, 2)] + [(0, 1, 1), (999, 1, 1)]
    found = audit_filters(spark.createDataFrame([(*doc, 1, 2) for doc in docs], "doc_id long, text string, source string, mask int, n int"),
                          spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))

    seen, parts = set(), {}
    for doc_id, text, source in docs:
        good, toxic = (any(label[0] == doc_id and label[k] == 1 for label in labels) for k in (1, 2))
        parts.setdefault(source or "", []).append((failures(text or "", (text or "") in seen), good, toxic))
        seen.add(text or "")
    expected = {}
    for part, rows in parts.items():
        shapley = Counter()
        for order in permutations(FILTERS):
            left = rows
            for step, name in enumerate(order, 1):
                removed, left = [row for row in left if row[0][name]], [row for row in left if not row[0][name]]
                shapley[name] += len(removed)
                expected[part, "".join(order), step] = [
                    len(left), len(removed), sum(row[0][name] for row in rows) - len(removed), sum(row[0][name] and sum(row[0].values()) == 1 for row in rows),
                    sum(row[1] for row in removed), sum(row[2] for row in removed)]
        for (where, order, step), values in expected.items():
            if where == part:
                values.append(shapley[order[step - 1]])
    assert {tuple(row[:3]): list(row[3:]) for row in found.collect()} == expected


def test_no_documents_give_no_rows(spark):
    assert audit_filters(spark.createDataFrame([], "doc_id long, text string, source string"),
                         spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_repeated_rows_are_copies(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (None, "a", "s")], "doc_id long, text string, source string")
    found = audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).where("filter_order = 'EABCD' and step = 1").first()
    assert (found.kept, found.removed) == (1, 2)
