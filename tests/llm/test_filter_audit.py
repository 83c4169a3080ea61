"""Filter effects against running the filters one after the other, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

from exomelake.llm.filter_audit import failure_cells, order_effects

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def failures(doc, text, docs):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(t == text and d is not None and (doc is None or d < doc) for d, t, _ in docs),
    }
    return {f for f, failed in checks.items() if failed}


def test_effects_equal_filters_run_in_turn(spark):
    rng, docs = random.Random(7), []
    for i in range(80):
        words = [rng.choice(["one", "Two", "THREE", "vier", "é", f"w{rng.randint(0, 400)}"]) for _ in range(rng.choice([5, 99, 100, 160]))]
        if rng.random() < 0.5:
            words = [f"w{j}" for j in range(len(words))]
        docs.append((i, rng.choice([" ", "\n", "\t "]).join(words) + rng.choice(["", "", "#"]), rng.choice(["en", "de", None, ""])))
    docs += [(100, docs[3][1], "en"), (101, docs[3][1], "de"), (102, None, "en"), (103, "", "fr"), (103, "", "fr"), (None, "", "fr"), (None, docs[3][1], None)]
    docs = [(doc, text or "", lang or "") for doc, text, lang in docs]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 104, 2)]
    table = spark.createDataFrame([(d, t or None, p or None, 1) for d, t, p in docs], "doc_id long, text string, lang string, failed int")
    found = order_effects(failure_cells(table, spark.createDataFrame([*labels, (None, 1, 1)], "doc_id long, quality int, toxic int"))).collect()
    good, toxic = ({i for i, *marks in labels if marks[at] == 1} for at in (0, 1))
    expected = {}
    for part in {p for _, _, p in docs}:
        own = [(d, failures(d, t, docs)) for d, t, p in docs if p == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [(d, failed) for d, failed in left if f in failed]
                left = [(d, failed) for d, failed in left if f not in failed]
                before = sum(f in failed and bool(failed & set(order[: step - 1])) for _, failed in own)
                alone = sum(failed == {f} for _, failed in own)
                expected[part, "".join(order), step] = [len(left), len(gone), before, alone, *(sum(d in marked for d, _ in gone) for marked in (good, toxic))]
                shapley[f] += len(gone)
        for order in map("".join, permutations("ABCDE")):
            for step in range(1, 6):
                expected[part, order, step].append(shapley[order[step - 1]])
    assert {(r.part, r.filter_order, r.step): [*(r[c] for c in COLUMNS), r.shapley] for r in found} == expected
    assert len(found) == len(expected)


def test_no_documents_no_rows(spark):
    empty = failure_cells(spark.createDataFrame([], "doc_id long, text string, lang string"), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert order_effects(empty).count() == 0
