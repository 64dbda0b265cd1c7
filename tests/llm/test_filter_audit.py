"""Filter interactions against plain filtering in every order, on made-up rows."""

import itertools
import random
import re

from strata.llm import filter_audit

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_failures(doc_id, text, rows):
    text, words = text or "", WORD.findall(text or "")
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and any(r[0] is not None and r[0] < doc_id and (r[1] or "") == text for r in rows)}


def plain_audit(rows, labels):
    good, toxic = ({d for d, *marks in labels if marks[k] == 1} for k in (0, 1))
    for part in {r[2] or "" for r in rows}:
        docs = [(r[0], plain_failures(r[0], r[1], rows)) for r in rows if (r[2] or "") == part]
        found, totals = [], dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone, kept = [d for d in left if d[1][f]], [d for d in left if not d[1][f]]
                totals[f] += len(gone)
                found.append((part, "".join(order), step, len(kept), len(gone), sum(d[1][f] for d in docs) - len(gone),
                              sum(d[1][f] and sum(d[1].values()) == 1 for d in docs),
                              sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)))
                left = kept
        yield from ((*row, totals[row[1][row[2] - 1]]) for row in found)


def test_audit_matches_plain_filtering(spark):
    rng = random.Random(3)
    texts = [None, "", "few words", " ".join(map(str, range(250))), "w " * 300, " ".join(f"{k}#" for k in range(201)), "A B C D",
             " ".join(f"N{k}" for k in range(220)), "A# " * 250]
    rows = [(rng.choice([None, *range(80)]), rng.choice(texts), rng.choice([None, "", "a", "b"]), 1) for _ in range(120)]
    labels = [(rng.choice([None, *range(80)]), rng.choice([0, 1, None]), rng.choice([0, 1])) for _ in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, fails int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    result = filter_audit.audit_documents(docs, marks)
    assert result.columns[:3] == ["part", "filter_order", "step"]
    got = [tuple(r) for r in result.collect()]
    assert len(got) == 3 * 600 and sorted(got) == sorted(plain_audit(rows, [(d, q, t) for d, q, t in labels if d is not None]))
    assert filter_audit.audit_documents(docs.limit(0), marks.limit(0)).collect() == []
