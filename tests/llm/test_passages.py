"""Removal of repeated passages against a search over all windows."""

from collections import Counter

import numpy as np
import pytest

from strata.llm import passages
from strata.llm.suffixes import nearest_smaller, repeats

SCHEMA = "doc_id long, text string, anchor string"


def expected(docs, length, keep_first):
    """Remaining bytes of each document, by looking at every window."""
    data = [(t or "").encode() for _, t in docs]
    windows = [(d[k:k + length], i, k) for i, d in enumerate(data) for k in range(len(d) - length + 1)]
    count, seen, keep = Counter(w for w, _, _ in windows), set(), [np.ones(len(d), bool) for d in data]
    for w, i, k in windows:
        if w in seen if keep_first else count[w] > 1:
            keep[i][k:k + length] = False
        seen.add(w)
    return [bytes(np.frombuffer(d, np.uint8)[k]) for d, k in zip(data, keep)]


def made_up_documents():
    """Made up: shared passages with changing surroundings, copies, runs of one character, short and null texts."""
    rng = np.random.default_rng(4)
    text = lambda n: "".join(rng.choice(list("abcdeé "), n))
    shared, line = text(400), text(90)
    docs = [text(int(rng.integers(0, 300))) + shared[int(rng.integers(0, 150)):] + text(int(rng.integers(0, 300))) for _ in range(40)]
    docs += [line + text(300) for _ in range(40)]
    docs += ["é" * 500, "a" * 230 + "b", docs[0], docs[0], shared * 3, "", None, "short"]
    return list(enumerate(docs))


@pytest.mark.parametrize("most_fragments", [512, 2])
@pytest.mark.parametrize("keep_first", [False, True])
def test_remaining_bytes_match_a_search_over_all_windows(spark, monkeypatch, keep_first, most_fragments):
    monkeypatch.setattr(passages, "MOST_FRAGMENTS", most_fragments)  # 2: nearly all anchors are compared by hashes
    docs = made_up_documents()
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs], SCHEMA).repartition(4)
    got = {r["doc_id"]: r for r in passages.remove_repeats(rows, 200, keep_first).collect()}
    want = expected(docs, 200, keep_first)
    assert [bytes(got[i]["kept"]) for i, _ in docs] == want
    assert [got[i]["n_removed"] for i, _ in docs] == [len((t or "").encode()) - len(w) for (_, t), w in zip(docs, want)]


def test_texts_stay_valid_and_columns_unchanged(spark):
    docs = made_up_documents()
    out = passages.without_repeats(spark.createDataFrame([(i, t, "x") for i, t in docs], SCHEMA))
    assert out.columns == ["doc_id", "text", "anchor"]
    left = {r["doc_id"]: r["text"] for r in out.collect()}
    assert left[0] == docs[0][1] and left[docs[-1][0]] == "short" and left[docs[-2][0]] is None
    assert 82 not in left  # a copy of document 0


def test_an_empty_table_has_no_passages(spark):
    assert passages.remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_cut_text_keeps_characters_whole():
    assert passages.cut_text("aéb", [{"start": 0, "end": 2}]) == "éb"
    assert passages.cut_text("aéb", [{"start": 2, "end": 4}]) == "aé"
    assert passages.cut_text("aéb", [{"start": 1, "end": 3}]) == "ab"


def test_suffix_order_gives_earlier_and_other_matches():
    data = np.frombuffer(b"abcabcxabcd", np.uint8)
    starts = np.arange(len(data) - 2)
    assert repeats(data, starts, 3).tolist() == [False] * 3 + [True] + [False] * 3 + [True, False]
    assert np.flatnonzero(repeats(data, starts, 3, later=True)).tolist() == [0, 3, 7]
    assert nearest_smaller(np.array([3, 1, 4, 2, 0, 5])).tolist() == [-1, -1, 1, 1, -1, 4]
