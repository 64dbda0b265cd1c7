"""Near-duplicate documents and vectors against comparisons of all pairs."""

import random

import numpy as np
from pyspark.sql import functions as F

from strata.llm import embedding_join, ngram_join

SCHEMA = "doc_id long, text string, key string, words int"


def grams(text, n=5):
    words = (text or "").split()
    return {tuple(words[k:k + n]) for k in range(max(len(words) - n + 1, min(len(words), 1)))}


def classes(links, ids):
    label = dict.fromkeys(ids)
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def made_up_documents():
    """Made up: exact and near copies, a family of edits, short, empty and null texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    base = [word() for _ in range(120)]
    texts = [" ".join(base)] * 4
    for k in range(40):
        edit = list(base)
        edit[3 * k % 120] = word()
        if k % 5 == 0:
            edit[rng.randrange(120)] = word()
        texts.append("  ".join(edit))
    texts += [" ".join(word() for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    texts += ["one two", "one\ttwo\n", "one", "", None, "  \n", "long " * 30000]
    return list(enumerate(texts))


def test_classes_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 8)  # so that one class spans several blocks
    docs = made_up_documents()
    sets = {i: grams(t) for i, t in docs}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
             and sets[b]]
    label = classes(links, sets)
    rows = ngram_join.near_duplicate_classes(
        spark.createDataFrame([(i, t, "x", 1) for i, t in docs], SCHEMA).repartition(5)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == label
    assert {r["doc_id"]: r["n_links"] for r in rows} == {i: sum(i in x for x in links) for i in sets}
    assert {r["doc_id"] for r in rows if r["kept"]} == {i for i in sets if label[i] == i}


def test_kept_rows_are_one_per_class_and_unchanged(spark):
    rows = [(1, "a b c d e f", "x", 1), (1, "a b c d e f", "x", 1), (2, "a b c d e  f", "y", 2), (None, None, None, None)]
    kept = ngram_join.keep_first_of_class(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "key", "words"]
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a b c d e f", "x", 1), (None, None, None, None)]


def test_an_empty_table_has_no_classes(spark):
    assert ngram_join.near_duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bands_reach_the_recall():
    bands, rows = ngram_join.choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 256


def test_vectors_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "BLOCK", 8)
    rng = np.random.default_rng(2)
    centre = rng.standard_normal((6, 16))
    vectors = [(i, (centre[i % 6] + 0.25 * rng.standard_normal(16)).tolist(), i % 2) for i in range(200)]
    vectors += [(200, vectors[0][1], 0), (201, vectors[0][1], 1), (202, vectors[0][1], None), (203, None, 0), (204, [], 0),
                (205, [0.0] * 16, 0), (206, [None] * 16, 0), (207, [float("nan")] * 16, 0), (208, [1e300] * 16, 0),
                (209, [2e300] * 16, 0), (210, [1.0, 0.0], 0), (211, [2.0, 0.0], 0)]
    good = {i: (np.array(v) / max(map(abs, v)), c) for i, v, c in vectors
            if v and c is not None and None not in v and np.isfinite(v).all() and any(v)}
    good = {i: (v / np.linalg.norm(v), c) for i, (v, c) in good.items()}
    links = [(a, b) for a in good for b in good if a < b and good[a][1] == good[b][1] and len(good[a][0]) == len(good[b][0])
             and good[a][0] @ good[b][0] >= 0.93]
    label = classes(links, [v[0] for v in vectors])
    got = embedding_join.near_duplicate_vectors(
        spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int").withColumn("key", F.lit(1)),
        recall=0.999999).collect()
    assert len(links) > 500
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == {
        i: (sum(i in x for x in links), label[i], label[i] == i) for i in label}


def test_chance_links_of_template_pages_are_refuted():
    # Made up: each text shares half of its words' order with the next, so bands chain them, but no pair is similar.
    rng = np.random.default_rng(4)
    page = rng.integers(0, 256, (300, 210), dtype=np.uint8)
    for k in range(1, 300):
        same = rng.random(210) < 0.5
        page[k, same] = page[k - 1, same]
    close = page[7].copy()
    close[:30] ^= 1
    groups = ngram_join.likely_groups(np.vstack([page, close]), 133)
    assert groups[300] == 7 and (groups[:300] == np.arange(300)).all()


def test_an_empty_table_of_vectors_has_no_classes(spark):
    assert embedding_join.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_small_labels_are_compared_whole_and_large_ones_reach_the_recall():
    assert embedding_join.choose_tables(0.93, 0.999, 0) == 1
    rate = embedding_join.collision_rate(np.sqrt(2 - 2 * 0.93)) ** 9
    assert 1 - (1 - rate) ** embedding_join.choose_tables(0.93, 0.999, 9) >= 0.999
