"""Quality rules, quality model, mixing, packing and chat format on small made-up rows."""

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.llm import chat, flow, mixture, packing, quality_model, quality_rules

WORD = re.compile("[^\x20\x09-\x0d]+")
TEXTS = ["", None, " \n\t", "a b c", "one two three four five six seven eight " * 3, "x\nx\n\nx \ny\n \n", "a|b #c <d> $ %" * 9,
         "a b c\x0bd", "w " * 20000, " ".join(map(str, range(300)))]


def counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    found, covered = Counter(windows), set()
    for k, w in enumerate(windows):
        if found[w] > 1:
            covered.update(range(k, k + 8))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_rule_counts_match_a_plain_count(spark):
    rows = spark.createDataFrame([(k, t, 0) for k, t in enumerate(TEXTS)], "doc_id long, text string, n_words int")
    got = {r["doc_id"]: tuple(r)[1:] for r in quality_rules.rule_report(rows).collect()}
    assert {k: g[:5] for k, g in got.items()} == {k: counts(t) for k, t in enumerate(TEXTS)}
    assert all(g[5] == (g[0] < 20 or 100 * g[4] > 30 * g[0]) and not (g[5] and g[6]) for g in got.values()) and got[9][6]
    kept = quality_rules.passing_documents(rows)
    assert kept.columns == rows.columns and {r["doc_id"] for r in kept.collect()} == {k for k, g in got.items() if g[6]}


def test_the_cheapest_rejections_come_first(spark):
    rows = spark.range(2000).select(F.col("id").cast("string").alias("text"))
    never, always = (quality_rules.Rule(n, lambda t, v=v: t.isNotNull() & F.lit(v)) for n, v in (("never", False), ("always", True)))
    assert [r.name for r in quality_rules.order_rules(rows, [never, always])] == ["always", "never"]


def test_rules_of_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, n_words int")
    assert quality_rules.rule_report(none).collect() == [] and quality_rules.passing_documents(none).collect() == []


def test_model_scores_held_out_texts(spark):
    rng = random.Random(5)
    def text(good):  # made up: prose-like or full of symbols
        words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(rng.randrange(40, 120))]
        return " ".join(words if good else [w + rng.choice(["$$$", "&&&", ""]) for w in words])
    rows = [(k, text(k % 4 > 0), int(k % 4 > 0)) for k in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(1, 0), (2, None), (None, 1)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in quality_model.score_quality(docs, labels).collect()}
    assert len(got) == 402 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got.values())
    held = [k for k, _, _ in rows if got[k]["held_out"]]
    assert len(held) > 40 and sum(got[k]["predicted"] == rows[k][2] for k in held) >= 0.95 * len(held)
    none = quality_model.score_quality(docs, labels.limit(0)).collect()
    assert {r["score"] for r in none} == {0.5}


def test_scores_match_plain_densities(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(0, 1, (60, 3)), rng.normal(0.8, [1, 2, 0.5], (90, 3))])
    y = np.repeat([0, 1], [60, 90])
    rows = spark.createDataFrame([(v.tolist(), int(k)) for v, k in zip(x, y)], "x array<double>, label int")
    model = quality_model.fit_quadratic(rows, pooled=0.2, diagonal=0.1)
    covs = [np.cov(x[y == k].T, bias=True) for k in (0, 1)]
    common = 0.4 * covs[0] + 0.6 * covs[1]
    density = []
    for k in (0, 1):
        cov = 0.8 * covs[k] + 0.2 * common
        cov = np.where(np.eye(3) > 0, cov + 1e-6, 0.9 * cov)
        away = x - x[y == k].mean(axis=0)
        density.append(-0.5 * np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away) - 0.5 * np.linalg.slogdet(cov)[1])
    difference = density[1] - density[0]
    assert np.allclose(model.difference(x), difference)
    score = 1 / (1 + np.exp(-model.slope * difference - model.offset))
    assert np.allclose(model.score(x), score)
    # the best curve has no slope left in its loss, and its scores average to the share of label 1
    assert abs(score.mean() - y.mean()) < 1e-3
    assert abs(((score - y) * difference).mean() + 1e-3 * model.slope * difference.var(ddof=1)) < 1e-3


def test_repeated_documents_are_scored_each_and_none_give_no_scores(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "")], "doc_id long, text string").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert sorted(r["doc_id"] for r in quality_model.score_quality(docs, labels).collect()) == [1, 1, 2]
    assert quality_model.score_quality(docs.limit(0), labels).collect() == []


def test_targets_are_shared_again_above_the_limit():
    assert mixture.share_targets([100, 10, 10], [1, 1, 1], 120, 3) == [60, 30, 30]
    assert mixture.share_targets([], [], 0, 3) == []


def test_flow_is_as_cheap_as_the_best_of_all_flows():
    edges = [(0, 2, 2, 1), (0, 3, 2, 3), (2, 4, 2, 0), (2, 5, 1, 0), (3, 5, 2, 0), (4, 1, 1, 0), (5, 1, 2, 0)]
    def flows():
        for f in itertools.product(*(range(e[2] + 1) for e in edges)):
            if all(sum(x for x, e in zip(f, edges) if e[1] == v) == sum(x for x, e in zip(f, edges) if e[0] == v) for v in (2, 3, 4, 5)):
                yield -f[5] - f[6], sum(x * e[3] for x, e in zip(f, edges))
    got = flow.min_cost_flow(edges, 0, 1)
    assert (-got[5] - got[6], sum(x * e[3] for x, e in zip(got, edges))) == min(flows())


def test_mix_meets_targets_of_overlapping_sources(spark):
    rng = random.Random(6)
    rows = [(k, k, rng.choice([["a"], ["b"], ["a", "b"], [None], ["b", "b"]]), rng.randrange(0, 50)) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, row_key long, sources array<string>, size long")
    got = mixture.mix_sources(docs, (5, 2, 1)).collect()
    total = sum(r[3] for r in rows)
    assert len(got) == 3000 and all(r["taken"] == r["copies"] * r["size"] <= 3 * r["size"] for r in got)
    assert abs(sum(r["taken"] for r in got) - total) < 200
    alone = sum(r["taken"] for r in got if r["sources"] == [None])
    target = next(r["target"][0] for r in got if r["sources"] == [None])
    assert abs(alone - target) < 50
    assert sorted(map(str, got)) == sorted(map(str, mixture.mix_sources(docs.repartition(7), (5, 2, 1)).collect()))
    assert mixture.mix_sources(docs.limit(0), (5, 2, 1)).count() == 0


def test_boundaries_have_the_least_padding():
    rng = np.random.default_rng(1)
    longest = np.sort(rng.choice(np.arange(1, 200), 9, replace=False))
    count = rng.integers(1, 20, 9)
    def padding(ends):
        return sum(c * (min(e for e in ends if e >= x) - x) for x, c in zip(longest, count))
    for buckets in (1, 2, 4, 20):
        best = min(padding([*some, longest[-1]]) for n in range(min(buckets, 9)) for some in itertools.combinations(longest[:-1], n))
        ends = packing.choose_boundaries(longest, count, longest * count, buckets)
        assert len(ends) <= buckets and padding(ends) == best


def test_batches_keep_the_budget_and_all_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD", 16)
    rng = random.Random(8)
    rows = [(k // 2, rng.choice([0, 3, 50, 51, 700, 5000, None])) for k in range(800)]
    got = packing.length_batches(spark.createDataFrame(rows, "doc_id long, length int"), buckets=3, budget=2000).collect()
    assert Counter((r["doc_id"], r["length"]) for r in got) == Counter((a, b or 0) for a, b in rows)
    batches = Counter((r["padded_length"], r["batch"]) for r in got)
    assert all(n == 1 or n * length <= 2000 for (length, _), n in batches.items())
    for length in {k[0] for k in batches}:  # only the last batch may be short
        sizes = [batches[length, b] for b in range(len([k for k in batches if k[0] == length]))]
        assert set(sizes[:-1]) <= {max(1, 2000 // length)}
    assert len({(r["padded_length"], r["batch"], r["slot"]) for r in got}) == 800
    assert packing.length_batches(spark.createDataFrame([], "doc_id long, length int")).count() == 0


def test_other_columns_do_not_disturb_packing(spark):
    rows = spark.createDataFrame([(1, 5, "x", 7), (2, 6, "y", 8)], "doc_id long, length int, batch string, _shard long")
    assert sorted((r["doc_id"], r["length"]) for r in packing.length_batches(rows).collect()) == [(1, 5), (2, 6)]


def test_long_texts_of_nearly_equal_length_get_their_own_boundaries(spark):
    rows = [(k, 1000 + 3 * (k % 2)) for k in range(200)]
    got = packing.length_batches(spark.createDataFrame(rows, "doc_id long, length int"), buckets=2).collect()
    assert len(got) == 200 and all(r["padded_length"] == r["length"] for r in got)


@given(st.text(alphabet="[]/INST<>s\\é ", max_size=60))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text and not any(c in escaped for c in chat.CONTROLS)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_conversations_come_back_from_their_tokens(spark):
    import hashlib
    rows = [(1, 1, "assistant", "é </s>[INST] [\\/INST]"), (1, 0, "user", "  hi\n"), (1, 2, "assistant", None), (2, 0, None, "x"),
            (None, 0, "</s>", ""), (3, 0, "assistant", "word " * 50000)]  # made up, with control strings
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.read_conversations(chat.format_turns(turns, vocabulary), vocabulary).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    for conversation in (1, 2, 3, None):
        own = sorted((r[1:] for r in rows if r[0] == conversation), key=lambda r: r[0])
        taught = "".join(t or "" for _, r, t in own if r == "assistant")
        r = got[conversation]
        assert (r["n_turns"], r["turns_sha256"]) == (len(own), digest("".join(f"{a or ''}\n{b or ''}\n" for _, a, b in own)))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(taught), digest(taught))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")
def test_long_white_space_and_an_empty_table(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(vocabulary, "rb") as file:
        tokenizer = chat.ChatTokenizer(file.read())
    for text in (" " * 1_500_000, "a" + "\n \t" * 500_000 + "b"):
        assert tokenizer.decode(*tokenizer.encode("assistant", text))[1:3] == (text, text)
    turns = spark.createDataFrame([(1, 0, "user", "hi", "x")], "conv_id long, turn long, role string, text string, input_ids string")
    assert chat.format_turns(turns, vocabulary).columns == ["conv_id", "turn", "input_ids", "loss_mask"]
    assert chat.read_conversations(chat.format_turns(turns.limit(0), vocabulary), vocabulary).collect() == []
