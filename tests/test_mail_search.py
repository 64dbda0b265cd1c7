"""Word index, search and influence of mail addresses."""

import numpy as np
import pytest

from strata.operators.graph import influence
from strata.plans import mail_search
from tests.support import assert_frames_match, duck


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_search_matches_sql(spark, data_root, tables):
    root = f"{data_root}/{tables}"
    assert_frames_match(mail_search.mail_search(spark, root), duck(mail_search.MAIL_SEARCH_SQL, root))


def test_search_ignores_case_order_repeats_and_punctuation(spark, tmp_path):
    rows = [("a", "Gas, gas; ÉTÉ"), ("b", "gasoline"), ("c", ""), ("d", "été price"), ("e", "gas")]  # made-up mails
    mail_search.write_word_index(spark.createDataFrame(rows, "row_key string, body string"), str(tmp_path / "index"))
    found = [[tuple(r) for r in mail_search.search_index(spark, str(tmp_path / "index"), words).orderBy("position").collect()]
             for words in (["gas", "été"], ["Été!", "GAS", "gas"])]
    assert found[0] == found[1] and [r[:3] for r in found[0]] == [(1, "a", 2), (2, "d", 1), (3, "e", 1)]
    assert found[0][0][3] == pytest.approx((2 + np.log(2)) * np.log(5 / 2), abs=1e-6)
    assert mail_search.search_index(spark, str(tmp_path / "index"), ["absent"]).collect() == []


def solved(edges, damping=0.85):
    """Influence from the linear equations as they are stated."""
    names = sorted({v for a, b, _ in edges for v in (a, b)})
    n, place = len(names), {v: i for i, v in enumerate(names)}
    passed = np.zeros((n, n))
    for a, b, weight in edges:
        passed[place[b], place[a]] += weight
    total = passed.sum(axis=0)
    passed = np.where(total > 0, passed / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - damping * passed, np.full(n, (1 - damping) / n))))


@pytest.mark.parametrize("edges", [
    [("hub", f"v{i}", 1) for i in range(9)] + [(f"v{i}", "hub", 2) for i in range(9)],
    [("a", "a", 3), ("a", "b", 1), ("c", "b", 5), ("b", "d", 1)]])
def test_influence_solves_its_equations(spark, edges):
    got = {r[0]: r[1] for r in influence(spark.createDataFrame(edges, "src string, dst string, weight long"), 0.4).collect()}
    assert got == pytest.approx(solved(edges, 0.4), rel=5e-4) and sum(got.values()) == pytest.approx(1)
