"""Page filter and archives on small made-up pages."""

import gzip
import hashlib
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import reputation, warc
from strata.session import shared_dir

RULES = (reputation.UrlRule("net", "/", "block"), reputation.UrlRule("example.net", "/en/", "allow"))


def test_rules_fit_subdomains_and_the_longest_wins(spark):
    urls = {1: "http://A.Example.NET/en/x?q#f", 2: "https://example.net/de/", 3: "http://notexample.net/en/", 4: "http://example.net",
            5: "no url", 6: None, 7: "http://x.org/a?u=http://b.net/", 8: "", 9: "http://b.net#/en/"}
    pages = spark.createDataFrame([(k, u, "x") for k, u in urls.items()], "page_id long, url string, host string")
    none = spark.createDataFrame([], "url string, bad int")
    got = {r["page_id"]: r for r in reputation.filter_urls(pages, none, RULES).collect()}
    assert {k: (r["host"], r["path"], r["rule"], r["verdict"]) for k, r in got.items()} == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("example.net", "/de/", "net/", "block"),
        3: ("notexample.net", "/en/", "net/", "block"), 4: ("example.net", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("", "", None, "allow"), 7: ("x.org", "/a", None, "allow"), 8: ("", "", None, "allow"), 9: ("b.net", "", None, "allow")}


def test_bad_hosts_are_blocked_and_small_samples_are_shrunk(spark):
    rng = random.Random(1)
    outcomes = [(f"http://{h}/", int(rng.random() < p)) for h, p, n in
                [("bad.a.com", 0.95, 200), ("good.b.com", 0.02, 400), ("fine.c.co.uk", 0.05, 300)] for _ in range(n)]
    outcomes += [("http://new.b.com/", 1), ("http://x.b.com/", None), (None, 1)]
    pages = [(1, "http://bad.a.com/x"), (2, "http://good.b.com/x"), (3, "http://new.b.com/x"), (4, "http://unseen.org/")]
    got = reputation.filter_urls(spark.createDataFrame(pages, "page_id long, url string"),
                                 spark.createDataFrame(outcomes, "url string, bad int")).collect()
    got = {r["page_id"]: r for r in got}
    assert [got[k]["verdict"] for k in (1, 2, 3, 4)] == ["block", "allow", "allow", "allow"]
    assert got[2]["bad_share"] < got[3]["bad_share"] < 0.9


def test_one_bad_host_stands_out_among_thousands(spark):
    # Made-up outcomes: 4,000 hosts of one domain with 5 bad pages of 100 each, one with 100 of 100, one with 2 of 2.
    ordinary = spark.range(400_000).selectExpr("concat('h', id % 4000, '.a.com') AS host", "int(id DIV 4000 < 5) AS bad")
    others = spark.createDataFrame([("bad.a.com", 1)] * 100 + [("new.a.com", 1)] * 2, "host string, bad int")
    got = {r["name"]: r for r in reputation.host_reputation(ordinary.unionByName(others)).where("level = 'host'").collect()}
    assert got["bad.a.com"]["lower_bound"] > 0.9
    assert got["new.a.com"]["lower_bound"] < 0.5
    assert max(r["bad_share"] for name, r in got.items() if name.startswith("h")) < 0.1


def _log_beta(a, b):
    return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)


def _plain_level(children, parents):
    """(mean, deviation) of the bad share of each child: best prior of the grid, then the posterior density summed up."""
    def parts(n, k, share, strength):
        a, b = strength * share, strength * (1 - share)
        return _log_beta(k + a, n - k + b) - _log_beta(a, b), _log_beta(k + 1, n - k + 1)

    def fit(prior):
        found = 0.0
        for n, k, parent in children.values():
            ordinary, outlier = parts(n, k, parents[parent][0], prior[0])
            found += np.logaddexp(math.log1p(-prior[1]) + ordinary, math.log(prior[1]) + outlier)
        return found

    strength, rate = max(itertools.product(reputation.STRENGTHS, reputation.OUTLIERS), key=fit)
    p = (np.arange(200_000) + 0.5) / 200_000
    out = {}
    for name, (n, k, parent) in children.items():
        a, b = strength * parents[parent][0], strength * (1 - parents[parent][0])
        prior = (1 - rate) * np.exp((a - 1) * np.log(p) + (b - 1) * np.log1p(-p) - _log_beta(a, b)) + rate
        weight = prior * np.exp(k * np.log(p) + (n - k) * np.log1p(-p))
        mean = (weight * p).sum() / weight.sum()
        out[name] = mean, math.sqrt((weight * (p - mean) ** 2).sum() / weight.sum())
    return out


def test_posteriors_match_summed_densities(spark):
    hosts = {"a.x.com": (40, 4), "b.x.com": (30, 30), "a.y.com": (25, 2), "y.com": (12, 3), "z.org": (20, 5), "w.z.org": (9, 2)}
    rows = [(h, int(i < k)) for h, (n, k) in hosts.items() for i in range(n)]
    got = {(r["level"], r["name"]): r for r in reputation.host_reputation(spark.createDataFrame(rows, "host string, bad int"), doubt=2.0).collect()}

    def level(name, parent):
        found = {}
        for h, (n, k) in hosts.items():
            old = found.get(name(h), (0, 0))
            found[name(h)] = old[0] + n, old[1] + k, parent(h)
        return found

    domain, suffix = (lambda h: ".".join(h.split(".")[-2:])), (lambda h: h.split(".")[-1])
    total, bad = sum(n for n, _ in hosts.values()), sum(k for _, k in hosts.values())
    above = {"": ((bad + 0.5) / (total + 1), None)}
    for name, own, parent in (("suffix", suffix, lambda h: ""), ("domain", domain, suffix), ("host", lambda h: h, domain)):
        above = _plain_level(level(own, parent), above)
        for key, (mean, deviation) in above.items():
            r = got[name, key]
            assert r["bad_share"] == pytest.approx(mean, abs=2e-3) and r["lower_bound"] == pytest.approx(mean - 2 * deviation, abs=5e-3)


def test_no_pages_give_no_verdicts_and_no_records(spark):
    pages = spark.createDataFrame([(1, "http://a/", "x", "y")], "page_id long, url string, html string, payload_digest string")
    outcomes = spark.createDataFrame([("http://a/", 1)], "url string, bad int")
    assert reputation.filter_urls(pages.limit(0), outcomes).collect() == []
    for name, rows in (("one", pages), ("none", pages.limit(0))):
        path = f"{shared_dir(spark, 'archives')}/{name}"
        warc.write_archives(rows, path)
        assert [r["page_id"] for r in warc.read_archives(spark, path).collect()] == ([1] if name == "one" else [])


def test_public_suffix_rules_tell_sites_apart(spark):
    rules = ("gov.uk", "*.ck", "!www.ck", "a.gov.uk")
    hosts = ["x.tax.gov.uk", "y.a.gov.uk", "s.t.any.ck", "s.www.ck", "s.t.com", "gov.uk", ""]
    host = F.col("host")
    got = spark.createDataFrame([(h,) for h in hosts], "host string").select(
        "host", reputation.public_suffix(host, rules), reputation.registered_domain(host, rules)).collect()
    assert [tuple(r)[1:] for r in got] == [("gov.uk", "tax.gov.uk"), ("a.gov.uk", "y.a.gov.uk"), ("any.ck", "t.any.ck"),
                                           ("ck", "www.ck"), ("com", "t.com"), ("gov.uk", "gov.uk"), ("", "")]


def test_pages_come_back_from_the_archives(spark):
    long, other = "<p>é</p>" * 40, "x" * 5_000_000
    rows = [(5, "http://a/ b\r\n", long), (3, "http://b/", long), (3, "http://b/", long), (9, None, long), (1, "u", "short"), (2, "u", "short"),
            (4, "u", ""), (6, "u", None), (None, "u", other), (7, "u", other)]
    path = f"{shared_dir(spark, 'archives')}/warc"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), path)
    got = warc.read_archives(spark, path).collect()
    payload = lambda r: (r[2] or "").encode()
    assert sorted((str(r["page_id"]), r["payload_bytes"], r["payload_digest"]) for r in got) == sorted(
        (str(r[0]), len(payload(r)), hashlib.sha256(payload(r)).hexdigest()) for r in rows)
    assert sorted((str(r["page_id"]), r["record_type"], r["refers_to"]) for r in got if r["payload_bytes"] >= 100) == [
        ("3", "response", None), ("3", "revisit", 3), ("5", "revisit", 3), ("7", "response", None), ("9", "revisit", 3), ("None", "revisit", 7)]
    assert all(r["record_type"] == "response" for r in got if r["payload_bytes"] < 100)


def test_other_tools_can_read_a_member_and_damage_is_found():
    html = b"<p>text</p>"
    packed = warc.record(1, "http://a/", html, len(html), hashlib.sha256(html).hexdigest(), None, "2024-01-01T00:00:00Z")
    both = packed + warc.EMPTY_MEMBER + packed
    assert gzip.decompress(both).count(html) == 2 and len(list(warc.members(both, step=7))) == 2
    with pytest.raises(ValueError):
        list(warc.members(packed[:-3]))
    with pytest.raises(ValueError):
        warc.parse_record(gzip.decompress(packed)[:-1])
