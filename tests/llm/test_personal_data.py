"""Personal data: spans against plain patterns on made-up texts. All names, numbers and secrets here are invented."""

import hashlib
import re

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from strata.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                    or (kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)) or (kind == "phone" and 8 <= len(digits) <= 15)):
                yield kind, *m.span()


PIECES = ["a", "é", "@", "@", ".", "..", "-", " ", "  ", "+", "(", "1", "12", "255", "256", "007", "8.1.6.2", "b.c", "x@y.de",
          "4111 1111 1111 1111", "4111-1111-1111-1112", "5105105105105100", "+1 (499) 555-6503", "://", "token", "=", "\n", "😀"]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
@example("a@b@c.de.@x.y@z.w")
@example("1.2.3.4.5.6.7.8.9")
def test_pattern_kinds_match_plain_patterns(text):
    got = [s for s in personal_data.find_spans(text) if s[0] in PLAIN]
    assert got == list(plain_spans(text))


@pytest.mark.parametrize("text, kind, value", [
    ('my token = "1eb9c654e721b4f812088970"', "account", "1eb9c654e721b4f812088970"),
    ("Account no.: 12345678, thanks", "account", "12345678"),
    ("IBAN DE89 3704 0044 0532 0130 00 OK", "account", "DE89 3704 0044 0532 0130 00"),
    ("see https://ann:pw1@shop.example/x now", "url", "https://ann:pw1@shop.example/x"),
    ("at http://site.example/users/ann?x=1", "url", "http://site.example/users/ann?x=1"),
])
def test_cues_and_schemes_expand_to_the_value(text, kind, value):
    assert [(k, text[a:b]) for k, a, b in personal_data.find_spans(text) if k == kind] == [(kind, value)]


@pytest.mark.parametrize("text", [
    "", "the secretary: someone123", "a token of thanks", "http://site.example/news/today", "IBAN DE89 3704 0044 0532 0130 01",
    "password: unknown", "tokens = many", "://x"])
def test_ordinary_text_holds_nothing(text):
    assert personal_data.find_spans(text) == []


@pytest.mark.parametrize("piece", ["1", "1.", "1 ", "a", "@", "a@", "+1", "+1 ", "://", "a://a", "token=", "iban ", "x@y."])
def test_long_monotonous_texts_take_linear_time(piece):
    personal_data.find_spans(piece * 300_000)


def test_report_and_masked_texts(spark):
    rows = [(1, "é x@y.de 1.2.3.4", 7), (1, "é x@y.de 1.2.3.4", 7), (2, None, 7), (None, "", 7), (3, "token: abc123 " * 2, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = sorted(map(tuple, personal_data.span_report(docs).collect()), key=repr)
    sha = {t: hashlib.sha256(t.encode()).hexdigest() for t in ("", "email:2:8,ip:9:16")}
    first = (1, 1, 1, 0, 0, sha["email:2:8,ip:9:16"], "email:2:8,ip:9:16")
    assert got == [first, first, (2, 0, 0, 0, 0, sha[""], ""), (3, 0, 0, 0, 0, sha[""], "account:7:13,account:21:27"),
                   (None, 0, 0, 0, 0, sha[""], "")]
    masked = personal_data.without_personal_data(docs)
    assert masked.columns == docs.columns
    assert [r["text"] for r in masked.orderBy("doc_id").collect()] == [
        "", "é [email] [ip]", "é [email] [ip]", None, "token: [account] token: [account] "]
    assert personal_data.span_report(docs.limit(0)).collect() == []
