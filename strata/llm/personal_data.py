"""Personal data in texts: anchors from an Aho-Corasick automaton, expanded by small parsers.

One pass of the automaton over a text finds the few places where personal data
can start: at-signs, URL schemes, plus signs and digits that belong together,
and words such as "password". At each anchor a parser for its kind looks left
and right for the exact boundaries and checks the value. Text without anchors
costs the pass of the automaton only.
"""

from __future__ import annotations

import re
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import table_path

#: Kinds in the order in which spans are listed. The first four have one fixed pattern each.
KINDS = ("email", "ip", "card", "phone", "url", "account")
PATTERN_KINDS = KINDS[:4]

#: Words that announce a secret or an account number.
CUES = ("token", "password", "passwd", "secret", "api_key", "api-key", "apikey", "account", "iban", "ssn", "passport")

_SPANS = "array<struct<kind:string,start:int,end:int>>"
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SCHEME = _LOCAL_PART - frozenset("_%")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADDRESS = re.compile(r"""(?:[^\s/?#@"'<>]+(@))?[A-Za-z0-9.-]+(?::[0-9]+)?([^\s"'<>]*)""")
#: Parts of a path or query that name a person or carry a credential.
_PERSONAL_PART = re.compile(r"(?i)/~\w|/(?:users?|profiles?|people|members?)/\w|[?&;](?:user|name|e?mail|phone|token|key|session|sid)=[^&;]")
_VALUE = re.compile(r"""(?i)(?:[ _-](?:number|no|nr|id)\.?)?["']?[ \t]{0,3}[:=#][ \t]{0,3}["']?([A-Z0-9_./+=-]{6,})""")
_IBAN = re.compile(r"[ \t:=#]{0,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")


class Anchor(NamedTuple):
    """What an anchor string announces, and how many characters it has."""

    kind: str
    size: int


@cache
def _automaton() -> ahocorasick.Automaton:
    found: dict[str, list[Anchor]] = {"@": [Anchor("email", 1)], "://": [Anchor("url", 3)]}
    digits = "0123456789"
    for a in digits:
        found["+" + a] = [Anchor("phone", 2)]
        for b in digits:
            found[f"{a}.{b}"] = [Anchor("ip", 3)]
            for gap in ("", " ", "-"):
                found[a + gap + b] = [Anchor("card", len(gap) + 2)]
    for cue in CUES:
        for written in {cue, cue.capitalize(), cue.upper()}:
            found[written] = [Anchor("iban" if cue == "iban" else "account", len(cue))]
    automaton = ahocorasick.Automaton()
    for text, anchors in found.items():
        automaton.add_word(text, anchors[0])
    automaton.make_automaton()
    return automaton


def _left(text: str, end: int, least: int, allowed: frozenset) -> int:
    """Start of the run of ``allowed`` characters that ends before ``end``, not before ``least``."""
    while end > least and text[end - 1] in allowed:
        end -= 1
    return end


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(int(d) for d in digits[::-2]) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Whether the check digits of an account number in IBAN form are right."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _email(text: str, at: int, least: int) -> tuple[int, int, bool] | None:
    start, domain = _left(text, at, least, _LOCAL_PART), _DOMAIN.match(text, at + 1)
    return (start, domain.end(), True) if start < at and domain else None


def _ip(text: str, at: int, least: int) -> tuple[int, int, bool] | None:
    match = _IP.match(text, _left(text, at + 1, least, frozenset("0123456789")))
    if not match:
        return None
    parts = [p.lstrip("0") for p in match[0].split(".")]
    return *match.span(), all(len(p) < 4 and int(p or 0) < 256 for p in parts)


def _card(text: str, at: int, least: int) -> tuple[int, int, bool] | None:
    match = _CARD.match(text, at)
    digits = match[0].replace(" ", "").replace("-", "") if match.end() - at < 40 else ""
    return *match.span(), 16 <= len(digits) <= 19 and passes_luhn(digits)


def _phone(text: str, at: int, least: int) -> tuple[int, int, bool] | None:
    match = _PHONE.match(text, at)
    return (*match.span(), 8 <= sum(map(match[0].count, "0123456789")) <= 15) if match else None


def _url(text: str, at: int, least: int) -> tuple[int, int, bool] | None:
    start, rest = _left(text, at, least, _SCHEME), _ADDRESS.match(text, at + 3)
    if start == at or not rest:
        return None
    return start, rest.end(), bool(rest[1] or _PERSONAL_PART.search(rest[2]))


def _account(text: str, at: int, size: int) -> tuple[int, int, bool] | None:
    match = None if at and text[at - 1].isalnum() else _VALUE.match(text, at + size)
    return (*match.span(1), any(c in "0123456789" for c in match[1])) if match else None


def _iban(text: str, at: int, size: int) -> tuple[int, int, bool] | None:
    match = None if at and text[at - 1].isalnum() else _IBAN.match(text, at + size)
    if not match:
        return None
    value = match[1]
    while " " in value and not passes_mod97(value.replace(" ", "")):  # the next word may be in capitals too
        value = value.rpartition(" ")[0]
    return match.start(1), match.start(1) + len(value), len(value) > 14 and passes_mod97(value.replace(" ", ""))


_PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "url": _url}


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in a text, by kind as in ``KINDS``, then by start.

    Positions count code points, the end is exclusive. Spans of one kind never
    overlap. A candidate with a wrong value (a card number with a wrong check
    digit, say) is passed over as a whole.
    """
    found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)
    for last, (kind, size) in _automaton().iter(text):
        at = last + 1 - size
        listed = "account" if kind == "iban" else kind
        if at < free[listed]:
            continue
        if listed == "account":
            span = _iban(text, at, size) if kind == "iban" else _account(text, at, size)
        else:
            span = _PARSERS[kind](text, at, free[kind])
        if span:
            start, free[listed], valid = span
            if valid:
                found[listed].append((listed, start, free[listed]))
    return [span for kind in KINDS for span in found[kind]]


def mask(text: str) -> str:
    """The text with ``[kind]`` in place of its personal data; spans that overlap become one."""
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in find_spans(text)):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_spans(text: Column) -> Column:
    """All personal data in a text column as an array of (kind, start, end); a null text has none."""
    @F.arrow_udf(_SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "")] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))
    return spans(text)


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, personal data in ``text`` replaced by its kind; null texts stay null."""
    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([mask(t.as_py()) if t.is_valid else None for t in texts], pa.string())
    return docs.withColumn("text", masked("text"))


def span_report(docs: DataFrame) -> DataFrame:
    """One row per document with the number and places of personal data in its whole text.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the spans
    of these four kinds) and spans (all kinds). Spans are written as
    ``kind:start:end`` and joined by commas. A null text counts as empty.
    Repeated rows are reported each; other columns are ignored; an empty table
    gives an empty result.
    """
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    found = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))
    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in PATTERN_KINDS),
                        F.sha2(listed(of(*PATTERN_KINDS)), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of all documents."""
    return span_report(spark.read.parquet(table_path(root, "documents")))
