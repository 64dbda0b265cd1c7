import csv
import math
import re

import pytest
from strata.plans import text as tx
from tests.support import assert_frames_match, duck

ORACLE_CASES = [
    (tx.ngram_substring_means, tx.NGRAM_SUBSTRING_MEANS_SQL),
    (tx.longest_ngram_word, tx.LONGEST_NGRAM_WORD_SQL),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_duckdb_sql(spark, data_root, size, query, sql):
    root = f"{data_root}/{size}"
    assert_frames_match(query(spark, root), duck(sql, root), rel=1e-9, abs_=1e-9)


_DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def _python_songs(lines):
    """Brute-force reading of the song lines with Python's csv module."""
    best, reasons = {}, {}
    for line in lines:
        fields = next(csv.reader([line])) if line else [""]
        if line == "track_id,title,artist_name,duration,year":
            reason = "header"
        elif len(fields) < 4:
            reason = "short"
        elif fields[2].strip(" ") == "":
            reason = "empty_artist"
        elif not _DECIMAL.match(fields[3].strip(" ")) or not math.isfinite(float(fields[3])):
            reason = "bad_duration"
        else:
            reason = None
        if reason:
            reasons[reason] = reasons.get(reason, 0) + 1
        else:
            a, d = fields[2].strip(" "), float(fields[3])
            best[a] = max(best.get(a, d), d)
    return best, reasons


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_songs_match_python_csv(spark, data_root, size):
    root = f"{data_root}/{size}"
    lines = list(duck("SELECT line FROM song_lines", root)["line"])
    best, reasons = _python_songs(lines)
    assert dict(tx.artist_longest_duration(spark, root).collect()) == best
    assert dict(tx.song_line_rejects(spark, root).collect()) == reasons


def _python_ngram_rejects(lines):
    """Brute-force reasons for n-gram lines, split on white space like str.split()."""
    out = {}
    for line in lines:
        f = line.lower().split()
        if len(f) < 4:
            r = "short"
        elif not f[-3].isascii() or not f[-3].isdigit():
            r = "bad_year"
        elif not (v := f[-1].replace('"', "")).isascii() or not v.isdigit():
            r = "bad_volumes"
        else:
            continue
        out[r] = out.get(r, 0) + 1
    return out


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_ngram_reject_counts_match_python(spark, data_root, size):
    from strata.sources.tables import read_table
    from strata.sources.text import parse_ngram_lines
    root = f"{data_root}/{size}"
    parsed = parse_ngram_lines(read_table(spark, root, "ngram_lines"))
    assert parsed.count() == duck("SELECT count(*) AS n FROM ngram_lines", root)["n"][0]
    got = dict(tx.reject_counts(parsed).collect())
    assert got == _python_ngram_rejects(list(duck("SELECT line FROM ngram_lines", root)["line"]))
