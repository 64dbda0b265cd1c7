"""Record splitter, mailbox trees, sections and external tables on made-up texts and files."""

import csv
import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.plans import clouds, text
from strata.sources.text import parse_song_lines, split_record
from tests.support import duck



@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text('a",\\ é', min_size=1, max_size=12), min_size=40, max_size=40))
def test_records_split_like_a_csv_reader(spark, lines):
    from pyspark.sql import functions as F
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).select(
        split_record(F.col("line"))).collect()]
    assert got == [next(csv.reader([x])) for x in lines]


@pytest.mark.parametrize("inside", ["a" * 1_000_000, '""' * 500_000, "," * 1_000_000])
def test_a_very_long_quoted_field_is_read(spark, inside):
    line = f't1,"{inside}",Ann,12.5,1990'
    row = parse_song_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert row["title"] == inside.replace('""', '"') and (row["artist"], row["duration"], row["year"]) == ("Ann", 12.5, 1990)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_song_catalogue_matches_a_csv_reader(spark, data_root, tmp_path, size):
    want, skipped = [], 0
    for line in duck("SELECT line FROM song_lines", f"{data_root}/{size}")["line"]:
        f = next(csv.reader([line])) if line else [""]
        try:
            duration = float(f[3]) if len(f) > 3 and f[3].strip() not in ("NaN", "n/a") else None
        except ValueError:
            duration = None
        if duration is None or not f[2].strip(" "):
            skipped += 1
            continue
        year = int(f[4]) if len(f) > 4 and f[4].strip().isdigit() else 0
        want.append((f[0], f[1], f[2].strip(" "), duration, year or None))
    for _ in range(2):  # the second load replaces the table
        got = text.song_catalogue_load(spark, f"{data_root}/{size}")
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    text.song_catalogue_load(spark, f"{data_root}/{size}", output=f"{tmp_path}/skipped")
    assert sum(int(r[0].split()[-1]) for r in spark.read.text(f"{tmp_path}/skipped").collect()) == skipped


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_cloud_features_match_a_plain_reading(spark, data_root, tmp_path, size):
    root, want = f"{data_root}/{size}", {}
    files = dict(duck("SELECT path, raw FROM cloud_files", root).itertuples(index=False, name=None))
    for path, label, first, last in duck("SELECT DISTINCT path, label, first_line, last_line FROM cloud_sections", root).itertuples(index=False):
        lines = files.get(path, "").replace("\r\n", "\n").split("\n")
        for number in range(max(first, 1), min(last, len(lines)) + 1):
            parts = lines[number - 1].split()
            if len(parts) == 10 and "?" not in parts:
                want[path, label, number] = [float(x) for x in parts]
    got = clouds.cloud_feature_table(spark, root, f"{tmp_path}/csv").collect()
    assert {(r["path"], r["label"], r["line_no"]): list(r)[3:13] for r in got} == want and len(got) == len(want) > 100
    for r in got:
        assert (r["log_entropy"] is None) == (r["entropy"] <= 0) and r["ir_range"] == r["ir_max"] - r["ir_min"]
    assert spark.read.option("header", True).csv(f"{tmp_path}/csv").count() == len(got)


def test_cloud_classifier_keeps_its_laws(spark, data_root, tmp_path):
    rows = clouds.cloud_type_classifier(spark, f"{data_root}/sf0.01", output=f"{tmp_path}/m").toPandas()
    assert rows["probability"].between(0, 1).all() and ((rows["probability"] > 0.5) == (rows["predicted"] == 1)).all()
    accuracy = (rows["label"] == rows["predicted"]).mean()
    assert accuracy > rows["label"].value_counts(normalize=True).max()
    report = spark.read.option("header", True).csv(f"{tmp_path}/m/scores").first()
    assert abs(float(report["accuracy"]) - accuracy) < 1e-9 and 0.5 < float(report["auc"]) <= 1


def test_smoothing_covers_every_day_of_every_district(spark, data_root):
    from strata.plans import incidents
    from tests.support import assert_frames_match
    got = incidents.district_daily_smoothing(spark, f"{data_root}/sf0.001")
    assert_frames_match(got, duck(incidents.DISTRICT_DAILY_SMOOTHING_SQL, f"{data_root}/sf0.001"), 1e-9, 1e-9)
    assert isinstance(got.first()["day"], dt.date)
