"""Reports, exports, tables and models that jobs write besides the rows they return."""

import csv
import glob

import pytest
from pyspark.sql import functions as F
from strata.plans import incidents, prices, text, trades, vectors
from strata.sources.tables import read_table


@pytest.fixture
def root(data_root):
    return f"{data_root}/sf0.01"


def lines(folder):
    """Lines of all part files below a folder, in the order of their names."""
    return [x.rstrip("\n") for f in sorted(glob.glob(f"{folder}/**/part-*", recursive=True)) for x in open(f, encoding="utf-8")]


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def test_month_report(spark, root, tmp_path):
    got = incidents.monthly_incident_seasonality(spark, root, output=f"{tmp_path}/r").orderBy("month").collect()
    assert lines(f"{tmp_path}/r") == [f"{r['month']} {r['avg_incidents']}" for r in got]


def test_hotspot_report(spark, root, tmp_path):
    got = incidents.recent_block_hotspots(spark, root, output=f"{tmp_path}/r").orderBy("rank").collect()
    assert lines(f"{tmp_path}/r") == [f"{r['rank']}. {r['block']}: {r['incidents']}" for r in got]


def test_arrest_profile_has_one_sorted_file_per_grain(spark, root, tmp_path):
    got = incidents.arrest_time_profile(spark, root, output=f"{tmp_path}/r").orderBy("bucket").collect()
    for grain in ("hour", "weekday", "month"):
        assert len(glob.glob(f"{tmp_path}/r/grain={grain}/part-*")) == 1
        assert lines(f"{tmp_path}/r/grain={grain}")[1:] == [f"{r['bucket']},{r['arrests']}" for r in got if r["grain"] == grain]


def test_correlation_report_is_sorted(spark, root, tmp_path):
    n = incidents.beat_yearly_correlation(spark, root, output=f"{tmp_path}/r").count()
    values = [x.split()[2] for x in lines(f"{tmp_path}/r")]
    known = [float(v) for v in values if v != "-"]
    assert len(values) == n and known == sorted(known, reverse=True) and values[:len(known)].count("-") == 0


def test_incident_table_ignores_order_and_repeats_of_batches(spark, root, tmp_path):
    raw = read_table(spark, root, "incidents")
    want = rows(incidents.typed_current_incidents(raw))
    parts = [raw.where(F.pmod(F.xxhash64("incident_id", "updated_on"), F.lit(3)) == k) for k in range(3)]
    for k, order in enumerate(([0, 1, 2], [2, 0, 1, 0, 2])):
        for part in order:
            incidents.upsert_incidents(parts[part], f"{tmp_path}/{k}")
        assert rows(incidents.stored_incidents(spark, f"{tmp_path}/{k}")) == want


def test_quarantine_splits_all_rows(spark, root, tmp_path):
    failing = incidents.incident_parse_quarantine(spark, root, output=f"{tmp_path}/q")
    stored = spark.read.parquet(f"{tmp_path}/q/rows")
    assert stored.count() == read_table(spark, root, "incidents").count()
    assert stored.where("accepted = (reason IS NOT NULL)").count() == 0
    assert lines(f"{tmp_path}/q/counts") == [f"{r['reason']} {r['count']}" for r in failing.groupBy("reason").count().orderBy("reason").collect()]


def test_index_export_is_in_date_order(spark, root, tmp_path):
    got = prices.index_price_merge(spark, root, output=f"{tmp_path}/r")
    dates = [x.split(",")[0] for x in lines(f"{tmp_path}/r") if not x.startswith("price_date")]
    assert dates == sorted(dates) and len(dates) == got.count()


def test_text_jobs_write_results_and_rejects(spark, root, tmp_path):
    means = text.ngram_substring_means(spark, root, output=f"{tmp_path}/n")
    assert len(lines(f"{tmp_path}/n/means")) == means.count() > 0
    counted = text.reject_counts(text.parse_ngram_lines(read_table(spark, root, "ngram_lines")))
    assert lines(f"{tmp_path}/n/rejects") == [f"{r['reason']} {r['lines']}" for r in counted.orderBy("reason").collect()]

    longest = text.artist_longest_duration(spark, root, output=f"{tmp_path}/a")
    written = {a: float(d) for a, d in csv.reader(lines(f"{tmp_path}/a/durations"), escapechar="\\")}
    assert written == {r["artist"]: r["max_duration"] for r in longest.collect()}
    rejects = text.song_line_rejects(spark, root, output=f"{tmp_path}/s").orderBy("reason").collect()
    assert lines(f"{tmp_path}/a/rejects") == [f"{r['reason']} {r['lines']}" for r in rejects]
    assert spark.read.parquet(f"{tmp_path}/s").count() == sum(r["lines"] for r in rejects)


def test_grid_search_reports_the_refit(spark, data_root, tmp_path):
    chosen = vectors.embedding_grid_search(spark, f"{data_root}/sf0.001", output=f"{tmp_path}/g").where("chosen").collect()
    (line,) = lines(f"{tmp_path}/g")
    assert len(chosen) == 1 and line.startswith(f"c {chosen[0]['c']} test_accuracy ") and 0 <= float(line.split()[-1]) <= 1


def test_backtest_report(spark, root, tmp_path):
    folds = trades.trade_walk_forward_backtest(spark, root, output=f"{tmp_path}/b").count()
    found = lines(f"{tmp_path}/b")
    assert len(found) == folds + 1 and found[-1].startswith("overall mean_r2 ")
