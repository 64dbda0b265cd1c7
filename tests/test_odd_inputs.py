"""Parsers and operators on small made-up rows that the stored tables don't hold."""

import pytest
from pyspark.sql import functions as F

from strata.functions.columns import padded_code, parse_grouped_number
from strata.operators.sampling import poisson_count
from strata.plans.trades import FEATURES, checkpoint_features
from strata.sources.text import parse_song_lines


def values(df, column):
    return [r[0] for r in df.select(column).collect()]


def test_codes_are_padded_but_never_cut(spark):
    rows = spark.createDataFrame([("41A",), ("12345",), (None,), (" 7 ",)], "c string")
    assert values(rows, padded_code("c")) == ["041A", "12345", None, "0007"]


def test_only_finite_numbers_are_prices(spark):
    rows = spark.createDataFrame([("1,234.50",), ("NaN",), ("Infinity",), ("",), (None,)], "c string")
    assert values(rows, parse_grouped_number("c")) == [1234.5, None, None, None, None]


def test_song_lines_with_doubled_quotes_and_backslashes(spark):
    lines = ['t1,"He said ""hi"", ok",Ann,12.5,1990', '"t2","a\\",Bob,7,0']
    got = parse_song_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert [(r["artist"], r["duration"]) for r in got.collect()] == [("Ann", 12.5), ("Bob", 7.0)]


def test_a_missing_checkpoint_is_filled_from_what_earlier_bars_saw(spark):
    bars = [(t, b, float(b)) for t, own in ((1, [9, 10, 21, 22]), (2, [9, 10, 11, 21, 30, 31])) for b in own]
    rows = spark.createDataFrame(bars, "trade_id long, bar_num int, profit double").select(
        "*", F.lit("2010-01-01").cast("timestamp_ntz").alias("time_stamp"), F.lit("long").alias("direction"),
        *[F.lit(1.0).alias(c) for c in FEATURES])
    got = {(r["trade_id"], r["bar_num"]): r["checkpoint_profit"] for r in checkpoint_features(rows).collect()}
    assert got == {(2, 11): 10.0, (2, 21): 10.0, (2, 30): 10.0, (2, 31): 30.0}


def test_high_sampling_rates_are_not_cut_off(spark):
    rows = spark.range(2000).select(((F.col("id") + 0.5) / 2000).alias("u"))
    assert abs(rows.agg(F.avg(poisson_count(F.lit(200.0), F.col("u")))).first()[0] - 200) < 1
