"""Generic operators on small rows built here, with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import partitions, raster, tables
from strata.operators.aggregates import two_level_aggregate
from strata.operators.series import convolve_series, global_row_number
from strata.plans.trades import month_folds
from strata.sources import delimited


def test_sum_and_summary(spark):
    df = spark.range(1, 21).withColumnRenamed("id", "v")
    row = tables.summarize(df, ["v"]).first()
    assert row["rows"] == 20 and row["sum_v"] == 210 and row["max_v"] == 20 and row["mean_v"] == 10.5


def test_sum_of_bucket_maxima(spark):
    df = spark.range(1, 31).select(F.lit(1).alias("k"), F.col("id").cast("double").alias("v"))
    row = two_level_aggregate(df, ["k"], F.floor((F.col("v") - 1) / 6), "v").first()
    assert row["sum_of_max"] == 6 + 12 + 18 + 24 + 30 and row["buckets"] == 5
    assert row["max_of_sum"] == sum(range(25, 31))


def test_series_convolution_modes(spark):
    df = spark.createDataFrame([(0, i, float(v)) for i, v in enumerate([1, 5, 2, 4])], "k int, i int, x double")
    full = {r["i"]: r["x"] for r in convolve_series(df, ["k"], "i", "x", [2, 3, 1]).collect()}
    assert [full[i] for i in range(6)] == [2, 13, 20, 19, 14, 4]
    valid = {r["i"]: r["x"] for r in convolve_series(df, ["k"], "i", "x", [2, 3, 1]).where("terms = 3").collect()}
    assert [valid[i] for i in sorted(valid)] == [20, 19]


def test_array_reductions(spark):
    df = spark.createDataFrame([([1.0, 1.0, 1.0],), ([1.0, 1.0, 1.0],)], "a array<double>")
    per_row = [r[0] for r in df.select(raster.reduce_array(F.col("a"))).collect()]
    assert per_row == [3.0, 3.0]
    per_pos = df.select(F.posexplode("a")).groupBy("pos").agg(F.sum("col")).orderBy("pos").collect()
    assert [r[1] for r in per_pos] == [2.0, 2.0, 2.0] and sum(per_row) == 6.0
    assert df.select(raster.transform_arrays(F.col("a"), "tile", 2)).first()[0] == [1.0] * 6


def test_month_folds_known_answer(spark):
    months = []
    y, m = 2007, 8
    while (y, m) <= (2015, 2):
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    assert len(months) == 91
    df = spark.createDataFrame([(x,) for x in months], "year_month string")
    folds = month_folds(df).collect()
    tests = sorted(r["year_month"] for r in folds if r["role"] == "test")
    assert len(tests) == 13 and tests[0] == "2008-02" and tests[1] == "2008-09" and tests[-1] == "2015-02"


def test_recode_rules_and_bins(spark):
    df = spark.createDataFrame([("Mlle", 17.0, 0), ("Mr", None, 2), ("", 40.0, 1), (None, 18.0, 0)],
                               "t string, age double, parch int")
    out = df.select(tables.recode(F.col("t"), {"Mlle": "Miss"}, blank="U").alias("t"),
                    tables.classify_by_rules([(F.col("age") < 18, "child"), (F.col("parch") > 0, "parent")],
                                             "other").alias("rule"),
                    tables.bin_values(F.col("age"), [18, 30, 60], ["young", "mid", "old"]).alias("bin")).collect()
    assert [r["t"] for r in out] == ["Miss", "Mr", "U", "U"]
    assert [r["rule"] for r in out] == ["child", "parent", "parent", "other"]
    assert [r["bin"] for r in out] == [None, None, "mid", "young"]


def test_code_filters_and_periods(spark):
    df = spark.createDataFrame([("0112",), ("13",), ("21",), ("7",), ("x1",), (None,), ("25",)], "c string")
    assert sorted(r[0] for r in tables.keep_valid_codes(df, "c", width=4).collect()) == ["0112"]
    assert sorted(r[0] for r in tables.keep_valid_codes(df, "c", between=(1, 25), exclude=(13, 21, 23)).collect()) \
        == ["25", "7"]
    ts = spark.createDataFrame([(dt.datetime(2011, 5, 16),), (dt.datetime(2011, 5, 17),), (dt.datetime(1980, 1, 1),)],
                               "ts timestamp_ntz")
    periods = [("p1", "1989-04-24 00:00:00", "2011-05-16 00:00:00"), ("p2", "2011-05-16 00:00:00", "2019-05-20 00:00:00")]
    assert [r[0] for r in ts.select(tables.label_periods(F.col("ts"), periods)).collect()] == ["p1", "p2", None]


def test_joins_and_positions(spark):
    facts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z")], "id int, code string")
    dim = spark.createDataFrame([("a", "A"), ("b", "B")], "code string, name string")
    assert sorted(tables.enrich(facts, dim, "code", "code").select("id", "name").collect()) == [(1, "A"), (2, "B")]
    assert [r["id"] for r in tables.exclude_seen(facts, dim, ["code"]).collect()] == [3]
    left = spark.createDataFrame([(10,), (30,), (20,)], "x int")
    right = spark.createDataFrame([("c",), ("a",), ("b",)], "y string")
    z = tables.zip_rows(left, right, [F.col("x")], [F.col("y")]).orderBy("x").collect()
    assert [(r["x"], r["y"]) for r in z] == [(10, "a"), (20, "b"), (30, "c")]
    with pytest.raises(Exception, match="differ in length"):
        tables.zip_rows(left, right.where("y <> 'c'"), [F.col("x")], [F.col("y")]).collect()
    seq = global_row_number(spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v")), [F.col("v")], "n")
    assert all(r["n"] == r["v"] + 1 for r in seq.collect())


def test_counts_and_lists(spark):
    df = spark.createDataFrame([("a", "x y x", 2), ("a", "y", 1), ("b", "z", 5)], "k string, t string, v int")
    assert dict(tables.count_by(df, ["k"]).collect()) == {"a": 2, "b": 1}
    tok = dict(tables.token_counts(df, "t").collect())
    assert tok == {"x": 2, "y": 2, "z": 1}
    lists = {r["k"]: r["values"] for r in tables.collect_by(df, ["k"], "v").collect()}
    assert lists == {"a": [1, 2], "b": [5]}
    best = tables.arg_max(df, "t", F.length("t"), F.col("v")).first()
    assert best["t"] == "x y x"
    cc = {r["k"]: (r["big"], r["total"]) for r in
          tables.conditional_counts(df, ["k"], {"big": F.col("v") > 1, "small": F.col("v") <= 1}, "total").collect()}
    assert cc == {"a": (1, 2), "b": (1, 1)}
    dense = {r["k"]: r["series"] for r in tables.dense_counts(df.withColumn("p", F.col("v") % 2), "k", "p").collect()}
    assert dense == {"a": [1.0, 1.0], "b": [0.0, 1.0]}
    with pytest.raises(ValueError):
        tables.feature_ranges(df, ["nope"])
    fr = tables.feature_ranges(df, ["v"]).first()
    assert (fr["min"], fr["max"], fr["midpoint"]) == (1.0, 5.0, 3.0)


def test_scans(spark):
    df = spark.createDataFrame([("k1", "owner-a", "Wed, 6 Feb 2002", "the Schedule"), ("k2", "owner-b", None, "x")],
                               "key string, owner string, date string, body string")
    assert [r[0] for r in tables.scan_rows(df, {"owner": "owner-a"}, {"date": "feb 2002"}).collect()] == ["k1"]
    assert sorted(r[0] for r in tables.scan_rows(df, contains={"date": "feb 2002"}, keep_missing=True).collect()) \
        == ["k1", "k2"]
    cells = tables.scan_cells(df, "key", ["owner", "body"], "schedule").collect()
    assert [(r["key"], r["field"]) for r in cells] == [("k1", "body")]


def test_sampling_operators(spark):
    df = spark.range(0, 20000).withColumn("g", F.when(F.col("id") % 2 == 0, "even").otherwise("odd"))
    a = tables.sample_rows(df, 0.1, 5, key="id")
    assert a.count() == tables.sample_rows(df.repartition(7), 0.1, 5, key="id").count()
    s = tables.sample_by_key(df, "g", {"even": 0.5, "odd": 0.1}, 3, key="id", replace=True)
    counts = dict(s.groupBy("g").count().collect())
    assert abs(counts["even"] - 5000) < 400 and abs(counts["odd"] - 1000) < 200


def test_partition_tools(spark):
    df = spark.range(0, 1000).withColumn("k", F.when(F.col("id") < 300, 0).otherwise(F.col("id") % 50))
    iso = partitions.isolate_hot_keys(df, "k", [0], 4)
    prof = {r["partition"]: r["rows"] for r in partitions.partition_profile(iso).collect()}
    hot_rows = df.where("k = 0").count()
    assert prof[0] == hot_rows and sum(prof.values()) == 1000
    shared = partitions.partition_profile(partitions.isolate_hot_keys(df, "k", [0], 4, hot_partitions=2)).collect()
    sizes = {r["partition"]: r["rows"] for r in shared}
    assert sizes[0] + sizes[1] == hot_rows and abs(sizes[0] - sizes[1]) < hot_rows / 4
    assert partitions.resize_partitions(df.repartition(8), 2).rdd.getNumPartitions() == 2
    doubled = partitions.map_batches(df.select("id"), lambda b: b.assign(id=b["id"] * 2), "id long")
    assert doubled.agg(F.sum("id")).first()[0] == 2 * sum(range(1000))


def test_delimited_sources(spark, tmp_path):
    # made-up fuel-economy rows: runs of spaces, '?' for a missing value, a name after a tab
    p = tmp_path / "cars.txt"
    p.write_text("18.0   8   307.0      130.0\t\"chevrolet\"\n15.0   8   350.0      ?\t\"buick\"\n")
    df = delimited.read_delimited(spark, str(p), "mpg double, cyl int, disp double, hp double",
                                  null_token="?", comment="\t", whitespace=True)
    assert [tuple(r) for r in df.collect()] == [(18.0, 8, 307.0, 130.0), (15.0, 8, 350.0, None)]
    h = tmp_path / "h.csv"
    h.write_text("a,b\n1,x\na,b\n2,y\n")
    assert [r[0] for r in delimited.read_lines(spark, str(h), drop_header=True).collect()] == ["1,x", "2,y"]
    several = tmp_path / "two files"
    several.mkdir()
    for name, text in (("b", "x\na\n"), ("a", "a\n1\n"), ("c", "")):
        (several / name).write_text(text)
    assert sorted(r[0] for r in delimited.read_lines(spark, str(several), drop_header=True).collect()) == ["1", "x"]
    out = tmp_path / "out"
    delimited.write_report(delimited.read_csv(spark, str(h), "a string, b string").where("a != 'a'"),
                           str(out), "%s=%s", ["a", "b"], ["a"])
    assert sorted(open(f).read().strip() for f in out.glob("part-*") if f.stat().st_size) == ["1=x\n2=y"]
    assert delimited.run_sql(spark, "SELECT count(*) FROM t", t=df).first()[0] == 2


def test_mix_channels(spark):
    df = spark.createDataFrame([([1.0, 0.0], [0.0, 1.0], [1.0, 1.0])], "r array<double>, g array<double>, b array<double>")
    grey = df.select(raster.mix_channels([F.col("r"), F.col("g"), F.col("b")])).first()[0]
    assert grey == pytest.approx([0.299 + 0.114, 0.587 + 0.114])


def test_derive_features_guards(spark):
    df = spark.createDataFrame([(4.0, 2.0, 3.0), (0.0, 1.0, 0.0)], "hi double, lo double, mean double")
    out = tables.derive_features(df, {"log_hi": ("log", "hi"), "prod": ("product", "hi", "lo"),
                                      "rng": ("range", "hi", "lo"), "nrng": ("norm_range", "hi", "lo", "mean")})
    rows = out.collect()
    assert rows[0]["log_hi"] == pytest.approx(1.3862943611) and rows[0]["prod"] == 8.0
    assert rows[0]["rng"] == 2.0 and rows[0]["nrng"] == pytest.approx(2 / 3)
    assert rows[1]["log_hi"] is None and rows[1]["nrng"] is None


def test_cells_round_trip_and_roberts(spark):
    img = [float(v) for v in range(9)]
    df = spark.createDataFrame([(7, img)], "id int, img array<double>")
    cells = df.select("id", F.inline(raster.to_cells(F.col("img"), 3)))
    back = raster.to_arrays(cells, "id").first()
    assert back["img"] == img
    mags = [r["magnitude"] for r in df.select(F.inline(raster.roberts_magnitude(F.col("img"), 3, 3))).collect()]
    # each 2x2 window of 0..8 laid out row-major has diagonal differences 4 and 2
    assert mags == pytest.approx([((16 + 4) / 2) ** 0.5] * 4)


def test_casts_flags_slices_and_unions(spark):
    df = spark.createDataFrame([("1", "x"), ("two", None), ("3", "y")], "n string, c string")
    typed = tables.cast_columns(df, {"n": "int", "absent": "int"})
    assert [tuple(r) for r in typed.collect()] == [(1, "x"), (None, None), (3, "y")]
    flags = df.select(*tables.flag_members("c", {"is_x": ["x"], "known": ["x", "y"]})).collect()
    assert [tuple(r) for r in flags] == [(1, 1), (0, 0), (0, 1)]
    assert [r["id"] for r in tables.slice_rows(spark.range(10), [F.desc("id")], 3, 2).collect()] == [7, 6, 5]
    both = tables.union_all([spark.range(1), df], "part", ["ids", "texts"])
    assert both.groupBy("part").count().orderBy("part").collect() == [("ids", 1), ("texts", 3)]


def test_gaps_are_filled_forward_within_a_key(spark):
    from strata.operators.series import forward_fill
    rows = [("a", 1, None), ("a", 2, 5), ("a", 3, None), ("b", 1, None), ("b", 2, 7)]
    got = forward_fill(spark.createDataFrame(rows, "k string, t int, v int"), ["k"], ["t"], ["v"]).orderBy("k", "t").collect()
    assert [r["v"] for r in got] == [None, 5, 5, None, 7]


def test_texts_in_arrays_are_cut_and_joined(spark):
    row = spark.createDataFrame([(["abc", "d"], ["e"])], "a array<string>, b array<string>")
    assert row.select(raster.transform_arrays(F.col("a"), "substring", (2, 2)),
                      raster.transform_arrays(F.col("a"), "concat", F.col("b"))).first() == (["bc", ""], ["abc", "d", "e"])
