"""Streaming jobs checked against the same aggregate over the whole table read at once."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.plans import incidents as inc
from strata.streaming import jobs
from tests.support import assert_frames_match, duck


def _stage(spark, root, table, order, parts, dest):
    """Split a stored table into ``parts`` files in ``order``, as a feed of arriving files."""
    df = spark.read.parquet(f"{root}/{table}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for p in range(1, parts + 1):
        path = f"{dest}/part-{p:03d}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed(paths, dest, upto):
    os.makedirs(dest, exist_ok=True)
    for p in paths[:upto]:
        for f in os.listdir(p):
            if f.endswith(".parquet") and not os.path.exists(f"{dest}/{os.path.basename(p)}-{f}"):
                os.link(f"{p}/{f}", f"{dest}/{os.path.basename(p)}-{f}")


def test_daily_counts_survive_restart(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    parts = _stage(spark, root, "incidents", ["updated_on", "incident_id"], 6, str(tmp_path / "staged"))
    src, log, ck = str(tmp_path / "src"), str(tmp_path / "log"), str(tmp_path / "ck")
    _feed(parts, src, 3)
    jobs.run_daily_counts(spark, src, log, ck)
    _feed(parts, src, 6)
    jobs.run_daily_counts(spark, src, log, ck)
    jobs.run_daily_counts(spark, src, log, ck)
    expected = duck("""SELECT try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p')::DATE AS day, district,
                       count(DISTINCT incident_id) AS incidents FROM incidents
                       WHERE try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL GROUP BY 1, 2""", root)
    assert_frames_match(jobs.daily_counts_table(spark, log), expected)


def test_latest_state_ignores_older_arrivals(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    # newest rows first, so older versions arrive after newer ones
    parts = _stage(spark, root, "incidents", [F.col("updated_on").desc(), "incident_id"], 4, str(tmp_path / "staged"))
    src, log, ck = str(tmp_path / "src"), str(tmp_path / "log"), str(tmp_path / "ck")
    _feed(parts, src, 2)
    jobs.run_latest_state(spark, src, log, ck)
    _feed(parts, src, 4)
    jobs.run_latest_state(spark, src, log, ck)
    expected = inc.incidents_latest_version(spark, root).select("incident_id", "updated_on", "arrest",
                                                                "location_description")
    assert_frames_match(jobs.latest_state_table(spark, log), expected.toPandas())


def test_movie_scores_equal_batch_aggregate(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    parts = _stage(spark, root, "ratings", ["rating_ts", "user_id", "movie_id"], 5, str(tmp_path / "staged"))
    src, log, ck = str(tmp_path / "src"), str(tmp_path / "log"), str(tmp_path / "ck")
    _feed(parts, src, 2)
    jobs.run_movie_scores(spark, src, log, ck)
    _feed(parts, src, 5)
    jobs.run_movie_scores(spark, src, log, ck)
    expected = duck("""SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating,
                       count(*) FILTER (WHERE rating > 3) AS high FROM ratings GROUP BY 1""", root)
    assert_frames_match(jobs.movie_scores_table(spark, log), expected, rel=1e-9, abs_=1e-9)
