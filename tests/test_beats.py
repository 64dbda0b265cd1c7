"""Weekly forecasts per beat: folds and baseline against SQL, and laws that any model must keep."""

import datetime as dt
import math

from pyspark.sql import functions as F

from strata.plans import beats
from tests.support import assert_frames_match, duck

FOLDS_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) AS r FROM incidents),
p AS (SELECT lpad(trim(beat), 4, '0') AS beat, date_trunc('week', try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p'))::DATE AS week, count(*) AS n
      FROM n WHERE r = 1 AND regexp_full_match(trim(beat), '[0-9]{1,4}') AND try_strptime(date_text, '%m/%d/%Y %I:%M:%S %p') IS NOT NULL GROUP BY ALL),
w AS (SELECT week, row_number() OVER (ORDER BY week) - 1 AS i FROM (SELECT DISTINCT week FROM p)),
r AS (SELECT (i // 320)::INT AS fold, i % 320 < 280 AS train, week, n FROM p JOIN w USING (week) WHERE (i // 320 + 1) * 320 <= (SELECT count(*) FROM w)),
m AS (SELECT fold, avg(n) FILTER (train) AS mean, min(week) FILTER (train) AS train_start, min(week) FILTER (NOT train) AS test_start FROM r GROUP BY fold)
SELECT fold, train_start, test_start, count(*) AS test_rows, sqrt(avg((n - mean) ** 2)) AS baseline_rmse
FROM r JOIN m USING (fold) WHERE NOT train GROUP BY ALL"""


def test_backtest_folds_match_sql_and_models_learn(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    got = beats.beat_week_backtest(spark, root, 280, 40, output=str(tmp_path / "out"))
    for model in ("linear", "forest", "boosted"):
        assert_frames_match(got.where(F.col("model") == model).select("fold", "train_start", "test_start", "test_rows", "baseline_rmse"),
                            duck(FOLDS_SQL, root))
    rows = got.collect()
    assert all(r["mae"] <= r["rmse"] + 1e-12 for r in rows)
    assert len(spark.read.text(str(tmp_path / "out" / "metrics")).collect()) == len(rows)
    assert {r["value"].split()[2] for r in spark.read.text(str(tmp_path / "out" / "errors")).collect()} >= {"all"}


def test_forecasts_beat_the_mean_and_ignore_later_incidents(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.1"
    rows = beats.beat_incidents(spark, root).toPandas()
    last = (rows["occurred_at"].max() + dt.timedelta(days=1)).date()
    coming = last - dt.timedelta(days=last.weekday())
    squared, plain, n = 0.0, 0.0, 0
    for back in (1, 8):
        target = coming - dt.timedelta(weeks=back)
        got = {r["beat"]: r["forecast"] for r in beats.beat_next_week_forecast(spark, root, target).collect()}
        before = rows[rows["week"] < target]
        assert set(got) == set(before["beat"]) and all(math.isfinite(v) and v >= 0 for v in got.values())
        actual = rows[rows["week"] == target].groupby("beat").size()
        weeks = (target - before["week"].min()).days // 7
        mean = len(before) / weeks / len(got)
        squared += sum((v - actual.get(b, 0)) ** 2 for b, v in got.items())
        plain += sum((mean - actual.get(b, 0)) ** 2 for b in got)
        n += len(got)
    assert math.sqrt(squared / n) < math.sqrt(plain / n)
    early = str(tmp_path / "early")
    happened = F.try_to_timestamp("date_text", F.lit("MM/dd/yyyy hh:mm:ss a"))
    spark.read.parquet(f"{root}/incidents.parquet").where(happened < F.lit(target)).write.parquet(f"{early}/incidents.parquet")
    again = {r["beat"]: r["forecast"] for r in beats.beat_next_week_forecast(spark, early, target).collect()}
    assert again.keys() == got.keys() and all(math.isclose(again[b], got[b], abs_tol=1e-9) for b in got)
