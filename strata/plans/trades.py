"""Trading-bar feature tables, walk-forward backtests and baseline forecasts.

Each trade is a short series of bars. Features must never look ahead: a bar
sees the profit of the last completed tenth bar (its "checkpoint") and the
previous bar's indicators. Folds walk forward over calendar months (six to
train, one to test), and naive forecasts give the benchmark any model must
beat.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.aggregates import two_level_aggregate
from strata.operators.metrics import regression_metrics
from strata.operators.models import load_models, null_if_any_missing, save_model, score_table
from strata.operators.series import global_row_number
from strata.session import materialize, output_folder, shared_dir, stored
from strata.sources.delimited import write_report
from strata.sources.tables import read_table

# The eight indicator columns of a bar.
FEATURES = ["var12", "var15", "var18", "var21", "var24", "var27", "var30", "var33"]
CHECKPOINT_EVERY = 10
TRAIN_MONTHS, TEST_MONTHS = 6, 1


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trade_bars").drop("rank")


def checkpoint_features(bars: DataFrame, every: int = CHECKPOINT_EVERY) -> DataFrame:
    """Add last-checkpoint profit and one-bar lags, then drop incomplete rows.

    A bar in block ``b = (bar_num - 1) div every`` sees the profit at bar
    ``every * b``, or, when that bar or its profit is missing, the last value
    that an earlier bar of the trade saw (forward fill). A checkpoint that no
    bar of its own block saw is not filled from. All windows share one sort
    per trade.
    """
    w = Window.partitionBy("trade_id").orderBy("bar_num")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    latest = F.last(F.when(F.col("bar_num") % every == 0, F.struct("bar_num", "profit")), ignorenulls=True).over(before)
    bars = bars.withColumn("_latest", latest)
    own = F.when(F.col("_latest.bar_num") == F.floor((F.col("bar_num") - 1) / every) * every, F.col("_latest.profit"))
    cp = F.last(own, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lags = [F.lag(c, 1).over(w).alias(f"{c}_lag1") for c in FEATURES]
    out = bars.select("trade_id", "bar_num", "profit", "time_stamp", "direction", *FEATURES, *lags,
                      cp.alias("checkpoint_profit"))
    return out.na.drop()


def trade_checkpoint_features(spark: SparkSession, root: str) -> DataFrame:
    return checkpoint_features(_bars(spark, root))


def month_folds(months: DataFrame, month: str = "year_month", train: int = TRAIN_MONTHS,
                test: int = TEST_MONTHS) -> DataFrame:
    """Number the sorted distinct months and assign (fold, role); drop an incomplete last block.

    The month list is calendar-sized (twelve rows a year), so one ordered
    window over it is cheap however large the bar table grows.
    """
    block = train + test
    idx = months.select(month).distinct().withColumn(
        "_i", F.row_number().over(Window.orderBy(month)) - 1)
    n = idx.agg(F.count(F.lit(1))).scalar()
    fold = F.floor(F.col("_i") / block).cast("int")
    out = idx.select(month, fold.alias("fold"),
                     F.when(F.col("_i") % block < train, "train").otherwise("test").alias("role"))
    return out.where((F.col("fold") + 1) * block <= n)


def trade_month_folds(spark: SparkSession, root: str) -> DataFrame:
    bars = _bars(spark, root).select(F.date_format("time_stamp", "yyyy-MM").alias("year_month"))
    return month_folds(bars)


def trade_walk_forward_backtest(spark: SparkSession, root: str, seed: int = 42, output: str | None = None) -> DataFrame:
    """One forest regression per fold, scored on its test month (rmse, r2, mape).

    The feature table is built once and cached; each fold's fit is a
    distributed Spark ML job over its six training months. The text report
    goes to ``output``, a path in any store that Spark can write to.
    """
    table = checkpoint_features(_bars(spark, root)).withColumn(
        "year_month", F.date_format("time_stamp", "yyyy-MM"))
    folds = month_folds(table.select("year_month"))
    data = table.join(F.broadcast(folds), "year_month").cache()
    features = [c for c, t in table.dtypes if t in ("double", "int", "bigint")
                and c not in ("trade_id", "bar_num", "profit")]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    forest = RandomForestRegressor(labelCol="profit", featuresCol="features", numTrees=20, maxDepth=5, seed=seed)
    plan = folds.groupBy("fold").agg(
        F.min(F.when(F.col("role") == "train", F.col("year_month"))).alias("train_start"),
        F.max(F.when(F.col("role") == "train", F.col("year_month"))).alias("train_end"),
        F.max(F.when(F.col("role") == "test", F.col("year_month"))).alias("test_month")).orderBy("fold").collect()
    results = None
    for f in plan:
        part = data.where(F.col("fold") == f["fold"])
        model = Pipeline(stages=[assembler, forest]).fit(part.where(F.col("role") == "train"))
        scored = model.transform(part.where(F.col("role") == "test"))
        m = regression_metrics(scored, "profit", "prediction").select(
            F.lit(f["fold"]).cast("int").alias("fold"), F.lit(f["train_start"]).alias("train_start"),
            F.lit(f["train_end"]).alias("train_end"), F.lit(f["test_month"]).alias("test_month"),
            "rmse", "r2", "mape")
        results = m if results is None else results.unionByName(m)
    if results is None:
        return spark.createDataFrame([], "fold int, train_start string, train_end string, test_month string, "
                                         "rmse double, r2 double, mape double")
    results = materialize(results)
    data.unpersist()
    backtest_report(results, output_folder(spark, "backtest", output))
    return results


def backtest_report(folds: DataFrame, path: str) -> None:
    """Per-fold lines plus an overall line (mean r2; mean, max and min mape) as text."""
    lines = folds.orderBy("fold").select(F.format_string(
        "fold %d train %s..%s test %s rmse %.4f r2 %.4f mape %.4f", "fold", "train_start", "train_end",
        "test_month", "rmse", "r2", "mape").alias("value"))
    overall = folds.agg(F.format_string("overall mean_r2 %.4f mean_mape %.4f max_mape %.4f min_mape %.4f",
                                        F.avg("r2"), F.avg("mape"), F.max("mape"), F.min("mape")).alias("value"))
    lines.unionByName(overall).coalesce(1).write.mode("errorifexists").text(path)


def _with_previous(bars: DataFrame) -> DataFrame:
    w = Window.partitionBy("trade_id").orderBy("bar_num")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    return bars.select("trade_id", "bar_num", "time_stamp", F.col("profit").alias("y"),
                       F.lag("profit", 1).over(w).alias("previous_bar"),
                       F.avg("profit").over(earlier).alias("running_mean"))


def trade_lag_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Monthly error metrics of the previous-bar forecast."""
    s = _with_previous(_bars(spark, root)).where(F.col("previous_bar").isNotNull())
    m = regression_metrics(s, "y", "previous_bar", [F.date_format("time_stamp", "yyyy-MM").alias("year_month")])
    return m.select("year_month", "mse", "rmse", "mae", "r2", "mape", "rows")


def trade_baseline_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """rmse, mae and r2 of three naive forecasts on the same scored rows."""
    s = _with_previous(_bars(spark, root)).where(F.col("previous_bar").isNotNull())
    models = F.array(*[F.struct(F.lit(name).alias("model"), pred.alias("p")) for name, pred in
                       [("previous_bar", F.col("previous_bar")), ("running_mean", F.col("running_mean")),
                        ("zero", F.lit(0.0))]])
    long = s.select("y", F.inline(models))
    m = regression_metrics(long, "y", "p", ["model"])
    return m.select("model", "rmse", "mae", "r2", "rows")


def trade_bucket_max_sum(spark: SparkSession, root: str) -> DataFrame:
    bars = _bars(spark, root)
    return two_level_aggregate(bars, ["trade_id"], F.floor((F.col("bar_num") - 1) / CHECKPOINT_EVERY), "profit")


# Probabilities reported by the quantile summary.
QUANTILE_PROBS = (0.01, 0.25, 0.5, 0.75, 0.99)


def trade_profit_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per direction, a mergeable quantile sketch evaluated at QUANTILE_PROBS."""
    bars = _bars(spark, root)
    q = bars.groupBy("direction").agg(F.percentile_approx("profit", list(QUANTILE_PROBS), accuracy).alias("q"))
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    return q.select("direction", F.inline(F.arrays_zip(probs.alias("probability"), F.col("q").alias("value"))))


def fit_profit_linear(bars: DataFrame):
    rows = bars.na.drop(subset=["profit", *FEATURES])
    # Scoring keeps rows with missing features (as NaN); their prediction is set to NULL later.
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    lr = LinearRegression(labelCol="profit", featuresCol="features", regParam=0.0, solver="normal",
                          standardization=False)
    return Pipeline(stages=[assembler, lr]).fit(rows)


def trade_profit_linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """OLS coefficients of profit on the eight features, one row per term."""
    model = fit_profit_linear(_bars(spark, root))
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [(f, float(c)) for f, c in zip(FEATURES, lr.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def model_save_and_score(spark: SparkSession, root: str, model_root: str | None = None) -> DataFrame:
    """Fit 'profit_linear', save it with its features, reload it and score every bar."""
    bars = _bars(spark, root)
    location = model_root or shared_dir(spark, "model-set")
    save_model(spark, fit_profit_linear(bars), location, "profit_linear", FEATURES)
    models = load_models(spark, location)
    scored = score_table(models, "profit_linear", bars.select("trade_id", "bar_num", *FEATURES))
    return scored.select("trade_id", "bar_num", null_if_any_missing("prediction", FEATURES).alias("prediction"))


_LAG_COLS = ", ".join(f"lag({c}) OVER w AS {c}_lag1" for c in FEATURES)
_FEATURE_COLS = ", ".join(FEATURES)
_LAG_NAMES = ", ".join(f"{c}_lag1" for c in FEATURES)

TRADE_CHECKPOINT_FEATURES_SQL = f"""
WITH cp AS (SELECT trade_id, bar_num // 10 AS b, profit AS cpv FROM trade_bars WHERE bar_num % 10 = 0),
j AS (SELECT t.*, CASE WHEN (t.bar_num - 1) // 10 >= 1 THEN cp.cpv END AS own
      FROM trade_bars t LEFT JOIN cp ON cp.trade_id = t.trade_id AND cp.b = (t.bar_num - 1) // 10),
f AS (SELECT trade_id, bar_num, profit, time_stamp, direction, {_FEATURE_COLS}, {_LAG_COLS},
             last(own IGNORE NULLS) OVER (PARTITION BY trade_id ORDER BY bar_num
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS checkpoint_profit
      FROM j WINDOW w AS (PARTITION BY trade_id ORDER BY bar_num))
SELECT * FROM f WHERE COLUMNS(*) IS NOT NULL"""

TRADE_MONTH_FOLDS_SQL = """
WITH m AS (SELECT DISTINCT strftime(time_stamp, '%Y-%m') AS year_month FROM trade_bars),
i AS (SELECT year_month, row_number() OVER (ORDER BY year_month) - 1 AS i, count(*) OVER () AS n FROM m)
SELECT year_month, (i // 7)::INT AS fold, CASE WHEN i % 7 < 6 THEN 'train' ELSE 'test' END AS role
FROM i WHERE (i // 7 + 1) * 7 <= n"""

TRADE_LAG_BASELINE_METRICS_SQL = """
WITH s AS (SELECT strftime(time_stamp, '%Y-%m') AS year_month, profit AS y,
                  lag(profit) OVER (PARTITION BY trade_id ORDER BY bar_num) AS p FROM trade_bars)
SELECT year_month, avg((y - p) ^ 2) AS mse, sqrt(avg((y - p) ^ 2)) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) ^ 2) / (var_pop(y) * count(*)) END AS r2,
       avg(abs((y - p) / y)) FILTER (WHERE y <> 0) AS mape, count(*) AS rows
FROM s WHERE p IS NOT NULL GROUP BY year_month"""

TRADE_BASELINE_LEADERBOARD_SQL = """
WITH s AS (SELECT profit AS y, lag(profit) OVER w AS previous_bar,
                  avg(profit) OVER (PARTITION BY trade_id ORDER BY bar_num
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS running_mean
           FROM trade_bars WINDOW w AS (PARTITION BY trade_id ORDER BY bar_num)),
k AS (SELECT * FROM s WHERE previous_bar IS NOT NULL),
l AS (SELECT 'previous_bar' AS model, y, previous_bar AS p FROM k
      UNION ALL SELECT 'running_mean', y, running_mean FROM k UNION ALL SELECT 'zero', y, 0.0 FROM k)
SELECT model, sqrt(avg((y - p) ^ 2)) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) ^ 2) / (var_pop(y) * count(*)) END AS r2, count(*) AS rows
FROM l GROUP BY model"""

TRADE_BUCKET_MAX_SUM_SQL = """
WITH b AS (SELECT trade_id, (bar_num - 1) // 10 AS bucket, max(profit) AS mx, sum(profit) AS sm
           FROM trade_bars GROUP BY 1, 2)
SELECT trade_id, sum(mx) AS sum_of_max, max(sm) AS max_of_sum, count(*) AS buckets FROM b GROUP BY trade_id"""


# Trades that one task of the equity curve adds up.
EQUITY_BLOCK = 65536


def equity_curve(trades: DataFrame) -> DataFrame:
    """Running profit, its peak so far (at least 0) and the fall below it, in the order of (closed_at, trade_id).

    Trades are numbered over the whole table and summed in blocks of bounded
    size; the sums and peaks of earlier blocks, one row per block, are added.
    """
    placed = global_row_number(trades, [F.col("closed_at"), F.col("trade_id")], "place").withColumn(
        "block", F.floor(F.col("place") / EQUITY_BLOCK))
    inside = Window.partitionBy("block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    local = stored(placed.withColumn("sum", F.sum("result").over(inside)).withColumn("top", F.max("sum").over(inside)), "block-equity")
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = local.groupBy("block").agg(F.sum("result").alias("total"), F.max("top").alias("highest")).withColumn(
        "before", F.coalesce(F.sum("total").over(earlier), F.lit(0.0)))
    blocks = stored(blocks.select("block", "before", F.coalesce(F.max(F.col("before") + F.col("highest")).over(earlier), F.lit(0.0))
                                  .alias("peak_before")), "blocks")
    equity = F.col("before") + F.col("sum")
    peak = F.greatest(F.lit(0.0), "peak_before", F.col("before") + F.col("top"))
    return local.join(blocks, "block").select("trade_id", "closed_at", "result", "place", equity.alias("equity"), peak.alias("peak"),
                                              (peak - equity).alias("drawdown"))


def trade_equity_drawdown(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Equity, peak and drawdown after each closed trade.

    A trade's result is the profit of its last bar; trades whose result isn't
    finite are left out. The largest drawdown, the time of the peak before it
    and that of its lowest point are written as a text line to ``output``.
    """
    last = _bars(spark, root).groupBy("trade_id").agg(F.max(F.struct("bar_num", "profit", "time_stamp")).alias("bar"))
    trades = last.select("trade_id", F.col("bar.time_stamp").alias("closed_at"), F.col("bar.profit").alias("result"))
    curve = stored(equity_curve(trades.where(~F.isnan("result") & (F.abs("result") < float("inf")))), "equity")
    lowest = curve.orderBy(F.desc("drawdown"), "place").limit(1).select("drawdown", "place", F.col("closed_at").alias("lowest_at"))
    began = curve.where((F.col("drawdown") == 0) & (F.col("place") <= lowest.select("place").scalar())).agg(F.max("closed_at")).scalar()
    write_report(lowest, output_folder(spark, "drawdown", output), "largest drawdown %s, from %s to %s",
                 [F.round("drawdown", 6).cast("string"), F.coalesce(began.cast("string"), F.lit("the start")), F.col("lowest_at").cast("string")])
    return curve.select("trade_id", "closed_at", "result", *(F.round(c, 6).alias(c) for c in ("equity", "peak", "drawdown")))


TRADE_EQUITY_DRAWDOWN_SQL = """
WITH t AS (SELECT trade_id, time_stamp AS closed_at, profit AS result FROM trade_bars
           QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY bar_num DESC) = 1),
e AS (SELECT *, sum(result) OVER w AS equity FROM t WHERE isfinite(result) WINDOW w AS (ORDER BY closed_at, trade_id)),
p AS (SELECT *, greatest(0, max(equity) OVER (ORDER BY closed_at, trade_id)) AS peak FROM e)
SELECT trade_id, closed_at, result, round(equity, 6) AS equity, round(peak, 6) AS peak, round(peak - equity, 6) AS drawdown FROM p"""
