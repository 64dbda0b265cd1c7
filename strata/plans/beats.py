"""Weekly incident forecasts per police beat: a walk-forward backtest and the forecast of the coming week."""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import padded_code, padded_digits, text_to_bool
from strata.operators.metrics import regression_metrics
from strata.operators.tables import bin_values
from strata.plans.incidents import INCOME_BANDS, VIOLENT_CATEGORIES, current_incidents
from strata.plans.prices import merge_extracts, weekly_means
from strata.plans.trades import month_folds
from strata.session import output_folder, stored
from strata.sources.delimited import write_report
from strata.sources.tables import read_table

#: Number of weeks before the forecast week whose incidents are added up as features.
SPANS = (1, 4, 13, 52)


def monday(time: Column) -> Column:
    """First day of the ISO week of a time."""
    return F.date_trunc("week", time).cast("date")


def beat_incidents(spark: SparkSession, root: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """Current incidents with a valid time and beat: beat, week and ``columns``."""
    rows = current_incidents(spark, root, ["beat", *columns]).where("occurred_at IS NOT NULL")
    return rows.select(padded_digits("beat").alias("beat"), monday(F.col("occurred_at")).alias("week"), "occurred_at", *columns).where(
        "beat IS NOT NULL")


def beat_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per beat and week with incidents: their number as ``label``, and features known before the week starts.

    The features are the sums of earlier weeks, the season, the index close of
    the week before, and what is known of the beat's residents.
    """
    codes = read_table(spark, root, "offence_codes").select("iucr", "primary_description")
    rows = beat_incidents(spark, root, ("iucr", "arrest", "domestic")).withColumn("iucr", padded_code("iucr")).join(codes, "iucr", "left")
    weekly = rows.groupBy("beat", "week").agg(
        F.count("*").cast("double").alias("label"), F.count_if(F.col("primary_description").isin(*VIOLENT_CATEGORIES)).alias("violent"),
        F.count_if(text_to_bool("arrest") == F.lit(True)).alias("arrests"), F.count_if(text_to_bool("domestic") == F.lit(True)).alias("domestic"))
    number = F.datediff("week", F.lit(dt.date(1970, 1, 5))) / 7
    past = Window.partitionBy("beat").orderBy(F.col("number"))
    sums = [F.sum(c).over(past.rangeBetween(-n, -1)).alias(f"{c}_{n}") for c in ("label", "violent", "arrests", "domestic") for n in SPANS]
    before = F.date_sub("week", 7)
    panel = weekly.withColumn("number", number.cast("int")).select(
        "beat", "week", "label", *sums, F.sin(F.dayofyear("week") * F.lit(0.0172)).alias("season_sin"),
        F.cos(F.dayofyear("week") * F.lit(0.0172)).alias("season_cos"),
        F.extract(F.lit("YEAROFWEEK"), before).cast("int").alias("iso_year"), F.weekofyear(before).alias("iso_week"))
    index = weekly_means(merge_extracts(read_table(spark, root, "index_prices")))
    beats = read_table(spark, root, "beat_demographics").select(padded_digits("beat").alias("beat"), "population", "med_income").where(
        "beat IS NOT NULL").dropDuplicates(["beat"])
    return panel.join(index, ["iso_year", "iso_week"], "left").drop("iso_year", "iso_week").join(beats, "beat", "left")


def beat_week_backtest(spark: SparkSession, root: str, train_weeks: int = 24, test_weeks: int = 4, seed: int = 1234,
                       parallelism: int = 8, output: str | None = None) -> DataFrame:
    """Fit three models on each block of weeks and test them on the weeks that follow it: one row per fold and model.

    The folder ``output`` gets the predictions, a text report of each fold's
    metrics, and one of the mean squared error overall and per income band.
    ``parallelism`` folds are fitted at a time. ``r2`` is null where all test rows are equal.
    """
    output = output_folder(spark, "beat-backtest", output)
    panel = stored(beat_history(spark, root), "beat-history")
    folds = stored(month_folds(panel.select("week"), "week", train_weeks, test_weeks), "week-folds")
    features = [c for c in panel.columns if c not in ("beat", "week", "label", "med_income")]
    rows = panel.join(folds, "week").na.fill(0.0, features).withColumn("income", F.coalesce("med_income", F.lit(0)).cast("double"))
    rows = stored(VectorAssembler(inputCols=[*features, "income"], outputCol="features").transform(rows).select(
        "fold", "role", "week", "beat", "med_income", "label", "features"), "fold-rows")
    models = {"linear": LinearRegression(regParam=0.1), "forest": RandomForestRegressor(numTrees=20, maxDepth=4, minInstancesPerNode=5, seed=seed),
              "boosted": GBTRegressor(maxIter=8, maxDepth=2, stepSize=0.2, minInstancesPerNode=5, seed=seed)}

    def fit(fold: int) -> None:
        train, test = (rows.where((F.col("fold") == fold) & (F.col("role") == role)) for role in ("train", "test"))
        train = train.select("label", "features")
        for name, model in models.items():
            test = model.copy({model.predictionCol: name}).fit(train).transform(test)
        test.drop("features", "role").write.parquet(f"{output}/predictions/part={fold}")

    with ThreadPool(parallelism) as pool:
        pool.map(fit, [r["fold"] for r in folds.select("fold").distinct().collect()], chunksize=1)
    blank = spark.createDataFrame([], "fold int, model string, train_start date, test_start date, test_rows long, rmse double, mae double, "
                                      "r2 double, baseline_rmse double")
    if folds.isEmpty():
        return blank
    scored = spark.read.parquet(f"{output}/predictions").select("fold", "med_income", "label", F.inline(F.array(
        *(F.struct(F.lit(m).alias("model"), F.col(m).alias("prediction")) for m in models))))
    learned = rows.groupBy("fold").agg(
        F.avg(F.when(F.col("role") == "train", F.col("label"))).alias("mean"),
        F.min(F.when(F.col("role") == "train", F.col("week"))).alias("train_start"),
        F.min(F.when(F.col("role") == "test", F.col("week"))).alias("test_start"))
    learned = stored(learned, "fold-means")
    naive = regression_metrics(scored.where(F.col("model") == "linear").join(learned, "fold"), "label", "mean", ["fold"]).select(
        "fold", F.col("rmse").alias("baseline_rmse"))
    result = stored(regression_metrics(scored, "label", "prediction", ["fold", "model"]).join(learned, "fold").join(naive, "fold")
                    .withColumn("test_rows", F.col("rows")).select(blank.columns), "backtest")
    write_report(result, f"{output}/metrics", "fold %d %s rmse %s mae %s r2 %s mean %s", ["fold", "model", *(
        F.coalesce(F.format_number(c, 4), F.lit("-")) for c in ("rmse", "mae", "r2", "baseline_rmse"))], ["fold", "model"])
    band = bin_values(F.col("med_income"), [b[1] for b in INCOME_BANDS], [b[0] for b in INCOME_BANDS])
    errors = scored.select("model", F.explode(F.array(F.lit("all"), F.coalesce(band, F.lit("unknown")))).alias("band"),
                           F.pow(F.col("label") - F.col("prediction"), F.lit(2)).alias("error")).groupBy("model", "band").agg(
        F.avg("error").alias("mse"))
    write_report(errors, f"{output}/errors", "%s band %s mse %s", ["model", "band", F.format_number("mse", 4)], ["model", "band"])
    return result


def weekly_series(rows: DataFrame, target: dt.date) -> DataFrame:
    """Every beat in every week up to ``target``, weeks without incidents included, with the means of the weeks before."""
    rows = rows.where(F.col("week") < F.lit(target))
    counts = stored(rows.groupBy("beat", "week").agg(F.count("*").alias("n")), "beat-weeks")
    first = counts.agg(F.min("week")).scalar()
    weeks = counts.select("beat").distinct().select("beat", F.explode(F.sequence(first, F.lit(target), F.expr("INTERVAL 7 DAY"))).alias("week"))
    past = Window.partitionBy("beat").orderBy("week")
    return weeks.join(counts, ["beat", "week"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("double")).select(
        "beat", "week", "n", *(F.coalesce(F.avg("n").over(past.rowsBetween(-w, -1)), F.lit(0.0)).alias(f"mean_{w}") for w in SPANS))


def beat_next_week_forecast(spark: SparkSession, root: str, target: dt.date | None = None, train_weeks: int = 104) -> DataFrame:
    """Expected incidents of each beat in the week that starts on ``target``, by default the first one not complete.

    A linear model of the beat's means over earlier weeks is fitted to the last
    ``train_weeks`` before the target. Later incidents have no influence.
    """
    rows = stored(beat_incidents(spark, root), "beat-incidents")
    if target is None:
        target = rows.agg(monday(F.max("occurred_at") + F.expr("INTERVAL 1 DAY"))).first()[0]
    empty = spark.createDataFrame([], "beat string, week_start date, forecast double")
    if target is None or rows.where(F.col("week") < F.lit(target)).isEmpty():
        return empty
    means = [f"mean_{w}" for w in SPANS]
    series = VectorAssembler(inputCols=means, outputCol="features").transform(stored(weekly_series(rows, target), "beat-series"))
    train = series.where((F.col("week") < F.lit(target)) & (F.col("week") >= F.lit(target - dt.timedelta(weeks=train_weeks))))
    model = LinearRegression(labelCol="n", regParam=0.01).fit(train)
    return model.transform(series.where(F.col("week") == F.lit(target))).select(
        "beat", F.col("week").alias("week_start"), F.greatest("prediction", F.lit(0.0)).alias("forecast"))
