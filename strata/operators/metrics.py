"""Model evaluation over scored tables: regression error, classification
quality, ranking curves and group fairness.

Each metric is one aggregation over a table of labels and predictions, so
it runs where the predictions are, at any size; only summary rows return.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.running import running_totals
from strata.session import materialize


def regression_metrics(df: DataFrame, label: str, prediction: str, by: Sequence[str | Column] = ()) -> DataFrame:
    """mse, rmse, mae, r2 and rows (per group when ``by`` is given), in one pass."""
    err = F.col(label) - F.col(prediction)
    n = F.count(F.lit(1))
    sse = F.sum(err * err)
    agg = [(sse / n).alias("mse"), F.sqrt(sse / n).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
           F.when(F.var_pop(label) > 0, 1 - sse / (F.var_pop(label) * n)).alias("r2"),
           F.avg(F.abs(F.try_divide(err, F.col(label)))).alias("mape"), n.alias("rows")]
    return df.groupBy(*by).agg(*agg) if by else df.agg(*agg)


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows"))


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted means.

    Built from the confusion counts (one row per label/prediction pair), so
    only a classes x classes table is processed after the first aggregate.
    """
    cm = confusion_counts(df, label, prediction)
    actual = cm.groupBy(F.col("label").alias("cls")).agg(F.sum("rows").alias("support"))
    predicted = cm.groupBy(F.col("prediction").alias("cls")).agg(F.sum("rows").alias("predicted"))
    tp = cm.where(F.col("label") == F.col("prediction")).select(F.col("label").alias("cls"), F.col("rows").alias("tp"))
    classes = actual.select("cls").union(predicted.select("cls")).distinct()
    per = (classes.join(actual, "cls", "left").join(predicted, "cls", "left").join(tp, "cls", "left")
           .fillna(0, ["support", "predicted", "tp"]))
    p = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    per = per.select(F.col("cls").cast("string").alias("class_name"), p.alias("precision"), r.alias("recall"),
                     "support")
    per = per.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                       F.col("precision") + F.col("recall")), F.lit(0.0)))
    per = per.select("class_name", "precision", "recall", "f1", F.col("support").cast("bigint").alias("support"))
    total = F.sum("support")
    macro = per.agg(F.lit("macro avg").alias("class_name"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), total.alias("support"))
    weighted = per.agg(F.lit("weighted avg").alias("class_name"),
                       (F.sum(F.col("precision") * F.col("support")) / total).alias("precision"),
                       (F.sum(F.col("recall") * F.col("support")) / total).alias("recall"),
                       (F.sum(F.col("f1") * F.col("support")) / total).alias("f1"), total.alias("support"))
    return per.unionByName(macro).unionByName(weighted)


def _threshold_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score with running totals (descending), materialised once."""
    per = df.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    return materialize(running_totals(materialize(per), "threshold", ["pos", "neg"], descending=True))


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, fpr, tpr, auc) for every distinct score; trapezoid AUC from (0, 0).

    Counts per distinct score are accumulated in descending score order by
    ``running_totals``; the previous point of each threshold is its running
    total minus its own counts, so the area needs no ordered window.
    """
    cum = _threshold_counts(df, label, score)
    totals = cum.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    P = totals.select("P").scalar()
    N = totals.select("N").scalar()
    tpr = F.try_divide(F.col("cum_pos"), P)
    fpr = F.try_divide(F.col("cum_neg"), N)
    prev_tpr = F.try_divide(F.col("cum_pos") - F.col("pos"), P)
    prev_fpr = F.try_divide(F.col("cum_neg") - F.col("neg"), N)
    pts = cum.select("threshold", fpr.alias("fpr"), tpr.alias("tpr"),
                     ((fpr - prev_fpr) * (tpr + prev_tpr) / 2).alias("_area"))
    auc = pts.agg(F.sum("_area")).scalar()
    return pts.select("threshold", "fpr", "tpr", auc.alias("auc"))


def pr_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, precision, recall, average_precision); AP is a step sum."""
    cum = _threshold_counts(df, label, score)
    P = cum.agg(F.sum("pos")).scalar()
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    recall = F.try_divide(F.col("cum_pos"), P)
    pts = cum.select("threshold", precision.alias("precision"), recall.alias("recall"),
                     (F.try_divide(F.col("pos"), P) * precision).alias("_step"))
    ap = pts.agg(F.sum("_step")).scalar()
    return pts.select("threshold", "precision", "recall", ap.alias("average_precision"))


def log_loss(df: DataFrame, label: str, probability: str, eps: float = 1e-15) -> DataFrame:
    p = F.least(F.greatest(F.col(probability), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label)
    return df.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
                  F.count(F.lit(1)).alias("rows"))


def disparate_impact(df: DataFrame, favourable: Column, privileged: Column, threshold: float = 0.8) -> DataFrame:
    """Favourable rate of the unprivileged over the privileged group."""
    fav = F.when(favourable, 1.0).otherwise(0.0)
    out = df.agg(F.avg(F.when(~privileged, fav)).alias("rate_unprivileged"),
                 F.avg(F.when(privileged, fav)).alias("rate_privileged"))
    ratio = F.when(F.col("rate_privileged") != 0, F.col("rate_unprivileged") / F.col("rate_privileged"))
    out = out.withColumn("ratio", ratio)
    return out.withColumn("violation", F.col("ratio") < threshold)


def accuracy_by_group(df: DataFrame, label: str, prediction: str, group: Column, all_name: str = "ALL") -> DataFrame:
    """Accuracy, error rate and rows per group and for all rows (one pass)."""
    keyed = df.select(F.explode(F.array(group, F.lit(all_name))).alias("group"),
                      (F.col(label) == F.col(prediction)).alias("_ok"))
    out = keyed.groupBy("group").agg(F.avg(F.col("_ok").cast("double")).alias("accuracy"),
                                     F.count(F.lit(1)).alias("rows"))
    return out.select("group", "accuracy", (1 - F.col("accuracy")).alias("error_rate"), "rows")


def first_examples(df: DataFrame, correct: Column, order: str, k: int = 9) -> DataFrame:
    """The first ``k`` correct and first ``k`` wrong rows in ``order``.

    Two distributed top-k scans (``orderBy().limit()``), never a full sort.
    """
    right = df.where(correct).orderBy(order).limit(k).withColumn("kind", F.lit("correct"))
    wrong = df.where(~correct).orderBy(order).limit(k).withColumn("kind", F.lit("wrong"))
    return right.unionByName(wrong)
