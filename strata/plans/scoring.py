"""Evaluation reports for a fixed, formula-based survival score.

The score is a logistic function of sex and class with fixed weights, so the
reports exercise every evaluation metric without depending on a fitted
model: confusion matrix, per-class report, ROC and PR curves, log loss,
fairness ratio, per-group accuracy and example rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import metrics
from strata.sources.tables import read_table

# Weights of the fixed score: 1 / (1 + exp(-(W_FEMALE*f + W_CLASS*(pclass - 2) + BIAS))).
W_FEMALE, W_CLASS, BIAS = 1.5, -0.8, -0.6


def survival_score(sex: Column, pclass: Column) -> Column:
    female = F.when(F.lower(F.trim(sex)) == "female", 1.0).otherwise(0.0)
    return 1 / (1 + F.exp(-(W_FEMALE * female + W_CLASS * (pclass - 2) + BIAS)))


def scored_passengers(spark: SparkSession, root: str) -> DataFrame:
    """(passenger_id, label, score, prediction, pclass, embarked) for every passenger."""
    p = read_table(spark, root, "passengers")
    score = survival_score(F.col("sex"), F.col("pclass"))
    return p.select("passenger_id", F.col("survived").alias("label"), score.alias("score"),
                    F.when(score >= 0.5, 1).otherwise(0).alias("prediction"), "pclass", "embarked")


def score_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_counts(scored_passengers(spark, root), "label", "prediction")


def score_classification_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_report(scored_passengers(spark, root), "label", "prediction")


def score_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_curve(scored_passengers(spark, root), "label", "score")


def score_pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.pr_curve(scored_passengers(spark, root), "label", "score")


def score_log_loss(spark: SparkSession, root: str) -> DataFrame:
    return metrics.log_loss(scored_passengers(spark, root), "label", "score")


def score_disparate_impact(spark: SparkSession, root: str) -> DataFrame:
    """Favourable prediction rate of classes 2-3 over that of class 1."""
    s = scored_passengers(spark, root)
    return metrics.disparate_impact(s, F.col("prediction") == 1, F.col("pclass") == 1)


def score_accuracy_by_group(spark: SparkSession, root: str) -> DataFrame:
    s = scored_passengers(spark, root)
    return metrics.accuracy_by_group(s, "label", "prediction", F.coalesce(F.col("embarked"), F.lit("")))


def score_prediction_examples(spark: SparkSession, root: str) -> DataFrame:
    s = scored_passengers(spark, root)
    ex = metrics.first_examples(s, F.col("label") == F.col("prediction"), "passenger_id", 9)
    return ex.select("passenger_id", "label", "prediction", "kind")


_SCORED = """
s AS (SELECT passenger_id, survived AS label, pclass, embarked,
             1 / (1 + exp(-(1.5 * (CASE WHEN lower(trim(sex)) = 'female' THEN 1.0 ELSE 0.0 END)
                            - 0.8 * (pclass - 2) - 0.6))) AS score
      FROM passengers),
p AS (SELECT *, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS prediction FROM s)"""

SCORE_CONFUSION_MATRIX_SQL = "WITH" + _SCORED + """
SELECT label, prediction, count(*) AS rows FROM p GROUP BY 1, 2"""

SCORE_CLASSIFICATION_REPORT_SQL = "WITH" + _SCORED + """,
c AS (SELECT cls FROM (SELECT label AS cls FROM p UNION SELECT prediction FROM p)),
per AS (SELECT c.cls::VARCHAR AS class_name,
          coalesce((SELECT count(*) FROM p WHERE label = c.cls AND prediction = c.cls)
                   / nullif((SELECT count(*) FROM p WHERE prediction = c.cls), 0), 0) AS precision,
          coalesce((SELECT count(*) FROM p WHERE label = c.cls AND prediction = c.cls)
                   / nullif((SELECT count(*) FROM p WHERE label = c.cls), 0), 0) AS recall,
          (SELECT count(*) FROM p WHERE label = c.cls) AS support FROM c),
f AS (SELECT class_name, precision, recall,
             coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1, support FROM per)
SELECT * FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support)::BIGINT FROM f"""

SCORE_ROC_CURVE_SQL = "WITH" + _SCORED + """,
t AS (SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM p GROUP BY 1),
c AS (SELECT threshold,
             sum(pos) OVER (ORDER BY threshold DESC) / (SELECT count(*) FILTER (WHERE label = 1) FROM p) AS tpr,
             sum(neg) OVER (ORDER BY threshold DESC) / (SELECT count(*) FILTER (WHERE label <> 1) FROM p) AS fpr
      FROM t),
a AS (SELECT threshold, fpr, tpr,
             (fpr - coalesce(lag(fpr) OVER (ORDER BY threshold DESC), 0))
             * (tpr + coalesce(lag(tpr) OVER (ORDER BY threshold DESC), 0)) / 2 AS area FROM c)
SELECT threshold, fpr, tpr, sum(area) OVER () AS auc FROM a"""

SCORE_PR_CURVE_SQL = "WITH" + _SCORED + """,
t AS (SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM p GROUP BY 1),
c AS (SELECT threshold, pos, sum(pos) OVER (ORDER BY threshold DESC) AS tp,
             sum(neg) OVER (ORDER BY threshold DESC) AS fp FROM t),
r AS (SELECT threshold, tp / (tp + fp) AS precision,
             tp / (SELECT count(*) FILTER (WHERE label = 1) FROM p) AS recall,
             pos / (SELECT count(*) FILTER (WHERE label = 1) FROM p) AS dr FROM c)
SELECT threshold, precision, recall, sum(dr * precision) OVER () AS average_precision FROM r"""

SCORE_LOG_LOSS_SQL = "WITH" + _SCORED + """,
q AS (SELECT label, least(greatest(score, 1e-15), 1 - 1e-15) AS pr FROM p)
SELECT avg(-(label * ln(pr) + (1 - label) * ln(1 - pr))) AS log_loss, count(*) AS rows FROM q"""

SCORE_DISPARATE_IMPACT_SQL = "WITH" + _SCORED + """,
r AS (SELECT avg(CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE pclass <> 1) AS rate_unprivileged,
             avg(CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END) FILTER (WHERE pclass = 1) AS rate_privileged FROM p)
SELECT rate_unprivileged, rate_privileged, rate_unprivileged / nullif(rate_privileged, 0) AS ratio,
       rate_unprivileged / nullif(rate_privileged, 0) < 0.8 AS violation FROM r"""

SCORE_ACCURACY_BY_GROUP_SQL = "WITH" + _SCORED + """,
g AS (SELECT coalesce(embarked, '') AS grp, (label = prediction)::INT AS ok FROM p
      UNION ALL SELECT 'ALL', (label = prediction)::INT FROM p)
SELECT grp AS "group", avg(ok) AS accuracy, 1 - avg(ok) AS error_rate, count(*) AS rows FROM g GROUP BY grp"""

SCORE_PREDICTION_EXAMPLES_SQL = "WITH" + _SCORED + """,
k AS (SELECT passenger_id, label, prediction,
             CASE WHEN label = prediction THEN 'correct' ELSE 'wrong' END AS kind FROM p)
SELECT passenger_id, label, prediction, kind FROM k
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY passenger_id) <= 9"""
