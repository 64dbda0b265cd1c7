import pytest
from strata.plans import scoring as sc
from tests.support import assert_frames_match, duck

ORACLE_CASES = [
    (sc.score_confusion_matrix, sc.SCORE_CONFUSION_MATRIX_SQL),
    (sc.score_classification_report, sc.SCORE_CLASSIFICATION_REPORT_SQL),
    (sc.score_roc_curve, sc.SCORE_ROC_CURVE_SQL),
    (sc.score_pr_curve, sc.SCORE_PR_CURVE_SQL),
    (sc.score_log_loss, sc.SCORE_LOG_LOSS_SQL),
    (sc.score_disparate_impact, sc.SCORE_DISPARATE_IMPACT_SQL),
    (sc.score_accuracy_by_group, sc.SCORE_ACCURACY_BY_GROUP_SQL),
    (sc.score_prediction_examples, sc.SCORE_PREDICTION_EXAMPLES_SQL),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_duckdb_sql(spark, data_root, size, query, sql):
    root = f"{data_root}/{size}"
    assert_frames_match(query(spark, root), duck(sql, root), rel=1e-6, abs_=1e-9)
