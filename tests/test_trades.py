import numpy as np
import pytest

from strata.plans import trades as tr
from tests.support import assert_frames_match, duck

ORACLE_CASES = [
    (tr.trade_checkpoint_features, tr.TRADE_CHECKPOINT_FEATURES_SQL),
    (tr.trade_month_folds, tr.TRADE_MONTH_FOLDS_SQL),
    (tr.trade_lag_baseline_metrics, tr.TRADE_LAG_BASELINE_METRICS_SQL),
    (tr.trade_baseline_leaderboard, tr.TRADE_BASELINE_LEADERBOARD_SQL),
    (tr.trade_bucket_max_sum, tr.TRADE_BUCKET_MAX_SUM_SQL),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_duckdb_sql(spark, data_root, size, query, sql):
    root = f"{data_root}/{size}"
    assert_frames_match(query(spark, root), duck(sql, root), rel=1e-6, abs_=1e-9)


def _clean_bars(root):
    df = duck("SELECT * FROM trade_bars", root)
    return df.dropna(subset=["profit", *tr.FEATURES])


def test_linear_fit_matches_least_squares(spark, data_root):
    root = f"{data_root}/sf0.01"
    df = _clean_bars(root)
    x = np.column_stack([np.ones(len(df))] + [df[c].to_numpy() for c in tr.FEATURES])
    beta = np.linalg.lstsq(x, df["profit"].to_numpy(), rcond=None)[0]
    got = dict(tr.trade_profit_linear_fit(spark, root).collect())
    expected = dict(zip(["intercept", *tr.FEATURES], beta))
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-6 * max(1, abs(v))


def test_saved_model_scores_like_fitted(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    scored = tr.model_save_and_score(spark, root, str(tmp_path / "models")).toPandas()
    raw = duck("SELECT * FROM trade_bars", root)
    assert len(scored) == len(raw)
    coef = dict(tr.trade_profit_linear_fit(spark, root).collect())
    merged = raw.merge(scored, on=["trade_id", "bar_num"])
    expected = coef["intercept"] + sum(coef[c] * merged[c] for c in tr.FEATURES)
    both = merged["prediction"].notna()
    assert (merged["prediction"].isna() == expected.isna()).all()
    assert np.allclose(merged["prediction"][both], expected[both], rtol=1e-6, atol=1e-6)


def test_unknown_model_and_missing_feature_fail(spark, data_root, tmp_path):
    from strata.operators.models import load_models, score_table
    root = f"{data_root}/odd"
    tr.model_save_and_score(spark, root, str(tmp_path / "m"))
    models = load_models(spark, str(tmp_path / "m"))
    bars = spark.read.parquet(f"{root}/trade_bars.parquet")
    with pytest.raises(KeyError):
        score_table(models, "nope", bars)
    with pytest.raises(ValueError):
        score_table(models, "profit_linear", bars.drop("var12"))
    with pytest.raises(Exception):
        load_models(spark, str(tmp_path / "empty"))


def test_quantiles_within_rank_tolerance(spark, data_root):
    root = f"{data_root}/sf0.01"
    q = tr.trade_profit_quantiles_approx(spark, root).collect()
    raw = duck("SELECT direction, profit FROM trade_bars", root)
    for r in q:
        vals = np.sort(raw.loc[raw["direction"] == r["direction"], "profit"].to_numpy())
        n = len(vals)
        ranks = np.nonzero(vals == r["value"])[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - r["probability"] * n)) <= 0.001 * n + 1


def test_walk_forward_backtest_has_skill(spark, data_root):
    # Folds need a few hundred bars per month to learn; the smaller tables hold only dozens.
    root = f"{data_root}/sf0.1"
    folds = tr.trade_walk_forward_backtest(spark, root).toPandas()
    months = duck("SELECT DISTINCT strftime(time_stamp, '%Y-%m') AS m FROM (" + tr.TRADE_CHECKPOINT_FEATURES_SQL + ")",
                  root)
    expected_folds = len(months) // 7
    assert len(folds) == expected_folds
    assert (folds["rmse"] >= 0).all()
    assert folds["r2"].mean() > 0
