import pytest
from strata.plans import trades as tr


def test_equity_runs_on_over_blocks_of_trades(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(tr, "EQUITY_BLOCK", 3)
    results = [-2.0, 5.0, 1.0, -4.0, -4.0, 3.0, 9.0, -1.0, -1.0, -20.0, 4.0]  # made up
    rows = [(k, k, r) for k, r in enumerate(results)]
    got = tr.equity_curve(spark.createDataFrame(rows[::-1], "trade_id long, closed_at int, result double")).orderBy("place").collect()
    equity, peak = 0.0, 0.0
    for r, result in zip(got, results):
        equity += result
        peak = max(peak, equity)
        assert (r["result"], r["equity"], r["peak"], r["drawdown"]) == (result, equity, peak, peak - equity)
