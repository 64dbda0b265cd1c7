import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from strata.plans import documents as dc
from strata.plans import incidents as inc
from strata.sources.tables import read_table
from tests.support import assert_frames_match, duck

ORACLE_CASES = [
    (inc.weekly_beat_error_by_income_band, inc.WEEKLY_BEAT_ERROR_BY_INCOME_BAND_SQL),
    (inc.demographics_describe, inc.DEMOGRAPHICS_DESCRIBE_SQL),
]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_duckdb_sql(spark, data_root, size, query, sql):
    root = f"{data_root}/{size}"
    assert_frames_match(query(spark, root), duck(sql, root), rel=1e-7, abs_=1e-7)


def test_keyed_sample_is_stable_and_sized(spark, data_root):
    root = f"{data_root}/sf0.1"
    a = {r[0] for r in inc.incident_sample_keyed(spark, root).collect()}
    n = duck("SELECT count(DISTINCT incident_id) AS n FROM incidents", root)["n"][0]
    assert abs(len(a) - n * 0.001) <= 4 * math.sqrt(n * 0.001 * 0.999) + 1
    b = {r[0] for r in inc.incident_sample_keyed(spark, root).repartition(5).collect()}
    assert a == b


def test_stratified_sample_laws(spark, data_root):
    root = f"{data_root}/sf0.01"
    rows = inc.district_stratified_sample(spark, root).toPandas()
    assert (rows["copies"] >= 1).all() and rows["incident_id"].is_unique
    cur = duck("SELECT district, count(DISTINCT incident_id) AS n FROM incidents GROUP BY 1", root)
    for district, n in cur.itertuples(index=False, name=None):
        rate = 0.05 if district == "001" else 0.01
        got = rows.loc[rows["district"].isna() if district is None else rows["district"] == district, "copies"].sum()
        assert abs(got - n * rate) <= 4 * math.sqrt(n * rate) + 1


def test_approx_distinct_blocks_within_tolerance(spark, data_root):
    root = f"{data_root}/sf0.01"
    exact = duck(r"""SELECT district, count(DISTINCT upper(regexp_replace(regexp_replace(block, '^\s+|\s+$', '', 'g'),
                     '\s+', ' ', 'g'))) AS n FROM incidents GROUP BY 1""", root)
    got = {r["district"]: r["estimated_blocks"] for r in inc.district_distinct_blocks_approx(spark, root).collect()}
    assert len(got) == len(exact)
    for d, n in exact.itertuples(index=False, name=None):
        assert abs(got[d] - n) <= 0.05 * n


def test_warehouse_load_is_repeatable(spark, data_root, tmp_path):
    root = f"{data_root}/odd"
    first = inc.load_incident_warehouse(spark, root, "wh_test", str(tmp_path / "tsv")).collect()
    second = inc.load_incident_warehouse(spark, root, "wh_test", str(tmp_path / "tsv-again")).collect()
    assert sorted(first, key=str) == sorted(second, key=str)
    expected = duck(inc.INCIDENT_WAREHOUSE_LOAD_SQL, root)
    assert_frames_match(spark.table("wh_test.yearly_district_summary"), expected)
    assert spark.table("wh_test.current_incidents").select("incident_id").distinct().count() == \
        spark.table("wh_test.current_incidents").count()


def test_panel_has_lagged_targets(spark, data_root):
    root = f"{data_root}/sf0.01"
    panel = inc.beat_week_panel(spark, root)
    cols = set(panel.columns)
    assert {"total_crimes", "total_crimes_lag_4", "avg_close", "population"} <= cols
    assert panel.select("beat", "iso_year", "iso_week").distinct().count() == panel.count()
    assert panel.where(F.col("total_crimes") != F.col("total_violent") + F.col("total_non_violent")).count() == 0


def test_forecast_models_report(spark, data_root):
    root = f"{data_root}/sf0.01"
    rows = {r["model"]: r for r in inc.beat_week_forecast_models(spark, root).collect()}
    assert set(rows) == {"linear", "forest", "boosted"}
    assert all(r["rmse"] >= 0 and r["rows"] > 0 for r in rows.values())


def test_document_tree_split_and_accuracy(spark, data_root):
    root = f"{data_root}/sf0.1"
    pred = dc.document_quality_tree(spark, root).toPandas()
    assert pred["doc_id"].is_unique
    labels = duck("SELECT doc_id, quality FROM labels WHERE quality IS NOT NULL", root)
    train = labels[~labels["doc_id"].isin(pred["doc_id"])]
    majority = train["quality"].value_counts().idxmax()
    acc = (pred["quality"] == pred["predicted"]).mean()
    assert acc >= (pred["quality"] == majority).mean()


def test_a_saved_network_embeds_every_document(spark, data_root, tmp_path):
    from pyspark.ml.classification import MultilayerPerceptronClassificationModel
    from pyspark.ml.linalg import Vectors
    root, path = f"{data_root}/sf0.01", str(tmp_path / "encoder")
    dc.train_encoder(read_table(spark, root, "documents"), read_table(spark, root, "labels"), path)
    out = dc.pretrained_batch_inference(spark, root, path).toPandas()
    texts = duck("SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id)", root).set_index("doc_id")
    assert len(out) == len(texts) and set(out["doc_id"]) == set(texts.index)
    network = MultilayerPerceptronClassificationModel.load(path)
    last = network.weights.toArray()[(dc.ENCODER_LAYERS[0] + 1) * dc.ENCODER_LAYERS[1]:]
    right, marked = 0, texts["quality"].dropna()
    for doc, embedding in out[out["doc_id"].isin(marked.index)].head(60).itertuples(index=False):  # the embedding is what the network's last layer sees
        raw = network.predictRaw(Vectors.dense(dc.trigram_counts([texts.loc[doc, "text"]])[0])).toArray()
        assert np.allclose(last[:-2].reshape(2, -1, order="F") @ embedding + last[-2:], raw, atol=1e-4)
        right += marked[doc] == raw.argmax()
    assert right > 50


def test_document_tree_handles_missing_categories(spark, data_root):
    root = f"{data_root}/odd"
    pred = dc.document_quality_tree(spark, root).toPandas()
    assert len(pred) > 0 and pred["doc_id"].is_unique
