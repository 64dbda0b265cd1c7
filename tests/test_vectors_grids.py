import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from strata.plans import grids as gd
from strata.plans import vectors as vc
from tests.support import assert_frames_match, duck

ORACLE_CASES = [
    (gd.embedding_grid_convolution, gd.EMBEDDING_GRID_CONVOLUTION_SQL),
    (gd.embedding_grid_median_filter, gd.EMBEDDING_GRID_MEDIAN_FILTER_SQL),
    (gd.embedding_grid_edges, gd.EMBEDDING_GRID_EDGES_SQL),
    (gd.embedding_grid_pooling, gd.EMBEDDING_GRID_POOLING_SQL),
    (gd.embedding_grid_stats, gd.EMBEDDING_GRID_STATS_SQL),
    (gd.embedding_grid_rescale_mask, gd.EMBEDDING_GRID_RESCALE_MASK_SQL),
    (gd.embedding_grid_equalize, gd.EMBEDDING_GRID_EQUALIZE_SQL),
    (gd.embedding_grid_resample, gd.EMBEDDING_GRID_RESAMPLE_SQL),
    (gd.embedding_grid_template_match, gd.EMBEDDING_GRID_TEMPLATE_MATCH_SQL),
    (vc.vector_top_positions, vc.VECTOR_TOP_POSITIONS_SQL),
    (vc.embedding_position_means, vc.EMBEDDING_POSITION_MEANS_SQL),
    (vc.embedding_projection, vc.EMBEDDING_PROJECTION_SQL),
]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_duckdb_sql(spark, data_root, size, query, sql):
    root = f"{data_root}/{size}"
    assert_frames_match(query(spark, root), duck(sql, root), rel=1e-7, abs_=1e-7)


def test_known_convolution_answer(spark):
    from pyspark.sql import functions as F
    from strata.operators import raster
    img = [255.0, 7.0, 3.0, 212.0, 240.0, 4.0, 218.0, 216.0, 230.0]
    df = spark.createDataFrame([(img,)], "img array<double>")
    out = df.select(F.inline(raster.convolve(F.col("img"), ((2, -1),), 3, 3, centre=False))).collect()
    got = {(r["y"], r["x"]): r["value"] for r in out}
    assert got == {(0, 0): -241.0, (0, 1): -1.0, (1, 0): 268.0, (1, 1): -232.0, (2, 0): 214.0, (2, 1): 244.0}


def _valid_matrix(root):
    df = duck("SELECT vec_id, label, embedding FROM embeddings", root)
    keep = df["embedding"].map(lambda e: isinstance(e, (list, np.ndarray)) and len(e) == 64 and not any(
        x is None or x is pd.NA or np.isnan(x) for x in e))
    df = df[keep]
    return df, np.stack(df["embedding"].map(lambda e: np.array(e, dtype=np.float64)).to_numpy())


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_pca_matches_numpy_and_is_whitened(spark, data_root, size):
    root = f"{data_root}/{size}"
    df, x = _valid_matrix(root)
    got = {r["vec_id"]: np.array(r["pc"]) for r in vc.embedding_pca(spark, root).collect()}
    pcs = np.stack([got[i] for i in df["vec_id"]])
    assert np.allclose(pcs.mean(axis=0), 0, atol=1e-8)
    assert np.allclose(pcs.var(axis=0), 1, atol=1e-6)
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(xc.T @ xc / len(x))
    top = np.argsort(vals)[::-1][:8]
    for j, k in enumerate(top):
        v = vecs[:, k] * np.sign(vecs[np.argmax(np.abs(vecs[:, k])), k])
        assert np.allclose(pcs[:, j], xc @ v / np.sqrt(vals[k]), atol=1e-6)


def _check_classifier(pred, root):
    df = duck("SELECT vec_id, label, embedding FROM labelled_vectors WHERE label IS NOT NULL AND len(embedding) = 64 "
              "AND NOT list_contains(list_transform(embedding, lambda e: coalesce(isnan(e), true)), true)", root)
    assert set(pred["vec_id"]) < set(df["vec_id"]) and pred["vec_id"].is_unique
    assert 0.1 < len(pred) / len(df) < 0.3
    train = df[~df["vec_id"].isin(pred["vec_id"])]
    accuracy = (pred["label"] == pred["predicted"]).mean()
    assert accuracy > 0.7 and accuracy >= (pred["label"] == train["label"].value_counts().idxmax()).mean()


@pytest.mark.parametrize("query", [vc.embedding_logistic_classifier, vc.embedding_mlp_classifier])
def test_classifiers_beat_the_most_frequent_label(spark, data_root, query):
    pred = query(spark, f"{data_root}/sf0.01").toPandas()
    _check_classifier(pred, f"{data_root}/sf0.01")
    assert pred["probability"].between(0, 1).all()


def test_kernel_classifier_beats_the_most_frequent_label_and_repeats(spark, data_root):
    a, b = (vc.embedding_svm_classifier(spark, f"{data_root}/sf0.01").toPandas().sort_values("vec_id").reset_index(drop=True)
            for _ in range(2))
    _check_classifier(a, f"{data_root}/sf0.01")
    assert a.equals(b)


def test_fourier_features_are_made_in_small_batches():
    rng = np.random.default_rng(1)
    x, w, b = rng.normal(size=(5000, 64)), rng.normal(size=(64, 16)), rng.normal(size=16)
    batch = pa.RecordBatch.from_pydict({"v": list(x), "id": range(5000)})
    out = list(vc.fourier_batches([batch.slice(7), batch.slice(0, 0), batch.slice(0, 7)], "v", w, b))
    assert max(part.num_rows for part in out) <= 1024
    table = pa.Table.from_batches(out).sort_by("id")
    assert table["id"].to_pylist() == list(range(5000))
    assert np.allclose(table["rff"].to_pylist(), np.sqrt(2 / 16) * np.cos(x @ w + b))


def test_grid_search_chooses_one(spark, data_root):
    root = f"{data_root}/sf0.01"
    g = vc.embedding_grid_search(spark, root).toPandas()
    assert list(g["c"]) == list(vc.C_GRID)
    assert g["chosen"].sum() == 1 and g["validation_accuracy"].between(0, 1).all()
    best = g["validation_accuracy"].max()
    assert g.loc[g["chosen"], "validation_accuracy"].iloc[0] == best
    assert g.loc[g["validation_accuracy"] == best].index[0] == g.index[g["chosen"]][0]


def test_augment_is_reproducible(spark, data_root):
    root = f"{data_root}/sf0.001"
    a = gd.embedding_grid_augment(spark, root).orderBy("vec_id", "copy").collect()
    b = gd.embedding_grid_augment(spark, root).orderBy("vec_id", "copy").collect()
    assert a == b and all(len(r["augmented"]) == 64 for r in a)
