"""Whitening against a dense eigendecomposition, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebell.llm import jobs, whitening
from closebell.llm.rank_one import add_vector
from closebell.session import ship_package


@pytest.mark.parametrize("dims,rows,kind", [(1, 4, "plain"), (9, 30, "plain"), (9, 5, "plain"), (8, 40, "equal"), (12, 60, "whole")])
def test_rank_one_updates_equal_the_whole_decomposition(dims, rows, kind):
    rng = np.random.default_rng(dims * rows)
    vectors = rng.normal(size=(rows, dims)) * 10.0 ** rng.integers(-3, 3, dims)
    if kind == "equal":
        vectors[:, 1] = vectors[:, 0]
        vectors[::2] = vectors[0]
    if kind == "whole":
        vectors = np.round(vectors)
    values, basis = np.zeros(dims), np.eye(dims)
    for vector in vectors:
        values, basis = add_vector(values, basis, vector)
    total = vectors.T @ vectors
    scale = np.linalg.norm(total)
    assert np.allclose(values, np.linalg.eigvalsh(total), atol=1e-9 * scale)
    assert np.allclose(basis.T @ basis, np.eye(dims), atol=1e-12)
    assert np.allclose(basis * values @ basis.T, total, atol=1e-9 * scale)


def test_whitened_vectors_are_uncorrelated(spark):
    ship_package(spark)
    rng = np.random.default_rng(4)
    data = np.floor(rng.normal(size=(700, 6)) @ rng.normal(size=(6, 6)) * 64).astype(int) + 10**6
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(data)] + [(-1, None, ""), (-2, [], ""), (-3, [1, 2], "")]
    frame = spark.createDataFrame(rows, "vec_id long, v array<long>, whitened string").repartition(40)  # three levels
    model = whitening.fit_whitening(frame, "v", 4)
    assert (model.rows, model.sums.tolist()) == (700, data.sum(axis=0).tolist())
    variances = np.linalg.eigvalsh(np.cov(data.T, bias=True))[::-1]
    assert np.allclose(model.variances, variances[:4], rtol=1e-11) and np.isclose(model.total_variance, variances.sum())
    whitened = whitening.whiten(frame, "v", model)
    assert whitening.identity_error(whitened) < 1e-10
    found = {r.vec_id: r.whitened for r in whitened.collect()}
    assert len(found) == 703 and found[-1] is found[-2] is found[-3] is None
    assert np.allclose(np.cov(np.array([found[i] for i in range(700)]).T, bias=True), np.eye(4), atol=1e-10)


def test_tables_without_variance_or_vectors(spark):
    equal = spark.createDataFrame([(i, [3.5, 2.0]) for i in range(5)], "vec_id long, v array<double>")
    model = whitening.fit_whitening(equal, "v", 2)
    assert len(model.variances) == 0
    whitened = whitening.whiten(equal, "v", model)
    assert [r.whitened for r in whitened.collect()] == [[]] * 5 and whitening.identity_error(whitened) is None
    assert whitening.fit_whitening(equal.filter("false"), "v", 2) is None


def test_vectors_with_gaps_take_no_part(spark, tmp_path):
    good = [(i, [float(i), 1.0 / (i + 1)]) for i in range(20)]
    bad = [(20, None), (21, [1.0, None]), (22, [float("nan"), 0.0]), (23, [float("inf"), 0.0]), (3, [5.0, 5.0])]
    frame = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>").withColumn("deviation", F.lit("clash"))
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(found) == 21 * 2 and {r.vec_id for r in found} == set(range(20))
    assert {r.n for r in found} == {21} and max(r.identity_error for r in found) < 1e-10
    steps = np.array([[np.floor(64 * x) + 10**6 for x in v] for _, v in good + bad[-1:]], np.int64)
    exact = sorted(((21 * steps - steps.sum(axis=0)) ** 2).sum(axis=1).tolist())
    assert sorted(r.deviation for r in found if r.component == 1) == exact
