"""Whitening against numpy's eigenvectors, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from floodframe.llm import queries, whitening


def table(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(rows)],
                                 "vec_id long, vector array<double>").repartition(3)


def spread_rows(count, dims, seed=0):
    rng = np.random.default_rng(seed)
    return rng.standard_normal((count, dims)) @ rng.standard_normal((dims, dims)) + 50


@pytest.mark.parametrize("rows", [spread_rows(200, 12), spread_rows(5, 12), np.repeat(np.eye(6), 3, axis=0), np.ones((4, 3)),
                                  spread_rows(300, 3), np.eye(1)], ids=["full", "few", "ties", "constant", "narrow", "one"])
def test_components_are_the_eigenvectors_of_the_covariance(spark, rows):
    frame = table(spark, rows)
    model = whitening.fit_whitening(frame)
    covariance = np.cov(rows.T, bias=True).reshape(rows.shape[1], -1)
    values = np.linalg.eigvalsh(covariance)[::-1]
    expected = [value for value in values[:8] if value > 1e-10]
    assert np.allclose(model.variances, expected, rtol=1e-10)
    assert np.allclose(covariance @ model.components.T, model.components.T * model.variances, atol=1e-10 * max(1, values[0]))
    assert np.allclose(model.components @ model.components.T, np.eye(len(expected)), atol=1e-12)
    assert math.isclose(model.total, values.sum(), rel_tol=1e-9, abs_tol=1e-12)
    assert whitening.identity_error(frame, model) < 1e-9


def test_no_rows_have_no_model(spark):
    assert whitening.fit_whitening(table(spark, [[1.0]]).limit(0)) is None


def test_query_columns_against_exact_sums(spark, scratch):
    rng = np.random.default_rng(3)
    rows = [(i, rng.standard_normal(6).astype(np.float32).tolist(), "x") for i in range(60)]
    odd = [(100, None, "x"), (101, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (102, [math.nan] * 6, "x"), (103, [math.inf] * 6, "x"),
           (104, [], "x"), (105, [1.0], "x"), (5, rows[5][1], "x"), (None, rows[6][1], "x")]
    schema = "vec_id long, embedding array<float>, vector string"
    spark.createDataFrame(rows + odd, schema).write.parquet(f"{scratch}/embeddings.parquet")
    kept = rows + odd[-2:]
    whole = [[math.floor(1024 * x) + 100000 for x in row[1]] for row in kept]
    sums = [sum(column) for column in zip(*whole)]
    found = queries.whitened_embeddings(spark, scratch).collect()
    assert len(found) == 6 * len(kept)
    assert {(row.vec_id, row.deviation) for row in found} == {
        (row[0], sum((len(kept) * x - total) ** 2 for x, total in zip(own, sums))) for row, own in zip(kept, whole)}
    assert {row.n for row in found} == {len(kept)} and {row.component for row in found} == set(range(1, 7))
    assert math.isclose(sum({row.component: row.explained for row in found}.values()), 1, rel_tol=1e-9)
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/none/embeddings.parquet")
    spark.createDataFrame(odd[:5], schema).write.parquet(f"{scratch}/bad/embeddings.parquet")
    assert queries.whitened_embeddings(spark, f"{scratch}/none").collect() == []
    assert queries.whitened_embeddings(spark, f"{scratch}/bad").collect() == []
