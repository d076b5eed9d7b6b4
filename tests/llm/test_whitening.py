"""Whitening against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from larkspur.llm import jobs
from larkspur.llm.bidiagonal import right_singular_vectors, squared_singular_values
from larkspur.llm.whitening import fit_whitening, fixed_point, whiten, whitening_error


def matrices():
    random = np.random.default_rng(2)
    left, right = (np.linalg.qr(random.standard_normal((30, 30)))[0] for _ in range(2))
    yield "one", np.array([[3.0]])
    yield "random", random.standard_normal((64, 64))
    yield "graded", np.triu(random.standard_normal((40, 40))) * np.logspace(0, -12, 40)[:, None]
    yield "repeated", left @ np.diag([5.0] * 10 + [3.0] * 5 + [1.0] * 15) @ right
    yield "close", left @ np.diag(1 + np.arange(30) * 1e-9) @ right
    yield "low rank", random.standard_normal((30, 5)) @ random.standard_normal((5, 30))
    yield "identity", np.eye(12)
    yield "zero", np.zeros((4, 4))


@pytest.mark.parametrize(("name", "matrix"), list(matrices()))
def test_singular_vectors(name, matrix):
    values, vectors = right_singular_vectors(matrix, len(matrix))
    expected = np.linalg.svd(matrix, compute_uv=False)
    size = max(expected[0], 1e-300)
    assert np.allclose(np.sqrt(values), expected, rtol=0, atol=1e-13 * size)
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-8
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * values).max() <= 1e-8 * size ** 2


def test_small_singular_values_are_accurate():
    matrix = np.diag(np.logspace(0, -30, 16)) + np.diag(np.logspace(-1, -31, 16)[:-1], 1)
    found = np.sqrt(squared_singular_values(np.diag(matrix), np.diag(matrix, 1)))
    assert np.prod(found) == pytest.approx(np.prod(np.diag(matrix)), rel=1e-12)  # the determinant needs every value


def vectors(spark, n=400, size=12):
    random = np.random.default_rng(4)
    rows = (random.standard_normal((n, size)) * np.linspace(1, 3, size)).astype(np.float32)
    rows[:, 3] = 0.25  # one entry is the same in all vectors
    odd = [(n, None, "a"), (n + 1, [1.0] * (size - 1) + [None], "a"), (n + 2, [float("nan")] * size, "a"),
           (n + 3, [float("inf")] * size, "a")]
    data = [(i, [float(x) for x in row], "b") for i, row in enumerate(rows)]
    return rows, spark.createDataFrame([*data, *odd, data[0]], "vec_id long, embedding array<float>, deviation string")


def test_whitened_components(spark):
    rows, frame = vectors(spark)
    x = np.floor(np.concatenate((rows, rows[:1])).astype(float) * 1024).astype(int) + 5
    fixed = fixed_point(frame, "embedding", 1024, 5).repartition(40)
    fitted = fit_whitening(fixed, 20)
    got = sorted(whiten(fixed, fitted).collect())
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ directions[:, :0:-1] / np.sqrt(values[:0:-1])  # but the direction that does not vary
    order = [r["vec_id"] for r in got]
    whitened = np.array([r["whitened"] for r in got])
    expected = expected[order]
    assert whitened.shape == (n, 11)
    assert np.abs(whitened - expected * np.sign((whitened * expected).sum(0))).max() < 1e-9
    assert [int(r["deviation"]) for r in got] == [int(((n * x[i] - sums) ** 2).sum()) for i in order]
    assert whitening_error(fixed, fitted) < 1e-12
    assert fitted.total_variance == pytest.approx(values.sum())


def test_deviations_beyond_a_long(spark):
    frame = spark.createDataFrame([(i, [i << 31, -(i << 30)]) for i in range(8)], "vec_id long, embedding array<long>")
    got = {r["vec_id"]: int(r["deviation"]) for r in whiten(frame, fit_whitening(frame, 2)).collect()}
    assert got == {i: (8 * (i << 31) - (28 << 31)) ** 2 + (8 * (i << 30) - (28 << 30)) ** 2 for i in range(8)}


def test_job(spark, tmp_path):
    _, frame = vectors(spark)
    frame.write.parquet(f"{tmp_path}/some/embeddings.parquet")
    got = jobs.whitened_embeddings(spark, f"{tmp_path}/some")
    assert got.count() == 401 * 8 and got.schema.simpleString() == (
        "struct<vec_id:bigint,component:int,n:bigint,deviation:bigint,whitened:double,explained:double,identity_error:double>")
    for name, rows in (("none", frame.limit(0)), ("one", frame.where("vec_id = 1")), ("null", frame.where("vec_id = 400"))):
        rows.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        empty = jobs.whitened_embeddings(spark, f"{tmp_path}/{name}")
        assert empty.count() == 0 and empty.columns == got.columns
