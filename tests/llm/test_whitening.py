import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm.jacobi_davidson import largest_eigenpairs, minres
from starloom.llm.whitening import fixed_point, whiten, whitened_embeddings


@pytest.mark.parametrize("size", [1, 5, 40, 300])
def test_eigenpairs_equal_the_dense_solution(size):
    rng = np.random.default_rng(size)
    a = rng.standard_normal((size, size)) * np.geomspace(1, 1e-3, size)
    a = a.T @ a
    calls = []
    values, vectors, norms = largest_eigenpairs(lambda x: calls.append(1) or a @ x, size, 8)
    want = np.linalg.eigvalsh(a)[::-1][:8]
    assert values == pytest.approx(want, rel=1e-11)
    assert norms.max() < 1e-12 * want[0] and np.abs(vectors.T @ vectors - np.eye(len(want))).max() < 1e-12
    assert len(calls) < 150


def test_minres_solves_indefinite_systems():
    rng = np.random.default_rng(1)
    a = rng.standard_normal((20, 20))
    a, b = a + a.T, rng.standard_normal((20, 3))
    assert a @ minres(lambda x: a @ x, b, 40) == pytest.approx(b, abs=1e-6)


def test_components_of_all_embeddings_equal_a_dense_solution(spark, data_dir):
    root = f"{data_dir}/odd"  # holds null vectors
    rows = whitened_embeddings(spark, root).collect()
    table = spark.read.parquet(f"{root}/embeddings.parquet").where("embedding is not null").collect()
    x = {r.vec_id: [int(np.floor(1024 * float(c))) + 100_000 for c in r.embedding] for r in table}
    matrix = np.array(list(x.values()), object)
    n, sums = len(x), matrix.sum(axis=0)
    centred = ((n * matrix - sums) / n).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    assert len(rows) == 8 * n and {r.component for r in rows} == set(range(1, 9))
    got = np.zeros((n, 8))
    at = {v: i for i, v in enumerate(x)}
    for r in rows:
        got[at[r.vec_id], r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum((n * matrix[at[r.vec_id]] - sums) ** 2) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(centred.T @ centred / n), rel=1e-9)
    want = centred @ vectors / np.sqrt(values)
    want *= np.sign(np.sum(want * got, axis=0))
    assert np.abs(want - got).max() < 1e-8


def test_odd_vectors(spark):
    # Vectors made up for the test: repeated, null, broken, of another length, without an id.
    nan = float("nan")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [2.0, 4.0]), (3, None), (4, [nan, 1.0]), (5, [None, 1.0]), (6, [1.0]), (7, [])]
    table = spark.createDataFrame(rows, "vec_id int, e array<float>").withColumn("n", F.lit("clash"))
    table = table.withColumn("v", fixed_point("e", 10))
    got = sorted(whiten(table, "v").collect(), key=str)
    assert [r.vec_id for r in got] == [1, 1, None] and {r.component for r in got} == {1} and {r.n for r in got} == {3}
    assert got[0].explained == pytest.approx(1) and abs(got[2].whitened) == pytest.approx(2**0.5)
    assert whiten(table.where("vec_id = 1"), "v").collect() == []
    assert whiten(table.limit(0), "v").collect() == []


def test_deviations_beyond_a_long_are_null(spark):
    table = spark.createDataFrame([(1, [0]), (2, [4 * 10**9])], "vec_id int, vector array<bigint>")
    assert [r.deviation for r in whiten(table).collect()] == [None, None]
