"""Whitened components against a direct eigendecomposition. All vectors are made up for the test."""

import numpy as np
import pytest

from saldo.llm import queries
from saldo.llm.whitening import ORIGIN, Spectrum, whitened_components

SCHEMA = "vec_id long, embedding array<float>, n string, x string"


def grid(vectors):
    return (np.floor(64 * np.asarray(vectors, np.float32).astype(float)) + ORIGIN).astype(np.int64)


@pytest.mark.parametrize("rows", ["spread", "copies", "few"])
def test_rank_one_updates_and_merges_equal_the_scatter_of_all_rows(rows):
    rng = np.random.default_rng(1)
    x = {"spread": grid(rng.normal(size=(300, 12)) * np.linspace(0.01, 9, 12)), "copies": np.repeat(grid(rng.normal(size=(4, 12))), 40, axis=0),
         "few": grid(rng.normal(size=(3, 12)))}[rows]
    whole = Spectrum.empty(12)
    for part in np.array_split(x, 3):
        own = Spectrum.empty(12)
        for vector in part:
            own.add(vector)
        whole.merge(own)
    apart = x - x.mean(axis=0)
    scatter = apart.T @ apart
    assert whole.n == len(x) and (whole.sums == x.sum(axis=0)).all()
    assert np.allclose(whole.basis.T @ whole.basis, np.eye(12), atol=1e-12)
    assert np.allclose(whole.basis * whole.values @ whole.basis.T, scatter, atol=1e-8 * np.trace(scatter))


def test_components_equal_a_direct_decomposition(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(400, 40)) @ rng.normal(size=(40, 40)) / 9).astype(np.float32)
    odd = [(900, None), (901, [None] * 40), (902, [float("nan")] * 40), (903, [float("inf")] * 40), (904, []), (905, [1.0])]
    rows = [(i, v.tolist(), "a", "b") for i, v in enumerate(vectors)] + [(5, vectors[5].tolist(), "a", "b")] + [(*r, "a", "b") for r in odd]
    spark.createDataFrame(rows, SCHEMA).repartition(20).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.embedding_components(spark, str(tmp_path)).toPandas()
    x = grid([*vectors, vectors[5]])
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 401 * 32 and set(found.n) == {401} and found.identity_error.max() < 1e-9
    table = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    sign = np.sign((table * expected[:400, :32]).sum(axis=0))
    assert np.allclose(table * sign, expected[:400, :32], atol=1e-8)
    assert np.allclose(found.groupby("component").explained.first(), values[::-1][:32] / values.sum(), rtol=1e-9)
    deviation = {i: sum((401 * int(a) - int(b)) ** 2 for a, b in zip(x[i], x.sum(axis=0), strict=True)) for i in range(400)}
    assert all(deviation[i] == d for i, d in zip(found.vec_id, found.deviation, strict=True))


def test_tables_without_spread(spark):
    none = spark.createDataFrame([(1, None, "a", "b")], SCHEMA)
    assert whitened_components(none).count() == whitened_components(none.limit(0)).count() == 0
    rows = whitened_components(spark.createDataFrame([(1, [1.0, 2.0], "a", "b")] * 3, SCHEMA)).collect()
    assert [(r.component, r.deviation, r.whitened, r.explained) for r in rows] == [(1, 0, 0, 0), (2, 0, 0, 0)] * 3
