import os

import numpy as np
import pytest

from estatelake.operators.vector_index import VectorIndex
from estatelake.plans.vectors import build_vector_index

SCHEMA = "vec_id long, embedding array<double>"


def true_neighbours(rows, k=10):
    """The similarity of each usable vector's k-th neighbour, and all similarities, by comparing every pair."""
    rows = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all() and any(v)}
    out = {}
    for dims in {len(v) for v in rows.values()}:
        ids = [i for i, v in rows.items() if len(v) == dims]
        x = np.array([rows[i] / np.linalg.norm(rows[i]) for i in ids])
        near = x @ x.T
        np.fill_diagonal(near, -np.inf)
        for i, own in zip(ids, near):
            best = np.sort(own[own > -np.inf])[::-1][:k]
            out[i] = best, dict(zip(ids, own))
    return out


def recall(found, true):
    """Share of right neighbours; everything else about the rows must hold exactly."""
    by_id = {}
    for r in found:
        by_id.setdefault(r.vec_id, []).append(r)
    assert by_id.keys() == {i for i, (best, _) in true.items() if len(best)}
    right = total = 0
    for i, rows in by_id.items():
        best, near = true[i]
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(best) + 1)) and len({r.neighbour for r in rows}) == len(best)
        assert all(abs(near[r.neighbour] - r.similarity) < 1e-9 for r in rows) and i not in {r.neighbour for r in rows}
        assert [(-r.similarity, r.neighbour) for r in rows] == sorted((-r.similarity, r.neighbour) for r in rows)
        right += sum(r.similarity >= best[-1] - 1e-6 for r in rows)
        total += len(rows)
    return right / total


@pytest.mark.parametrize("spread", [0.2, 5.0])
def test_recall_with_many_cells(spark, tmp_path, spread):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + spread * rng.normal(size=16)).tolist()) for i in range(3000)]
    rows += [(10_000 + i, rows[0][1]) for i in range(300)]      # one very common vector
    rows += [(20_000, None), (20_001, []), (20_002, [0.0] * 16), (20_003, [float("nan")] * 16), (20_004, [None] * 16),
             (20_005, [1.0, 2.0]), (20_006, [2.0, 1.0]), (20_007, [1.0]), (20_008, [1e200, 0.0]), (20_009, [1e-200, 1e-200])]
    VectorIndex.build(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "index"), cell_rows=100)
    index = VectorIndex(spark, str(tmp_path / "index"))
    assert len(index.centres[16]) > 20 and index.recall >= 0.95
    if spread < 1:
        assert index.probes < 10            # grouped vectors need few cells
    with np.errstate(over="ignore"):
        small = [(i, (np.array(v) / max(np.abs(v))).tolist() if v and None not in v and any(v) else v) for i, v in rows]
    assert recall(index.search(index.vectors.drop("cell")).collect(), true_neighbours(small)) >= 0.9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_finds_true_neighbours(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert recall(build_vector_index(spark, path).collect(), true_neighbours(rows)) == 1.0


def test_no_vectors(spark, tmp_path):
    index = VectorIndex.build(spark.createDataFrame([], SCHEMA), str(tmp_path / "index"))
    assert index.search(index.vectors.drop("cell")).count() == 0
