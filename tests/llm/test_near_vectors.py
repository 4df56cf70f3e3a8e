import numpy as np

from tidewater.llm.near_vectors import near_duplicate_vectors


def test_pairs_that_differ_in_one_dimension_are_linked(spark, monkeypatch):
    """Similar vectors lie on both sides of a border between cells, one side far from it. All vectors are made up."""
    monkeypatch.setattr("tidewater.llm.near_vectors.CELL_ROWS", 100)
    rng, rows = np.random.default_rng(5), []
    for i in range(400):
        vector = rng.standard_normal(64) * 0.002
        vector[[0, 32]] += 1
        vector[1] = (0.25, -0.014)[i % 2] if i < 100 else (0.5, -0.5)[i % 2]
        rows.append((i, vector.tolist(), 1))
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    want = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate(want.tolist()))


def test_each_vector_length_has_its_links(spark):
    rows = [(i, [1.0, i // 2, 2.0, -1.0 * (i // 2)], 1) for i in range(6)] + [(6, [1.0] * 9, 1), (7, [2.0], 1), (8, [3.0], 1)]
    rows = [(i, [float(x) for x in v], label) for i, v, label in rows]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.999).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        **{i: (1, i // 2 * 2) for i in range(6)}, 6: (0, 6), 7: (1, 7), 8: (1, 7)}
