"""Near-duplicate vectors and connected components against brute force."""

import numpy as np
import pytest

from marketlens.llm.components import connected_components
from marketlens.llm.vectors import near_duplicate_vectors


@pytest.mark.parametrize("block_rows", [8192, 4])
def test_links_equal_brute_force(spark, block_rows):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 20))
    near = np.repeat(base[:15], 6, axis=0)
    points = np.vstack([base, near + rng.normal(size=near.shape) * 0.2, base[:5], base[:5], 3 * base[:2]])
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(points)]
    odd = [None, [], [0.0] * 20, [float("nan")] + [1.0] * 19, [float("inf")] * 20, [None] + [1.0] * 19, [1.0, 2.0]]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, rows[0][1], None)]
    table = spark.createDataFrame(rows, "id long, vector array<double>, label int")
    got = {r.id: r for r in near_duplicate_vectors(table, block_rows=block_rows).collect()}
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.arange(len(points))[:, None] % 2 == np.arange(len(points)) % 2)
    np.fill_diagonal(linked, False)
    group = np.arange(len(points))
    for _ in group:
        group = np.minimum(group, np.where(linked, group[None, :], len(points)).min(1))
    assert len(got) == len(rows)
    found = sum(got[k].n_links for k in range(len(points)))
    assert found >= 0.97 * linked.sum() and all(got[k].n_links <= linked[k].sum() for k in range(len(points)))
    assert np.mean([got[k].component_id == group[k] for k in range(len(points))]) >= 0.97
    assert all(got[k].n_links == 0 and got[k].component_id == k and got[k].kept for k in got if k >= 1000)


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "id long, vector array<float>, label int")).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3), (140, 139), (139, 140)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 141)}}
