"""Manifests, whitening and language prediction against brute force and held-out rows.

All rows here are made up for the tests.
"""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import language, manifest, whitening


def simple_tree(nodes):
    """The root over ``nodes`` and, per node, the hashes before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, path in enumerate(paths):
            run = at[k] // 3 * 3
            path.append(("".join(nodes[run : at[k]]), "".join(nodes[at[k] + 1 : run + 3])))
            at[k] //= 3
        nodes = [sha256("".join(nodes[k : k + 3]).encode()).hexdigest() for k in range(0, len(nodes), 3)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_tree_built_row_by_row(spark, scratch, levels):
    rng = random.Random(levels)
    rows = [(k, "large", f"text {k}") for k in range(100)] + [(k, rng.choice([None, "", "a", "é"]), None) for k in range(20)]
    rows += [(200 + k, f"single {k}", "") for k in range(5)] + [(None, "a", "x"), (7, "large", "text 7"), (8, "large", "other")]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "path long, source string, position string").repartition(5)
    leaves = docs.withColumn("leaf", manifest.row_hash(F.col("path"), F.col("position"))).withColumnRenamed("path", "key")
    found = manifest.write_manifest(leaves, scratch + "/m", "source", "key", "leaf", levels)
    assert found.columns == ["key", "source", "position", "leaf", "path", "subroot", "root"]
    found = found.withColumn("folded", manifest.fold_path(F.col("leaf"), F.col("path"))).collect()

    groups = {}
    for key, source, text in rows:
        sized = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text))
        groups.setdefault(source, []).append(((key is not None, key or 0), sha256(sized.encode()).hexdigest()))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: simple_tree([leaf for _, leaf in sorted(groups[n])]) for n in names}
    root, above = simple_tree([trees[n][0] for n in names])
    expected = []
    for n, top in zip(names, above, strict=True):
        for (_, leaf), path in zip(sorted(groups[n]), trees[n][1], strict=True):
            expected.append((leaf, path + top, trees[n][0]))
    got = [(r.leaf, [tuple(s) for s in r.path], r.subroot) for r in found]
    assert sorted(got) == sorted(expected)
    assert {r.root for r in found} == {r.folded for r in found} == {root}


def test_stored_order_of_a_tree_is_a_permutation():
    for rows in range(1, 9):
        places = np.concatenate([manifest.place(rows, d, np.arange(3**d)) for d in range(rows)])
        assert sorted(places) == list(range(manifest.tree_size(rows)))


def test_manifest_of_no_rows(spark, scratch):
    none = spark.createDataFrame([], "id long, source string, leaf string")
    assert manifest.write_manifest(none, scratch + "/m", "source", "id", "leaf").count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_eigenvectors_of_close_and_equal_eigenvalues(size):
    rng = np.random.default_rng(size)
    for values in (np.ones(size), 1 + np.arange(size) * 1e-11, np.logspace(0, -12, size), np.arange(size) // 2 - 3.0, np.zeros(size)):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        matrix = turn @ np.diag(values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.symmetric_eigen(matrix)
        assert np.all(np.diff(found) <= 1e-15) and np.abs(np.sort(found) - np.sort(values)).max() < 1e-13
        assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-13
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * size


def test_whitening_equals_exact_arithmetic(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + 40).astype(np.float32)
    rows = [(k, [float(c) for c in v], "x") for k, v in enumerate(vectors)]
    rows += [(0, rows[0][1], "x"), (None, rows[1][1], None)]
    odd = [None, [], [1.0] * 4, [None] * 5, [float("nan")] * 5, [float("inf")] + [0.0] * 4]
    table = spark.createDataFrame(rows + [(900, v, "x") for v in odd], "id long, vector array<float>, component string")
    found = whitening.whiten(table.repartition(4), components=3).collect()
    units = np.array([[int(np.floor(1024 * c)) + 100_000 for c in v] for _, v, _ in rows], dtype=object)
    n, away = len(units), len(units) * units - units.sum(axis=0)
    values, turn = np.linalg.eigh((away.T @ away / n**3).astype(float))
    white = (away / n).astype(float) @ turn[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert len(found) == 3 * n and {r.n for r in found} == {n}
    assert {(r.id, int(r.deviation)) for r in found} == {(k, int(d)) for (k, _, _), d in zip(rows, (away**2).sum(axis=1), strict=True)}
    for c in range(3):
        own = np.sort([abs(r.whitened) for r in found if r.component == c + 1])
        assert np.abs(own - np.sort(np.abs(white[:, c]))).max() < 1e-9
    assert max(r.identity_error for r in found) < 1e-12


def test_whitening_of_equal_and_missing_vectors(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, vector array<double>")
    assert {(r.component, r.whitened, r.explained, r.identity_error) for r in whitening.whiten(same).collect()} == {
        (1, None, 0.0, None), (2, None, 0.0, None)}
    assert whitening.whiten(same.where("id > 9")).count() == 0


SYLLABLES = {"first": "ka to mi re su", "second": "sch ung ein der cht", "third": "при ова но сти"}


def invented(rng, name, n):
    parts = SYLLABLES[name].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 3))) for _ in range(n))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(k, name := rng.choice(list(SYLLABLES)), invented(rng, name, rng.choice([4, 40, 400])), "x") for k in range(300)]
    docs = spark.createDataFrame(rows, "id long, lang string, text string, score string")
    net = language.fit(docs.where("id % 3 <> 0"))
    found = language.predict(docs.where("id % 3 = 0"), net).collect()
    assert sum(r.lang == r.language for r in found) >= 0.98 * len(found)
    assert all(0 <= r.score <= 1 for r in found)
    # A text that changes its language late is judged as a whole.
    late = invented(rng, "first", 200) + " " + invented(rng, "second", 5_000)
    odd = [(1, None), (2, ""), (3, " 12, \n"), (4, late), (5, late)]
    got = {r.id: r.language for r in language.predict(spark.createDataFrame(odd, "id long, text string"), net).collect()}
    assert got == {1: "und", 2: "und", 3: "und", 4: "second", 5: "second"}


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, None, "some text"), (2, "a", None)], "id long, lang string, text string")
    assert language.fit(docs) is None
    assert [(r.language, r.score) for r in language.predict(docs, None).collect()] == [("und", 0.0)] * 2
    assert language.predict(docs.where("id > 5"), None).count() == 0


def test_windows_hold_every_run_of_bytes():
    import pyarrow as pa

    rng = random.Random(5)
    texts = [None, "", "ab", *("".join(rng.choice("abcdefgh ") for _ in range(n)) for n in (252, 253, 254, 256, 257, 509, 3_000))]
    windows, owner = language.cut_windows(pa.array(texts))
    for k, text in enumerate(texts):
        own = [bytes(w) for w, o in zip(windows, owner, strict=True) if o == k]
        runs = {(text or "").encode()[i : i + 4] for i in range(len(text or "") - 3)}
        assert own and runs <= {w[i : i + 4] for w in own for i in range(len(w) - 3)}
