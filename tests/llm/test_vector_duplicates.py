import math
import random

import numpy as np

from herdline.llm import vector_duplicates
from tests.llm.vectors import clustered, odd_vectors, vectors


def _expected(rows, cosine):
    """Links and components from the cosines of all pairs."""
    usable = lambda v: bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)
    units = [np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) if usable(v) else None for _, v, _ in rows]
    links = [set() for _ in rows]
    for i in range(len(rows)):
        for j in range(i):
            same = rows[i][2] is not None and rows[i][2] == rows[j][2] and units[i] is not None and units[j] is not None
            if same and len(units[i]) == len(units[j]) and units[i] @ units[j] >= cosine:
                links[i].add(j)
                links[j].add(i)
    root = [r[0] for r in rows]
    for _ in rows:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(rows))]
    return sorted((r[0], len(links[i]), root[i]) for i, r in enumerate(rows))


def test_links_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(11)
    vecs = clustered(rng, 40, 12, 32, 0.12) + clustered(rng, 2, 90, 32, 0.08) + odd_vectors(32) + odd_vectors(32)
    vecs += vecs[:30] + [vecs[0]] * 20 + [[2 * x for x in vecs[1]]] + clustered(rng, 3, 5, 7, 0.01)
    rows = [(i, v, None if i % 11 == 0 else i % 2) for i, v in enumerate(vecs)]
    for size in (256, 8):  # the second splits bands over many tasks
        monkeypatch.setattr(vector_duplicates, "SLICE", size)
        got = vector_duplicates.vector_links(vectors(spark, rows)).collect()
        assert sorted(map(tuple, got)) == _expected(rows, 0.98)


def test_estimates_are_unbiased_and_within_their_error():
    rng = np.random.default_rng(5)
    one = rng.standard_normal((400, 48))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    aside = rng.standard_normal((400, 48))
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    other = 0.98 * one + math.sqrt(1 - 0.98**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    signs, factors = vector_duplicates.encode(one, 480)
    misses = np.diag(vector_duplicates.estimate(signs, factors, other)) - 0.98
    error = vector_duplicates.standard_error(factors, 48, 480, 0.98)
    assert abs(misses.mean()) < 3 * error.mean() / 20
    assert 0.7 < np.std(misses / error) < 1.3
    assert (np.abs(misses) < vector_duplicates.CONFIDENCE * error).all()


def test_query_keeps_one_of_each_group(spark, tmp_path):
    rows = [(5, [1.0, 0.0], 1), (3, [1.0, 0.01], 1), (4, [0.0, 1.0], 1), (1, [1.0, 0.0], 2), (None, [1.0, 0.0], None), (3, [1.0, 0.01], 1)]
    vectors(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vector_duplicates.embedding_near_copies(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(5, 2, 3, False), (3, 2, 3, True), (3, 2, 3, True), (4, 0, 4, True), (1, 0, 1, True), (None, 0, None, False)], key=str
    )
    assert vector_duplicates.vector_links(vectors(spark, [])).isEmpty()
