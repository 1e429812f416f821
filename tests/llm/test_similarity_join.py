import random

import numpy as np

from herdline.llm import similarity_join
from herdline.llm.components import connected_components
from tests.llm.texts import documents, odd_texts, prose, shingles


def _components(links, nodes):
    at = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            at[a] = at[b] = min(at[a], at[b])
    return at


def _near_copies(rng):
    """Families of copies with ever more words changed, so that links form chains."""
    texts = []
    for n_words in (9, 12, 15, 30, 80, 400):
        words = prose(rng, n_words).split()
        for _ in range(14):
            texts.append(" ".join(words))
            if rng.random() < 0.6:
                words[rng.randrange(n_words)] = f"new{rng.randrange(10**6)}"
    return texts


def _expected(texts, words, percent):
    sets = [shingles(t, words) for t in texts]
    links = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    return sets, _components(links, range(len(sets)))


def test_groups_equal_brute_force(spark, monkeypatch):
    texts = _near_copies(random.Random(1)) + odd_texts() + odd_texts()
    for words, percent, block in ((3, 90, 256), (5, 80, 3)):  # the second case splits its families
        monkeypatch.setattr(similarity_join, "BLOCK", block)
        sets, components = _expected(texts, words, percent)
        got = similarity_join.similarity_groups(documents(spark, texts), words, percent).collect()
        assert len(got) == len(texts)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), components[i]) for i, s in enumerate(sets)}


def test_similar_sets_share_a_candidate_key():
    rng = np.random.default_rng(3)
    for size in [*range(1, 60), 150, 700, 5000]:
        for percent in (80, 90):
            one = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
            other = one.copy()
            swaps = int(size * (100 - percent) / (100 + percent))
            other[rng.permutation(size)[:swaps]] = rng.integers(0, 2**63, swaps).astype(np.uint64)
            other = np.unique(other)
            if (one == other).all():
                continue
            assert np.intersect1d(similarity_join.candidate_keys(one, percent), similarity_join.candidate_keys(other, percent)).size


def test_overlaps_are_summed_over_fragments(monkeypatch):
    monkeypatch.setattr(similarity_join, "FRAGMENT", 7)
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 90, 60).astype(np.uint64)) for _ in range(6)]
    counts = similarity_join.overlaps(sets, np.arange(6))
    assert all(counts[i, j] == len(np.intersect1d(sets[i], sets[j])) for i in range(6) for j in range(6) if i != j)


def test_one_document_of_each_group_stays(spark):
    texts = _near_copies(random.Random(2)) + odd_texts()
    _, components = _expected(texts, 5, 80)
    docs = documents(spark, texts)
    repeated = docs.unionByName(docs.where("doc_id % 3 = 0"))
    kept = similarity_join.keep_one_of_each_group(repeated)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, c in components.items() if i == c)
    assert similarity_join.keep_one_of_each_group(docs.limit(0)).collect() == []


def test_components_of_chains_and_stars(spark):
    rng = random.Random(6)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, k) for k in range(101, 130)] + [(129, 200), (7, 7)]
    rng.shuffle(links)
    nodes = {n for link in links for n in link}
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == _components(links, nodes) and len(got) == len(nodes)
