import hashlib
import math
import random

import numpy as np

from herdline.llm import vector_codes
from tests.llm.vectors import clustered, odd_vectors, vectors


def _expected(rows, parts, entries, rounds):
    """The same rules, one vector and entry after the other."""
    good = [(i, v, g) for i, v, g in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    width = len(good[0][1]) // parts
    bound = vector_codes.largest_number(width)
    cut = lambda v: [tuple(max(-bound, min(bound, math.floor(1024 * float(np.float32(x))))) for x in v[p * width : (p + 1) * width]) for p in range(parts)]
    rows = [(i, cut(v), g) for i, v, g in good]
    first = sorted(rows, key=lambda r: r[0])[:entries]
    books = [[r[1][p] for r in first] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, v: min((distance(v, e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        took = [[[] for _ in b] for b in books]
        for _, v, _ in rows:
            for p in range(parts):
                took[p][nearest(p, v[p])[1]].append(v[p])
        books = [[tuple(sum(x) // len(t) for x in zip(*t)) if t else old for t, old in zip(took[p], books[p])] for p in range(parts)]
    out = {}
    for i, v, g in rows:
        found = [nearest(p, v[p]) for p in range(parts)]
        out[i] = ("".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), g)
    return out, books


def test_codes_equal_plain_rules(spark):
    rng = random.Random(3)
    plain = clustered(rng, 12, 9, 8, 0.3) + [[0.25, -0.25] * 4] * 3
    for vecs in (plain, plain + odd_vectors(8)):
        rows = [(i, v, None if i % 7 == 0 else i % 3) for i, v in enumerate(vecs)]
        codes, books = vector_codes.compress_vectors(vectors(spark, rows), parts=4, entries=16, rounds=4)
        want, want_books = _expected(rows, 4, 16, 4)
        assert {r.vec_id: (r.code, r.error, r.label) for r in codes.collect()} == want
        assert books.tolist() == [[list(e) for e in b] for b in want_books]


def test_query_adds_label_errors_and_digest(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, v, None if i % 5 == 0 else i % 2) for i, v in enumerate(clustered(rng, 10, 9, 8, 0.3) + odd_vectors(8)[:-3])]
    vectors(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, books = _expected(rows, 4, 256, 4)
    sums = {}
    for _, error, label in want.values():
        sums[label] = sums.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    got = vector_codes.embedding_codes(spark, str(tmp_path)).collect()
    assert {r.vec_id: r[1:] for r in got} == {i: (code, error, sums[label], digest) for i, (code, error, label) in want.items()}


def test_odd_tables_have_defined_codes(spark):
    assert vector_codes.compress_vectors(vectors(spark, []))[0].isEmpty()
    assert vector_codes.compress_vectors(vectors(spark, [(1, None, 1)]))[0].isEmpty()
    rows = [(1, [0.5] * 6, 1), (1, [0.5] * 6, 1), (None, [0.1] * 6, None), (2, [0.5] * 4, 1)]  # 6 isn't a multiple of 4
    codes = vector_codes.compress_vectors(vectors(spark, rows))[0].collect()
    assert sorted((r.vec_id or 0, r.error) for r in codes) == [(0, 0), (1, 0), (1, 0)]
