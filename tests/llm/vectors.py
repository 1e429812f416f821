"""Vectors made up for the tests: clusters of near copies, repeated ones, and odd rows."""

import random

VECTORS = "vec_id bigint, embedding array<float>, label int, code string, links int, id string, component string"


def clustered(rng: random.Random, clusters: int, members: int, dims: int, noise: float) -> list[list[float]]:
    out = []
    for _ in range(clusters):
        centre = [rng.gauss(0, 1) for _ in range(dims)]
        out += [[x + rng.gauss(0, noise) for x in centre] for _ in range(rng.randrange(1, members))]
    return out


def odd_vectors(dims: int) -> list:
    """Null, empty, zero, with null or non-finite components, very large and very small."""
    one = [1.0] * dims
    return [None, [], [0.0] * dims, [None, *one[1:]], [float("nan"), *one[1:]], [float("inf"), *one[1:]], [1e30] * dims, [1e-30] * dims, one]


def vectors(spark, rows: list):
    """Rows of (vec_id, embedding, label), with columns whose names clash with those that operators use."""
    return spark.createDataFrame([(*r, "code", 1, "id", "component") for r in rows], VECTORS)
