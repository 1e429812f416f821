"""Near copies among embeddings, found through randomly rotated binary codes.

1. *Codes.* Each vector is scaled to length one, rotated by several random
   rotations and stored as the signs of its coordinates, with one correction
   factor: how well the signs point along the vector.
2. *Candidates.* The code is cut into bands. Similar vectors have few signs that
   differ, so some band is the same in both but for a chance of ``MISSED``. Bands
   and their number follow from the number of vectors, so that few others share one.
3. *Estimates.* For vectors that share a band, signs and correction factor give an
   unbiased estimate of the cosine. Only pairs whose confidence bound reaches the
   threshold are computed exactly, in double precision, and only in their first
   common band, so every link counts once.

Equal vectors are one from the start, however many rows have them, and pairs are
never stored: each comparison returns sums and one link for each vector.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from herdline.llm.components import connected_components, least_linked
from herdline.session import reliable_checkpoint
from herdline.sources.tables import read_table

#: Chance that a pair exactly at the threshold shares no band.
MISSED = 1e-4
#: Standard errors by which an estimate may fall short of the threshold.
CONFIDENCE = 5.0
#: Vectors of a band that are compared with as many others at a time.
SLICE = 256
#: Rows that a comparing task takes up at a time, about.
BIN_ROWS = 4096
#: Pairs that are computed exactly at a time.
EXACT_PAIRS = 1 << 16


@functools.lru_cache(maxsize=4)
def _rotations(dims: int, bits: int) -> np.ndarray:
    """Random rotations on top of one another, with at least ``bits`` rows, scaled so that lengths stay the same."""
    rng = np.random.default_rng(dims)
    turns = [np.linalg.qr(rng.standard_normal((dims, dims)))[0] for _ in range(math.ceil(bits / dims))]
    return (np.concatenate(turns) / math.sqrt(len(turns))).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def encode(unit: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Signs (0 or 1) of the rotated vectors, and the inner product of each with its own signs."""
    turned = unit.astype(np.float32) @ _rotations(unit.shape[1], bits).T
    return (turned > 0).astype(np.uint8), np.abs(turned).sum(axis=1, dtype=np.float64) / math.sqrt(turned.shape[1])


def estimate(signs: np.ndarray, factors: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Unbiased estimates of the inner products of the encoded vectors with those in ``unit``."""
    turned = unit.astype(np.float32) @ _rotations(unit.shape[1], signs.shape[1]).T
    pointing = (2 * signs.astype(np.float32) - 1) / np.float32(math.sqrt(signs.shape[1]))
    return (pointing @ turned.T) / factors[:, None]


def standard_error(factors: np.ndarray, dims: int, bits: int, cosine: float) -> np.ndarray:
    """Of the estimates for vectors at ``cosine`` from the encoded ones."""
    turns = math.ceil(bits / dims)
    across = np.sqrt(np.maximum(0.0, 1 - factors**2)) / factors
    return across * math.sqrt(1 - cosine**2) / math.sqrt(turns * max(1, dims - 1))


def band_plan(n_vectors: int, cosine: float) -> tuple[int, int]:
    """Signs in a band, and number of bands."""
    width = math.ceil(math.log2(max(2, n_vectors))) + 4
    same = (1 - math.acos(cosine) / math.pi) ** width
    return width, math.ceil(math.log(MISSED) / math.log(1 - same)) if same < 1 else 1


def _band_values(signs: np.ndarray, width: int, bands: int) -> np.ndarray:
    cut = signs[:, : width * bands].reshape(len(signs), bands, width).astype(np.int64)
    return cut @ (np.int64(1) << np.arange(width, dtype=np.int64))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _encode_rows(width: int, bands: int) -> Callable:
    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = whole.column("dims").to_numpy()
            for dims in np.unique(sizes):
                batch = whole.filter(pa.array(sizes == dims))
                signs, factors = encode(_unit(_matrix(batch.column("embedding"))), width * bands)
                values = _band_values(signs, width, bands)
                packed = [row.tobytes() for row in np.packbits(signs, axis=1)]
                listed = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * bands), pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(packed, pa.binary()), pa.array(factors), listed], [*batch.schema.names, "code", "factor", "bands"]
                )

    return encode_rows


def _compare(cosine: float, width: int, bands: int) -> Callable:
    def links_of(unit, signs, factors, values, slices, band) -> tuple[np.ndarray, np.ndarray]:
        """Linked pairs of one band's vectors that share no earlier band; of two slices, only pairs across them."""
        dims, bits = unit.shape[1], signs.shape[1]
        lowest = cosine - CONFIDENCE * standard_error(factors, dims, bits, cosine) - 1e-5
        near = np.triu(estimate(signs, factors, unit) >= lowest[:, None], 1)
        if slices.min() < slices.max():
            near &= slices[:, None] != slices[None, :]
        a, b = np.nonzero(near)
        same = values[a] == values[b]
        here = same[:, band] & (same.argmax(axis=1) == band)
        a, b = a[here], b[here]
        parts = [slice(k, k + EXACT_PAIRS) for k in range(0, len(a), EXACT_PAIRS)]
        linked = [np.einsum("ij,ij->i", unit[a[p]], unit[b[p]]) >= cosine for p in parts]
        kept = np.concatenate(linked) if linked else np.zeros(0, bool)
        return a[kept], b[kept]

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("unit")
        unit_of = rows.column("unit").to_numpy()
        edges = np.flatnonzero(np.concatenate([[True], unit_of[1:] != unit_of[:-1], [True]]))
        keys, copies, band = (rows.column(c).to_numpy() for c in ("vector_key", "copies", "band"))
        slices, factors = rows.column("slice").to_numpy(), rows.column("factor").to_numpy()
        found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, stop in zip(edges[:-1], edges[1:]):
            if stop - start < 2:
                continue
            part = rows.slice(start, stop - start)
            unit = _unit(_matrix(part.column("embedding").combine_chunks()))
            packed = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(len(part), -1)
            bits = math.ceil(width * bands / unit.shape[1]) * unit.shape[1]
            signs = np.unpackbits(packed, axis=1, count=bits)
            a, b = links_of(unit, signs, factors[start:stop], _band_values(signs, width, bands), slices[start:stop], int(band[start]))
            found_a.append(a + start)
            found_b.append(b + start)
        a, b = np.concatenate(found_a), np.concatenate(found_b)
        links = np.bincount(a, copies[b], len(keys)) + np.bincount(b, copies[a], len(keys))
        some = np.flatnonzero(links)
        return pa.table({"vector_key": keys[some], "links": links[some].astype(np.int64), "root": keys[least_linked(len(keys), a, b)][some]})

    return compare


def _usable(embedding: Column) -> Column:
    """Whether the vector has no null or non-finite component and isn't zero."""
    whole = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(embedding, lambda x: x != 0), F.lit(False))


def vector_links(
    rows: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label"
) -> DataFrame:
    """Per row of ``rows``: ``id_col``, ``n_links`` and ``component_id``.

    Two vectors are linked if they have the same ``group_col`` and length and a
    cosine of at least ``cosine`` (between 0 and 1). ``n_links`` counts the other
    rows that a row is linked with; ``component_id`` is the least ID that links
    lead to, itself included. Rows without a group, and vectors that are null,
    empty or zero or hold null or non-finite components, are linked with nothing.
    Repeated rows are linked with each other, and rows with a repeated ID count
    one by one. Rows without an ID take part, and get the component of the others
    or, alone, null. Other columns are ignored. A pair exactly at the threshold is
    missed with a chance of ``MISSED``, a closer one more rarely.
    """
    source = rows.select(F.col(id_col).alias("id"), F.col(group_col).alias("label"), F.col(vector_col).alias("embedding"))
    usable = F.col("label").isNotNull() & _usable(F.col("embedding"))
    source = source.withColumn("vector_key", F.when(usable, F.xxhash64("label", "embedding")))
    distinct = source.where("vector_key IS NOT NULL").groupBy("vector_key").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")
    )
    distinct = reliable_checkpoint(distinct.withColumn("dims", F.size("embedding")))
    width, bands = band_plan(distinct.count(), cosine)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in distinct.dtypes) + ", code binary, factor double, bands array<bigint>"
    codes = reliable_checkpoint(distinct.mapInArrow(_encode_rows(width, bands), schema))

    # Members of each band that holds more than one vector.
    places = codes.select("vector_key", "label", "dims", F.posexplode("bands").alias("band", "value"))
    places = places.select("vector_key", "band", F.xxhash64("label", "dims", "band", "value").alias("bucket"))
    shared = places.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = places.join(shared, "bucket").withColumn("slices", F.ceil(F.col("members") / SLICE))
    members = members.withColumn("slice", F.pmod(F.xxhash64("vector_key"), F.col("slices")))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("other")
    members = members.select("vector_key", "band", "bucket", "slice", other)
    unit = F.xxhash64("bucket", F.least("slice", "other"), F.greatest("slice", "other"))
    members = reliable_checkpoint(members.select("vector_key", "band", "slice", unit.alias("unit")))

    bins = max(math.ceil(members.count() / BIN_ROWS), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    vectors = codes.select("vector_key", "copies", "embedding", "code", "factor")
    compared = members.join(vectors, "vector_key").groupBy(F.pmod("unit", F.lit(bins))).applyInArrow(
        _compare(cosine, width, bands), "vector_key bigint, links bigint, root bigint"
    )
    compared = reliable_checkpoint(compared)

    components = connected_components(compared.select(F.col("vector_key").alias("a"), F.col("root").alias("b")))
    components = components.select(F.col("node").alias("vector_key"), "component")
    links = compared.groupBy("vector_key").agg(F.sum("links").alias("links"))
    ids = codes.select("vector_key", "first_id", "copies").join(links, "vector_key", "left").join(components, "vector_key", "left")
    ids = ids.where("copies > 1 OR links > 0").withColumn("component", F.coalesce("component", "vector_key"))
    least = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = ids.join(least, "component").select(
        "vector_key", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    found = source.select("id", "vector_key").join(ids, "vector_key", "left")
    return found.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def embedding_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of every embedding with others of its label at a cosine of 0.98 or more; ``kept`` marks one of each group."""
    found = vector_links(read_table(spark, data_dir, "embeddings"))
    kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    return found.select("vec_id", "n_links", F.col("component_id").cast("bigint").alias("component_id"), kept.alias("kept"))
