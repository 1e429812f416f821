"""Compressing vectors to one byte for each part, with exact integer arithmetic.

Vectors become whole numbers and are cut into parts. Each part has a codebook of
entries, and a vector is stored as the number of the nearest entry of each part.

Distances come from value dictionaries. For each dimension, the distinct numbers
of a batch form its dictionary, and the squared differences of every one of them
to all entries are tabulated once. The distance of a part is then gathered from
the tables by the dictionary codes of its numbers and added up, without
multiplying anything for each row.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdline.operators.joins import checked_broadcast
from herdline.session import reliable_checkpoint
from herdline.sources.tables import read_table

#: Each component x becomes floor(SCALE * x).
SCALE = 1024
#: Rows whose distances are held at a time.
ROWS = 2048


def largest_number(width: int) -> int:
    """Bound of the numbers of a part, so that the sum of ``width`` squared differences fits 63 bits."""
    return math.isqrt(2**62 // max(1, width)) // 2


def whole_numbers(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Rows of floor(SCALE * x) as (row, part, position), with zeros after the last position if parts come out uneven."""
    width = math.ceil(vectors.shape[1] / parts)
    bound = largest_number(width)
    numbers = np.zeros((len(vectors), parts * width), np.int64)
    with np.errstate(over="ignore"):
        numbers[:, : vectors.shape[1]] = np.clip(np.floor(vectors.astype(np.float64) * SCALE), -bound, bound)
    return numbers.reshape(len(vectors), parts, width)


def nearest_entries(numbers: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``numbers`` (row, part, position): the nearest of the ``codebooks`` (part, entry, position), and its squared distance."""
    rows, parts, width = numbers.shape
    codes, errors = np.zeros((rows, parts), np.int64), np.zeros((rows, parts), np.int64)
    spread = int(max(np.abs(numbers).max(initial=0), np.abs(codebooks).max(initial=0)))
    small = np.int32 if 4 * spread * spread * width < 2**31 else np.int64
    for part in range(parts):
        total = np.zeros((rows, codebooks.shape[1]), small)
        for position in range(width):
            dictionary, at = np.unique(numbers[:, part, position], return_inverse=True)
            table = ((dictionary[:, None] - codebooks[part, :, position][None, :]) ** 2).astype(small)
            total += table[at]
        codes[:, part] = total.argmin(axis=1)
        errors[:, part] = total[np.arange(rows), codes[:, part]]
    return codes, errors


def _numbers_of(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for start in range(0, batch.num_rows, ROWS):
        piece = batch.slice(start, ROWS)
        vectors = piece.column("embedding").flatten().to_numpy(zero_copy_only=False)
        yield piece, whole_numbers(vectors.reshape(piece.num_rows, -1), parts)


def _sums(codebooks: np.ndarray) -> Callable:
    """Per place of the codebooks, the sum of the numbers assigned to it; after these, the number of rows of each entry."""
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for _, numbers in _numbers_of(batch, parts):
                codes, _ = nearest_entries(numbers, codebooks)
                entry = (codes + np.arange(parts) * entries).ravel()
                np.add.at(total, entry, numbers.reshape(-1, width))
                counts += np.bincount(entry, minlength=parts * entries)
        flat = np.concatenate([total.ravel(), counts])
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["place", "total"])

    return sums


def _codes(codebooks: np.ndarray) -> Callable:
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, numbers in _numbers_of(batch, codebooks.shape[0]):
                found, errors = nearest_entries(numbers, codebooks)
                text = pa.array([row.tobytes().hex() for row in found.astype(np.uint8)], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), piece.column("label"), text, pa.array(errors.sum(axis=1))], ["id", "label", "code", "error"]
                )

    return codes


def finite_vectors(rows: DataFrame, id_col: str, vector_col: str, group_col: str) -> DataFrame:
    """``id``, ``label`` and ``embedding`` of the rows whose vector is neither null nor empty and has finite components only."""
    finite = F.forall(F.col(vector_col), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.where(finite & (F.size(vector_col) > 0))
    return kept.select(F.col(id_col).alias("id"), F.col(group_col).alias("label"), F.col(vector_col).alias("embedding"))


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part, entry, position) of ``vectors`` (``id``, ``embedding``, all of one length).

    They start as the parts of the vectors with the ``entries`` least IDs (ties by
    components). In each round every part goes to its nearest entry (ties to the
    lower number), and each entry becomes the floor of the mean of its parts.
    Entries without any stay as they are.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    codebooks = whole_numbers(np.array([r.embedding for r in first], np.float64), parts).transpose(1, 0, 2).copy()
    places = codebooks.size
    for _ in range(rounds):
        sums = vectors.select("embedding").mapInArrow(_sums(codebooks), "place bigint, total bigint").groupBy("place").agg(F.sum("total").alias("total"))
        flat = np.zeros(places + codebooks.shape[0] * codebooks.shape[1], np.int64)
        for place, total in sums.collect():  # one row for each number of the codebooks at most
            flat[place] = total
        counts = flat[places:].reshape(codebooks.shape[:2])
        means = flat[:places].reshape(codebooks.shape) // np.maximum(counts, 1)[:, :, None]
        codebooks = np.where(counts[:, :, None] > 0, means, codebooks)
    return codebooks


def compress_vectors(
    rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
    id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, position) they refer to.

    The codes have ``id_col``, ``group_col``, ``code`` (two hex digits for each
    part) and ``error``, the squared distance in whole numbers between the vector
    and what its code stands for. ``entries`` is 256 at most.

    Null and empty vectors, and those with null or non-finite components, are left
    out. So are vectors of another length than the one with the least ID, since
    they can't share its codebooks. A length that ``parts`` doesn't divide is
    filled up with zeros. Numbers beyond ``largest_number`` count as that. With
    fewer vectors than entries, each has an entry of its own. Repeated rows have
    repeated codes, and other columns are ignored.
    """
    vectors = finite_vectors(rows, id_col, vector_col, group_col)
    least = vectors.orderBy(F.col("id").asc_nulls_last(), "embedding").select(F.size("embedding").alias("n")).first()
    names = {"id": id_col, "label": group_col}
    kinds = dict(vectors.dtypes)
    schema = f"id {kinds['id']}, label {kinds['label']}, code string, error bigint"
    if least is None:
        return rows.sparkSession.createDataFrame([], schema).withColumnsRenamed(names), np.zeros((parts, 0, 0), np.int64)
    vectors = reliable_checkpoint(vectors.where(F.size("embedding") == least.n))
    codebooks = fit_codebooks(vectors, parts, entries, rounds)
    return vectors.mapInArrow(_codes(codebooks), schema).withColumnsRenamed(names), codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their error, that of their label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    codes = reliable_checkpoint(codes)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    errors = checked_broadcast(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    joined = codes.join(errors, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
