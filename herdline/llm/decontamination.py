"""Finding passages of evaluation benchmarks in documents.

Every benchmark item is compared with windows of its own length by the weighted
similarity of their word shingles. A shingle weighs the less the more distinct texts
the whole benchmark has with it. Whatever a window holds besides the item's shingles
weighs as much as these do on average, so an item is found just as well if the
benchmark repeats it.

Items are looked up by their rarest shingles: so many that what is left of an item
can't reach the least similarity. A text without any of them holds no window similar
to the item, so the lookup misses nothing, however large the benchmark is.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from herdline.llm.arrow_text import (
    WHITE_SPACE_AND_PUNCTUATION, byte_slices, keep_rows, shingle_hashes, text_column, word_hashes,
)
from herdline.sources.tables import read_table

WORDS = 5
#: Benchmark text sent to the tasks at a time; a larger benchmark is searched in several passes.
BLOCK_BYTES = 32 << 20


@dataclasses.dataclass(frozen=True)
class Item:
    """A distinct text of the benchmark, with the IDs of all rows that have it.

    ``places`` are those of its distinct shingles among all known ones, and ``times`` how often it has each.
    """

    item_ids: list
    places: np.ndarray
    times: np.ndarray
    total: float


class BenchmarkIndex:
    """The items of a benchmark by their rarest shingles."""

    def __init__(self, item_ids: list, texts: list[str], min_similarity: float = 0.8, held: pa.Table | None = None):
        """``held`` has the number of distinct texts by ``shingle``, where other parts of the benchmark count too."""
        self.min_similarity = min_similarity
        hashes, at = word_hashes(pa.array(texts, pa.string()), WHITE_SPACE_AND_PUNCTUATION)
        rows: dict[bytes, tuple[list, np.ndarray]] = {}
        short: dict[tuple[int, int], list] = {}
        for item_id, a, b in zip(item_ids, at[:-1], at[1:], strict=True):
            if 0 < b - a < WORDS:
                short.setdefault((int(b - a), int(shingle_hashes(hashes[a:b], WORDS)[0])), []).append(item_id)
            elif b - a >= WORDS:
                words = hashes[a:b]
                if (key := words.tobytes()) not in rows:
                    rows[key] = ([], shingle_hashes(words, WORDS))
                rows[key][0].append(item_id)
        self.known, n_texts = np.unique(np.concatenate([hashes[:0], *(np.unique(s) for _, s in rows.values())]), return_counts=True)
        if held is not None:
            places = self.places(held["shingle"].to_numpy().view(np.uint64))
            n_texts[places[places >= 0]] = held["n_texts"].to_numpy()[places >= 0]
        self.worth = 1 / n_texts
        self.items: list[Item] = []
        self.holders: dict[int, list[int]] = {}
        for k, (ids, shingles) in enumerate(rows.values()):
            places, times = np.unique(np.searchsorted(self.known, shingles), return_counts=True)
            weights = self.worth[places] * times
            self.items.append(Item(ids, places, times, float(weights.sum())))
            rarest = np.argsort(-self.worth[places], kind="stable")
            left = weights.sum() - np.cumsum(weights[rarest])
            needed = np.count_nonzero(left >= min_similarity * weights.sum() - 1e-9) + 1
            for place in places[rarest[:needed]].tolist():
                self.holders.setdefault(place, []).append(k)

        #: By number of words: the hashes of the items with fewer than ``WORDS``, sorted, and the first one's place among ``items``.
        self.short: dict[int, tuple[np.ndarray, int]] = {}
        for size in sorted({n for n, _ in short}):
            same_size = sorted(h for n, h in short if n == size)
            self.short[size] = (np.array(same_size, np.uint64), len(self.items))
            self.items += [Item(short[size, h], np.zeros(0, np.int64), np.zeros(0, np.int64), 0.0) for h in same_size]

    def places(self, shingles: np.ndarray) -> np.ndarray:
        """Place of each shingle among the known ones, -1 for any other."""
        if not len(self.known):
            return np.full(len(shingles), -1)
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return np.where(self.known[at] == shingles, at, -1)

    def search(self, words: np.ndarray) -> dict[int, tuple[float, int]]:
        """Items similar to a window of the text, with the greatest similarity and where the first such window starts."""
        places = self.places(shingle_hashes(words, WORDS) if len(words) >= WORDS else words[:0])
        at = np.flatnonzero(places >= 0)
        shared = set(places[at].tolist())
        found: dict[int, tuple[float, int]] = {}
        for k in sorted({k for place in shared for k in self.holders.get(place, ())}):
            similarity, start = self._best_window(at, places[at], len(places), self.items[k])
            if similarity >= self.min_similarity:
                found[k] = (similarity, start)
        for size, (hashes, first) in self.short.items():
            runs = shingle_hashes(words, size) if len(words) >= size else words[:0]
            same, starts, _ = np.intersect1d(runs, hashes, return_indices=True)
            found |= {first + k: (1.0, start) for k, start in zip(np.searchsorted(hashes, same).tolist(), starts.tolist())}
        return found

    def _best_window(self, at: np.ndarray, places: np.ndarray, n_shingles: int, item: Item) -> tuple[float, int]:
        """Greatest similarity of ``item`` to a window of a text of ``n_shingles``, and the window's start.

        The text has known shingles ``at`` these positions, some of them the item's; ``places`` says which.
        """
        size = int(item.times.sum())
        width = min(size, n_shingles)
        which = np.minimum(np.searchsorted(item.places, places), len(item.places) - 1)
        own = item.places[which] == places
        at, which = at[own], which[own]
        worth = self.worth[item.places[which]]
        # A shingle counts in the windows that hold it, unless they hold it before as often as the item does.
        first = at - width + 1
        order = np.argsort(which, kind="stable")
        earlier = np.arange(len(order)) - item.times[which[order]]
        again = (earlier >= 0) & (which[order[earlier]] == which[order])
        first[order[again]] = np.maximum(first[order[again]], at[order[earlier[again]]] + 1)
        # Between these starts, the window's share of the item stays the same.
        starts = np.unique(np.clip(np.concatenate([first, at - width + 1, at + 1]), 0, n_shingles - width))
        by_first = np.argsort(first, kind="stable")
        sums, begin, end = _sums(worth), np.searchsorted(at, starts), np.searchsorted(at, starts + width)
        common = _sums(worth[by_first])[np.searchsorted(first[by_first], starts, "right")] - sums[begin]
        window = sums[end] - sums[begin] + (width - (end - begin)) * item.total / size
        similarity = np.round(common / (window + item.total - common), 9)
        best = int(np.argmax(similarity))
        return float(similarity[best]), int(starts[best])


def _sums(values: np.ndarray) -> np.ndarray:
    """Sum of the values before each place, and of all."""
    return np.concatenate([[0.0], np.cumsum(values)])


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashed words and the distinct shingles of each text."""
    for batch in (part for whole in batches for part in byte_slices(whole, "text")):
        hashes, at = word_hashes(batch.column("text"), WHITE_SPACE_AND_PUNCTUATION)
        runs = [hashes[a:b] for a, b in zip(at[:-1], at[1:])]
        shingles = [np.unique(shingle_hashes(r, WORDS)).view(np.int64) for r in runs]
        columns = [pa.array([r.tobytes() for r in runs], pa.binary()), pa.array(shingles, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["words", "shingles"])


def benchmark_blocks(benchmark: DataFrame, min_similarity: float) -> Iterator[BenchmarkIndex]:
    """Indexes of ``benchmark`` (``item_id``, ``text``), each over at most ``BLOCK_BYTES`` of text or one longer item.

    Shingles weigh the same in every block: the texts with them are counted over the whole benchmark.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", "text", F.octet_length("text").alias("size"))
    n_blocks = int((items.agg(F.sum("size")).first()[0] or 0) // (BLOCK_BYTES // 2)) + 1
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)))

    def shingles(rows: DataFrame) -> DataFrame:
        return rows.select("text").mapInArrow(_item_shingles, "words binary, shingles array<bigint>")

    each = F.explode("shingles").alias("shingle")
    held = shingles(items).dropDuplicates(["words"]).select(each).groupBy("shingle").agg(F.count(F.lit(1)).alias("n_texts"))
    held = held.where("n_texts > 1")
    if n_blocks > 1:
        held.persist()
    for block in range(n_blocks):
        within = items.where(F.col("block") == block)
        rows = within.orderBy("item_id", "text").collect()
        if rows:
            counts = held.join(shingles(within).select(each), "shingle", "left_semi").toArrow() if n_blocks > 1 else None
            yield BenchmarkIndex([r.item_id for r in rows], [r.text for r in rows], min_similarity, counts)
    held.unpersist()


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity`` and ``first_word`` of every benchmark item found in a document.

    ``first_word`` counts words from 0; case and ASCII punctuation don't matter.
    An item of fewer than five words is found where exactly these words stand in
    a row. Null items and texts, and those without words, match nothing.
    Repeated rows give repeated results; other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select("doc_id", text_column(docs).alias("text"))
    facts = [StructField("similarity", DoubleType()), StructField("first_word", LongType())]
    schema = StructType([source.schema["doc_id"], benchmark.schema["item_id"], *facts])
    found = spark.createDataFrame([], schema)
    for index in benchmark_blocks(benchmark, min_similarity):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in (part for whole in batches for part in byte_slices(whole, "text")):
                words, at = word_hashes(batch.column("text"), WHITE_SPACE_AND_PUNCTUATION)
                rows = [
                    (row, item_id, similarity, start)
                    for row, (a, b) in enumerate(zip(at[:-1], at[1:]))
                    for i, (similarity, start) in index.search(words[a:b]).items()
                    for item_id in index.items[i].item_ids
                ]
                if rows:
                    row, item_id, similarity, start = map(list, zip(*rows))
                    yield pa.RecordBatch.from_pydict(
                        {"doc_id": batch.column("doc_id").take(pa.array(row)), "item_id": item_id, "similarity": similarity, "first_word": start}
                    )

        found = found.unionByName(source.mapInArrow(search, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``docs`` without the rows in whose text a benchmark item is found."""
    for index in benchmark_blocks(benchmark, min_similarity):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def make_test(shared=shared) -> Callable[[list[str]], list[bool]]:
            def clean(texts: list[str]) -> list[bool]:
                words, at = word_hashes(pa.array(texts, pa.string()), WHITE_SPACE_AND_PUNCTUATION)
                return [not shared.value.search(words[a:b]) for a, b in zip(at[:-1], at[1:])]

            return clean

        docs = keep_rows(docs, make_test)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the items found in it."""
    return find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
