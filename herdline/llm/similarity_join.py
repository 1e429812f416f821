"""N-gram Jaccard join: groups of texts that share most of their word n-grams.

All n-grams have one global order, that of their hashes. The join cuts it into
fragments (vertical partitions) and uses them twice:

1. *Candidates.* Two sets that are similar enough differ in few n-grams, so with
   enough fragments some one is the same in both. Only sets with an equal
   fragment are ever compared.
2. *Overlaps.* Sets are compared in blocks of bounded size. The n-grams that two
   sets share are counted for each fragment separately and summed for each pair.

Equal sets are one set from the start, however many texts have it. In a large
family of similar sets, all are compared with its first member; only those that
this leaves apart from it are compared with the rest.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdline.llm.arrow_text import byte_slices, mix, shingle_hashes, text_column, word_hashes
from herdline.llm.components import connected_components, least_linked
from herdline.operators.joins import checked_broadcast
from herdline.session import reliable_checkpoint
from herdline.sources.tables import read_table

#: Sets compared with one another at a time.
BLOCK = 256
#: Sets whose sums are compared with one another at a time.
SLICE = 1024
#: n-grams of a fragment whose overlaps are counted at a time.
FRAGMENT = 8192
#: Set keys that a task remembers, to pass over copies.
REMEMBERED_SETS = 1_000_000
#: Pairs of similar sets that a task gathers to drop repeated ones.
WAITING_PAIRS = 500_000
#: Chance that two sets just similar enough share no fragment.
MISSED = 1e-7
#: How many more orders a set with too many empty fragments is cut in.
RECUTS = 4

_SIZE_STEP = 1.5


def _gram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    hashes, at = word_hashes(texts)
    for a, b in zip(at[:-1], at[1:]):
        yield np.unique(shingle_hashes(hashes[a:b], words))


def _set_key(grams: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(mix(grams ^ np.uint64(0x5BD1E995))).view(np.int64)) if len(grams) else 0


def _fragment_keys(grams: np.ndarray, fragments: int, spare: int, salt: int, recut: int = 0) -> np.ndarray:
    """One key for each fragment with n-grams, equal if and only if those are (but for rare collisions).

    Two similar sets have more than ``spare`` fragments alike. A set that lacks
    more than that is also cut in another order, since all that it has in common
    with a similar set could be what both lack.
    """
    order = mix(grams + np.uint64(recut)) if recut else grams
    place = (((order >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)).astype(np.int64)
    sums = np.zeros(fragments, np.uint64)
    np.add.at(sums, place, mix(order))
    keys = mix(sums + mix(np.arange(fragments, dtype=np.uint64) + np.uint64((salt << 40) + (recut << 32))))
    filled = np.bincount(place, minlength=fragments) > 0
    if fragments - filled.sum() <= spare:
        return keys[filled]
    return np.concatenate([keys[filled], _fragment_keys(grams, fragments, spare, salt, recut + 1)]) if recut < RECUTS else keys


@functools.cache
def fragment_plan(differing: int, size: int) -> tuple[int, int]:
    """Number of fragments for sets of at least ``size`` n-grams that differ in ``differing`` at most, and how many may be empty.

    One fragment more than the differing n-grams is always enough. Since hashes
    deal them out evenly, fewer and larger fragments do for large sets: some one
    holds none of them, but for a chance of ``MISSED``. Texts that only have a
    passage in common rarely share a large fragment.
    """
    fragments = differing + 1
    while fragments > 32 and (1 - math.exp(-differing / (fragments - 1))) ** (fragments - 1) < MISSED:
        fragments -= 1
    spare = int(1.5 * fragments * math.exp(-size / fragments)) + (differing > 1)
    return fragments + spare, spare


def candidate_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets with a similarity of at least ``percent`` / 100 share one or more (see ``fragment_plan``).

    Sets are cut alike within a class of sizes. A set also gets the cuts of the
    larger classes that a similar set may belong to.
    """
    size = len(grams)
    largest = size * 100 // percent
    if largest == size:  # a similar set is an equal one
        return np.zeros(0, np.uint64)
    keys, level, low = [], 0, 1
    while low <= largest:
        high = max(low + 1, int(low * _SIZE_STEP))
        if high > size:
            keys.append(_fragment_keys(grams, *fragment_plan(2 * (high - 1) * (100 - percent) // (100 + percent), low * percent // 100), level))
        level, low = level + 1, high
    return np.concatenate(keys)


def _describe(words: int) -> Callable:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in byte_slices(whole, "text")):
            found = [(len(g), _set_key(g)) for g in _gram_sets(batch.column("text"), words)]
            sizes, keys = (pa.array([f[i] for f in found], pa.int64()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), sizes, keys], ["id", "text_hash", "n_shingles", "set_key"]
            )

    return describe


def _candidates(words: int, percent: int) -> Callable:
    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in (part for whole in batches for part in byte_slices(whole, "text")):
            fragments, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for grams in _gram_sets(batch.column("text"), words):
                key = _set_key(grams)
                if key not in seen:
                    seen.add(key)
                    fragments.append(candidate_keys(grams, percent))
                    owners.append(np.full(len(fragments[-1]), key))
            if len(seen) > REMEMBERED_SETS:
                seen.clear()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(fragments).view(np.int64)), pa.array(np.concatenate(owners))], ["fragment", "set_key"]
            )

    return candidates


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by fragment and set: each set with the first one that has the same fragment.

    Runs at the edge of a batch may go on in another one. Their sets come with
    the fragment instead, for the first one to be found among all batches.
    """
    names, waiting = ["fragment", "family", "member"], np.zeros((0, 2), np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        fragment, member = (batch.column(c).to_numpy() for c in ("fragment", "set_key"))
        starts = np.flatnonzero(np.append(True, fragment[1:] != fragment[:-1]))
        run = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(fragment))))
        edge = (run == 0) | (run == run[-1])
        yield pa.RecordBatch.from_arrays([pa.array(fragment[edge]), pa.nulls(edge.sum(), pa.int64()), pa.array(member[edge])], names)
        family = member[starts][run]
        inside = ~edge & (family != member)
        waiting = np.concatenate([waiting, np.column_stack([family[inside], member[inside]])])
        if len(waiting) > WAITING_PAIRS:
            waiting = np.unique(waiting, axis=0)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(waiting), pa.int64()), *map(pa.array, waiting.T.copy())], names)
            waiting = waiting[:0]
    waiting = np.unique(waiting, axis=0)
    yield pa.RecordBatch.from_arrays([pa.nulls(len(waiting), pa.int64()), *map(pa.array, waiting.T.copy())], names)


def slot_sums(grams: np.ndarray) -> np.ndarray:
    """A byte for each of at least as many fragments as there are n-grams: the sum of their hashes in it.

    The number of fragments is a power of two, so adding neighbours gives the
    sums of half as many. Two sets differ in at least as many n-grams as bytes.
    """
    bits = max(1, len(grams) - 1).bit_length()
    place = (grams >> np.uint64(64 - bits)).astype(np.int64)
    return (np.bincount(place, (mix(grams) & np.uint64(255)).astype(np.float64), 1 << bits).astype(np.int64) & 255).astype(np.uint8)


def _near_parts(percent: int) -> Callable:
    def near_parts(unit: pa.Table) -> pa.Table:
        """Parts of a family that may hold links: members that differ in few enough bytes of their sums, and what these lead to."""
        slots = [np.frombuffer(x, np.uint8) for x in unit.column("slots").to_pylist()]
        fewest = min(map(len, slots))
        slots = np.array([x.reshape(fewest, -1).sum(axis=1, dtype=np.uint8) for x in slots])
        sizes, members = unit.column("n_shingles").to_numpy(), unit.column("member").to_numpy()
        near = []
        for i in range(len(slots) - 1):
            differences = (slots[i + 1 :] != slots[i]).sum(axis=1)
            near.append(i + 1 + np.flatnonzero((100 + percent) * differences <= (100 - percent) * (sizes[i + 1 :] + sizes[i])))
        a = np.repeat(np.arange(len(near)), [len(x) for x in near])
        b = np.concatenate([*near, np.zeros(0, np.int64)])
        # The part is named after its member with the least key.
        order = np.argsort(members, kind="stable")
        place = np.argsort(order, kind="stable")
        family = members[order][least_linked(len(members), place[a], place[b])][place]
        kept = np.isin(family, members[np.unique(np.concatenate([a, b]))])
        return pa.table({"family": family[kept], "member": members[kept]})

    return near_parts


def overlaps(sets: list[np.ndarray], asks: np.ndarray) -> np.ndarray:
    """Number of n-grams that each of the sets ``asks`` shares with every other set.

    Partial counts by fragment of the n-gram order, summed. A set's count with
    itself leaves out what no other set has.
    """
    total = np.zeros((len(asks), len(sets)), np.float32)
    found, times = np.unique(np.concatenate(sets), return_counts=True)
    shared = found[times > 1]
    for start in range(0, len(shared), FRAGMENT):
        fragment = shared[start : start + FRAGMENT]
        inside = np.zeros((len(sets), len(fragment)), np.float32)
        for row, grams in zip(inside, sets, strict=True):
            part = grams[np.searchsorted(grams, fragment[0]) : np.searchsorted(grams, fragment[-1], side="right")]
            at = np.searchsorted(fragment, part)
            row[at[fragment[at] == part]] = 1
        total += inside[asks] @ inside.T
    return total


def _compare(percent: int) -> Callable:
    def compare(block: pa.Table) -> pa.Table:
        """Links within a block: for each member, the least one that it is linked with through others of the block."""
        members = block.column("member").to_numpy()
        first, at = np.unique(members, return_index=True)
        grams = [np.frombuffer(g, np.uint64) for g in block.column("grams").take(pa.array(at)).to_pylist()]
        asked = block.column("asks").take(pa.array(at)).to_numpy(zero_copy_only=False)
        asks = np.flatnonzero(asked) if asked.any() else np.arange(len(first))
        sizes = np.array([len(g) for g in grams])
        common = overlaps(grams, asks).astype(np.int64)
        linked = 100 * common >= percent * (sizes[asks][:, None] + sizes[None, :] - common)
        root = np.arange(len(first))
        while True:
            least = np.where(linked, root[None, :], len(first)).min(axis=1)
            new = root.copy()
            new[asks] = np.minimum(new[asks], least)
            new = np.minimum(new, np.where(linked, new[asks][:, None], len(first)).min(axis=0))
            if (new == root).all():
                break
            root = new
        family = np.full(len(first), block.column("family")[0].as_py())
        return pa.table({"family": family, "member": first, "root": first[root]})

    return compare


def similarity_groups(
    docs: DataFrame, words: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: ``id_col``, ``text_hash``, ``n_shingles`` and ``component_id``.

    A text's set holds its distinct runs of ``words`` words (A-Z lower-cased,
    split at ASCII white space), or all its words as one run if there are fewer.
    Two texts are linked if the sets' Jaccard similarity is at least ``percent``
    / 100. ``component_id`` is the least ID that links lead to, itself included.
    Null and empty texts have an empty set and are linked with nothing. Rows
    without an ID share the component of an equal set, if there is one.
    ``text_hash`` tells rows with a repeated ID apart; other columns are ignored.
    """
    text = text_column(docs, text_col)
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text"), F.xxhash64(text).alias("text_hash"))
    sets = source.mapInArrow(_describe(words), "id bigint, text_hash bigint, n_shingles bigint, set_key bigint")
    sets = reliable_checkpoint(sets)
    # Equal sets are one member from here on, known by their key.
    named = sets.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_key").agg(
        F.min("id").alias("id"), F.min_by("text_hash", "id").alias("text_hash")
    )

    keys = source.where("id IS NOT NULL").select("text").mapInArrow(_candidates(words, percent), "fragment bigint, set_key bigint")
    keys = keys.repartitionByRange("fragment", "set_key").sortWithinPartitions("fragment", "set_key")
    found = reliable_checkpoint(keys.mapInArrow(_families, "fragment bigint, family bigint, member bigint"))
    edges = found.where("fragment IS NOT NULL").select("fragment", "member")
    firsts = edges.groupBy("fragment").agg(F.min("member").alias("family"), F.max("member").alias("last")).where("family < last")
    pairs = found.where("fragment IS NULL").select("family", "member").unionByName(edges.join(firsts, "fragment").select("family", "member"))
    families = pairs.unionByName(pairs.select("family", F.col("family").alias("member"))).distinct()
    families = reliable_checkpoint(families)

    # Rows with the same ID and text. Only these need a shuffle to be taken once.
    repeated = reliable_checkpoint(sets.where("id IS NOT NULL").groupBy("id", "text_hash").count().where("count > 1").drop("count"))
    repeats = not repeated.isEmpty()

    def texts_of(members: DataFrame) -> DataFrame:
        """``member`` and ``text``, once each."""
        row = ["id", "text_hash"]
        wanted = members.select(F.col("member").alias("set_key")).distinct().join(named, "set_key")
        texts = source.join(checked_broadcast(wanted.select(*row, F.col("set_key").alias("member"))), row)
        if repeats:
            several = texts.join(checked_broadcast(repeated), row, "left_semi").dropDuplicates(["member"])
            texts = texts.join(checked_broadcast(repeated), row, "left_anti").unionByName(several)
        return texts.select("member", "text")

    def in_parts(families: DataFrame, size: int, name: str) -> DataFrame:
        large = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / size).alias(name)).where(F.col(name) > 1)
        return families.join(checked_broadcast(large), "family", "left").withColumn(name, F.coalesce(name, F.lit(1).cast("bigint")))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in byte_slices(whole, "text")):
            found = [(len(g), slot_sums(g).tobytes()) for g in _gram_sets(batch.column("text"), words)]
            columns = [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("member"), *columns], ["member", "n_shingles", "slots"])

    # Texts with a passage in common may share a fragment by chance. A byte for each n-gram tells most of them apart.
    # Large families are cut into slices, and each two slices meet once.
    sliced = in_parts(families, SLICE, "slices").withColumn("slice", F.pmod(F.xxhash64("member"), F.col("slices")))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)).alias("other")
    sliced = sliced.select("family", "member", "slice", other).select(
        "family", "member", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high")
    )
    slots = texts_of(families).mapInArrow(sums, "member bigint, n_shingles bigint, slots binary").join(checked_broadcast(sliced), "member")
    near = slots.groupBy("family", "low", "high").applyInArrow(_near_parts(percent), "family bigint, member bigint")
    families = reliable_checkpoint(near.distinct())

    # The n-grams of the members that are left, as bytes.
    def gram_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in byte_slices(whole, "text")):
            grams = pa.array([g.tobytes() for g in _gram_sets(batch.column("text"), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("member"), grams], ["member", "grams"])

    grams = reliable_checkpoint(texts_of(families).mapInArrow(gram_bytes, "member bigint, grams binary"))

    sized = in_parts(families, BLOCK, "blocks")
    block = F.pmod(F.xxhash64("member"), F.col("blocks"))
    is_first = F.col("member") == F.col("family")
    all_blocks = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    schema = "family bigint, member bigint, root bigint"

    once = sized.select("family", "member", "blocks", F.explode(F.when(is_first, all_blocks).otherwise(F.array(block))).alias("block"))
    once = grams.join(checked_broadcast(once), "member").withColumn("asks", F.lit(False))
    compared = reliable_checkpoint(once.groupBy("family", "block").applyInArrow(_compare(percent), schema))

    apart = compared.where("root <> family").select("family", "member").distinct().join(sized.where("blocks > 1"), ["family", "member"])
    asking = apart.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("asking"))
    askers = apart.join(asking, "family").select(
        "family", "member", F.pmod(F.xxhash64("member"), F.col("asking")).alias("row"), F.explode(all_blocks).alias("block"), F.lit(True).alias("asks")
    )
    asked = sized.join(asking, "family").select(
        "family", "member", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("asking") - 1)).alias("row"), block.alias("block"), F.lit(False).alias("asks")
    )
    rest = askers.unionByName(asked).groupBy("family", "member", "row", "block").agg(F.max("asks").alias("asks"))
    later = grams.join(checked_broadcast(rest), "member").groupBy("family", "row", "block").applyInArrow(_compare(percent), schema)

    links = compared.unionByName(later).where("member <> root").select(F.col("member").alias("a"), F.col("root").alias("b"))
    components = connected_components(links).select(F.col("node").alias("set_key"), "component")
    named = named.join(components, "set_key", "left").select("set_key", "id", F.coalesce("component", "set_key").alias("component"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    rows = sets.join(named.join(least, "component").select("set_key", "component_id"), "set_key", "left")
    linked = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    return rows.select(F.col("id").alias(id_col), "text_hash", "n_shingles", F.coalesce(linked, "id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the rows whose text is similar to that of a lesser ``doc_id``, and without repeated rows.

    Similar means linked as in ``similarity_groups``. Rows without an ID stay.
    """
    groups = similarity_groups(docs, words, percent)
    row = ["doc_id", "text_hash"]
    times = groups.where("doc_id IS NOT NULL").groupBy(row).agg(F.count(F.lit(1)).alias("n"), F.first("component_id").alias("component_id"))
    # Only documents that go or are repeated are looked up, so the others' texts need not move.
    special = checked_broadcast(times.where("doc_id <> component_id OR n > 1").select(*row, (F.col("doc_id") == F.col("component_id")).alias("stays")))
    rows = docs.select(F.struct("*").alias("document"), "doc_id", F.xxhash64(text_column(docs)).alias("text_hash"))
    once = rows.join(special.where("stays"), row, "left_semi").dropDuplicates(row)
    return rows.join(special, row, "left_anti").unionByName(once).select("document.*")


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    groups = similarity_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")
