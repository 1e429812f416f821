"""Mixing documents of overlapping sources to target weights.

A document may belong to several sources. Documents with the same memberships
form a pattern; a minimum-cost flow routes the words of the patterns to the
sources' targets, where every further repetition of a pattern costs more than
the one before. Documents are then selected in a seeded random order until each
pattern gives the words that the flow asks of it.

The driver sees one row for each source and pattern, never documents.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from herdline.session import reliable_checkpoint
from herdline.sources.tables import read_table

#: Seeded stretches of each pattern that are taken or left as a whole, but for one.
STRETCHES = 4096

WORD_COUNT = r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"


def shared_targets(sizes: dict, weights: dict, total: float, most_repeats: float, fewest: float = 0.0) -> dict:
    """Share ``total`` words by weight. No source gets over ``most_repeats`` or under ``fewest`` times its size.

    What a source can't take, or needs on top, is shared anew among the others. Of the
    two, the side that weighs more is settled first, so that the total holds if it can.
    """
    targets, free = {}, dict(sizes)
    while free:
        rest = total - sum(targets.values())
        weight = sum(weights[s] for s in free)
        wanted = {s: max(0.0, rest) * weights[s] / weight for s in free}
        over = {s: most_repeats * sizes[s] for s in free if wanted[s] > most_repeats * sizes[s]}
        under = {s: fewest * sizes[s] for s in free if wanted[s] < fewest * sizes[s]}
        excess = sum(wanted[s] - most for s, most in over.items())
        lack = sum(least - wanted[s] for s, least in under.items())
        fixed = under if lack > excess else over
        targets.update(fixed or wanted)
        free = {s: n for s, n in free.items() if s not in fixed} if fixed else {}
    return targets


def route_words(patterns: dict[tuple, float], targets: dict, most_repeats: int) -> dict[tuple, float]:
    """Words each pattern should give, repeats counted, so that the sources' targets are met as far as possible.

    Minimum-cost flow from patterns to their sources. The cost of a pattern's
    n-th repetition grows with n and is the only one, so paths are cheapest in
    the order of n: all are used up for one repetition before the next is opened.
    """
    sent = {(p, s): 0.0 for p in patterns for s in p}
    members: dict = {}
    for p, s in sent:
        members.setdefault(s, []).append(p)
    given, left = dict.fromkeys(patterns, 0.0), dict(targets)
    for repeat in range(1, most_repeats + 1):
        while True:
            before = {("p", p): None for p, size in patterns.items() if repeat * size - given[p] > 1e-6}
            queue, end = deque(before), None
            while queue and end is None:
                kind, x = node = queue.popleft()
                if kind == "s" and left.get(x, 0) > 1e-6:
                    end = node
                steps = [("s", s) for s in x] if kind == "p" else [("p", p) for p in members[x] if sent[p, x] > 1e-6]
                for step in steps:
                    if step not in before:
                        before[step] = node
                        queue.append(step)
            if end is None:
                break
            path = [end]
            while before[path[-1]] is not None:
                path.append(before[path[-1]])
            path.reverse()
            start = path[0][1]
            back = [sent[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "s"]
            amount = min([repeat * patterns[start] - given[start], left[end[1]], *back])
            for a, b in zip(path, path[1:]):
                sent[(a[1], b[1]) if a[0] == "p" else (b[1], a[1])] += amount if a[0] == "p" else -amount
            given[start] += amount
            left[end[1]] -= amount
    return given


def mix_documents(sized: DataFrame, targets: dict, most_repeats: int = 2, seed: int = 42) -> DataFrame:
    """``sized`` (``doc_id``, ``size``, ``sources`` array) plus ``copies``: how often the mix takes each document.

    Documents are taken whole. Each pattern gives the words that ``route_words``
    asks of it, up to the last document, which is the one whose size fits the
    gap best. The choice depends on the seed and the IDs only. Repeated rows are
    chosen alike when they close the gap, and one by one otherwise. Documents
    without words are taken as often as all of their pattern.
    """
    spark = sized.sparkSession
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = sized.withColumn("pattern", F.to_json(F.sort_array(F.array_distinct("sources")), {"ignoreNullFields": "false"}))
    rows = rows.withColumns({"order": order, "stretch": F.pmod(order, F.lit(STRETCHES))})
    sums = rows.groupBy("pattern", "stretch").agg(F.sum("size").alias("size"), F.first("sources").alias("sources"))
    sums = reliable_checkpoint(sums)
    patterns = {
        r.pattern: (tuple(dict.fromkeys(r.sources)), float(r["size"] or 0))
        for r in sums.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).collect()
    }
    if not patterns:
        return sized.withColumn("copies", F.lit(0))
    by_sources = {tuple(sorted(s, key=lambda x: (x is None, x))): n for s, n in patterns.values()}
    given = route_words(by_sources, targets, most_repeats)
    plan = []
    for pattern, (sources, size) in patterns.items():
        words = given[tuple(sorted(sources, key=lambda x: (x is None, x)))]
        whole = int(words / size + 1e-9) if size else 0
        plan.append((pattern, whole, max(0.0, words - whole * size)))
    plan = F.broadcast(spark.createDataFrame(plan, "pattern string, whole int, extra double"))

    # The stretch in which each pattern's extra words run out.
    reached = F.sum("size").over(Window.partitionBy("pattern").orderBy("stretch"))
    border = sums.join(plan, "pattern").withColumn("reached", reached).where("reached > extra")
    border = border.groupBy("pattern").agg(
        F.min("stretch").alias("border"), F.min_by(F.col("extra") - F.col("reached") + F.col("size"), "stretch").alias("room")
    )
    plan = reliable_checkpoint(plan.join(border, "pattern", "left").na.fill({"border": STRETCHES, "room": 0.0}))
    rows = rows.join(F.broadcast(plan), "pattern")
    within = Window.partitionBy("pattern").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    on_border = rows.where("stretch = border").withColumn("more", F.sum("size").over(within) <= F.col("room"))
    rows = rows.where("stretch <> border").withColumn("more", F.col("stretch") < F.col("border")).unionByName(on_border)
    rows = reliable_checkpoint(rows.drop("order", "stretch", "border", "room"))

    # One more document for each pattern, if one brings it nearer to its words.
    got = rows.groupBy("pattern").agg(F.sum(F.when(F.col("more"), F.col("size")).otherwise(0)).alias("got"))
    gaps = F.broadcast(plan.join(got, "pattern").select("pattern", (F.col("extra") - F.col("got")).alias("gap")))
    misses = F.abs(F.col("gap") - F.col("size"))
    last = rows.where("NOT more AND size > 0").join(gaps, "pattern").where(misses < F.col("gap"))
    last = last.groupBy("pattern").agg(F.min(F.struct(misses.alias("miss"), "doc_id")).doc_id.alias("last"))
    rows = rows.join(F.broadcast(last), "pattern", "left")
    more = F.col("more") | F.coalesce(F.col("doc_id") == F.col("last"), F.lit(False))
    return rows.select(*sized.columns, (F.col("whole") + more.cast("int")).alias("copies"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``size`` in words (null text: 0) and ``sources`` of each document, stored once read."""
    size = F.coalesce(F.expr(WORD_COUNT), F.lit(0)).cast("bigint")
    sources = F.array("source").alias("sources")
    return reliable_checkpoint(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), size.alias("size"), sources))


def source_sizes(sized: DataFrame) -> dict:
    """Words by source, in code point order with null last."""
    sizes = sized.select(F.explode("sources").alias("source"), "size").groupBy("source").agg(F.sum("size").alias("size"))
    return {r.source: r["size"] for r in sorted(sizes.collect(), key=lambda r: (r.source is None, r.source or ""))}


def source_targets(sizes: dict, fewest: float = 0.0) -> dict:
    """One and a half times all words, shared among sources that weigh 5, 2 and 1 in turn, at most twice their size each."""
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sizes)}
    return shared_targets(sizes, weights, 1.5 * sum(sizes.values()), most_repeats=2, fewest=fewest)


def repeat_to_mix(docs: DataFrame) -> DataFrame:
    """``docs``, each row once or twice, so that the sources' words come near ``source_targets``.

    No source falls below its size, so every row stays at least once.
    """
    sized = sized_documents(docs)
    mixed = mix_documents(sized, source_targets(source_sizes(sized), fewest=1.0))
    mixed = mixed.groupBy("doc_id", "text_hash").agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash"))
    copy = F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")
    return rows.join(mixed, same).select("document", copy).select("document.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document in a mix of one and a half times the corpus, sources weighing 5, 2, 1 in turn."""
    sized = sized_documents(read_table(spark, data_dir, "documents"))
    sizes = source_sizes(sized)
    targets = source_targets(sizes)
    mixed = mix_documents(sized, targets).withColumn("source", F.col("sources")[0])
    rows = [(source, sizes[source], float(targets[source])) for source in sizes]
    facts = spark.createDataFrame(rows, "name string, source_size bigint, target double")
    joined = mixed.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("name")))
    taken = (F.col("copies") * F.col("size")).cast("bigint")
    return joined.select("doc_id", "size", "source_size", "target", taken.alias("taken"))
