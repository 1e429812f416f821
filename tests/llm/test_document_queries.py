"""The jobs over whole tables equal plain versions that go through the documents one by one."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from herdline.llm import line_dedup, mixing, sharding, toxicity
from tests.llm.texts import WORD, odd_texts

SYLLABLES = {"aa": ["ba", "do", "ki", "mu"], "bb": ["ba", "re", "si", "to"], "cc": ["do", "re", "vo", "xi"]}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents in three made-up languages and their labels, and the documents as tuples."""
    rng = random.Random(21)
    rows, labels = [], []
    for i in range(600):
        lang = rng.choice(list(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(1, 60))]
        toxic = int(i % 5 == 0)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["zzgrim", "zzfoul"]))
        rows.append((i, " ".join(words), None if i % 9 == 0 else lang, rng.choice([None, "web", "web", "web", "books", "code", "news"])))
        labels.append((i, toxic))
    rows += [(600 + i, text, "aa", "odd") for i, text in enumerate(odd_texts())]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows


def _part(doc_id: int, parts: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % parts


def _log_frequencies(counts: dict, languages: list) -> dict:
    totals = [sum(n for (lang, _), n in counts.items() if lang == wanted) + 1 for wanted in languages]
    logs = {unit: [math.log((counts.get((lang, unit), 0) + 0.1) / total) for lang, total in zip(languages, totals)] for _, unit in counts}
    return {unit: [x - sum(row) / len(row) for x in row] for unit, row in logs.items()}


def _pieces(word: str, size: int) -> list[str]:
    marked = f"<{word}>"
    return [marked[i : i + size] for i in range(len(marked) - size + 1)]


def test_toxicity_equals_the_weights_of_the_words_found(spark, corpus):
    weights = {"zzgrim": 2.5, "zzfou*": 1.25, "do*": 9.0, "bado": -0.5, "re": 0.25}
    model = toxicity.ToxicityModel(weights, -1.5)
    folder, rows = corpus
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), model).collect()}
    for doc_id, text, _, _ in rows:
        words = set(re.findall(r"[^\W\d_]+", (text or "").lower()))
        found = {w for w in words if w in weights} | {w[:n] + "*" for w in words for n in (5, 6, 7) if len(w) > n and w[:n] + "*" in weights}
        assert got[doc_id] == pytest.approx(1 / (1 + math.exp(1.5 - sum(weights[f] for f in found))))


def test_toxicity_is_found_in_held_out_documents_without_their_labels(spark, corpus, tmp_path):
    folder, rows = corpus
    got = {r.doc_id: r for r in toxicity.document_toxicity(spark, folder).collect()}
    assert len(got) == len(rows) and all(r.held_out == (_part(i, 3) == 1) for i, r in got.items())
    assert all(r.predicted == (i < 600 and i % 5 == 0) == (r.score >= 0.7) for i, r in got.items())
    # Turned labels of held-out documents change nothing.
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumn("toxic", F.when(held_out, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{folder}/documents.parquet").write.parquet(f"{tmp_path}/documents.parquet")
    again = {r.doc_id: r.score for r in toxicity.document_toxicity(spark, str(tmp_path)).collect()}
    assert again == pytest.approx({i: r.score for i, r in got.items()})


def test_shards_hold_every_document_once(spark, corpus):
    folder, rows = corpus
    got = sharding.document_shards(spark, folder).collect()
    texts = {doc_id: (text or "").encode() for doc_id, text, _, _ in rows}
    assert sorted(r.doc_id for r in got) == sorted(texts)
    assert all((r["size"], r.text_crc32, r.law, r.grown_shard) == (len(texts[r.doc_id]) + 8, zlib.crc32(texts[r.doc_id]), "bytes", None) for r in got)
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    # One text is larger than a shard's share. The others are spread evenly over the remaining shards.
    longest = max(texts, key=lambda i: len(texts[i]))
    alone = next(r.shard for r in got if r.doc_id == longest)
    sizes = [sum(r["size"] for r in got if r.shard == shard) for shard in range(24) if shard != alone]
    assert max(sizes) < 1.25 * min(sizes)


def test_mix_reaches_targets_shared_step_by_step(spark, corpus):
    folder, rows = corpus
    words = {doc_id: len(WORD.findall(text or "")) for doc_id, text, _, _ in rows}
    sizes = collections.Counter()
    for doc_id, _, _, source in rows:
        sizes[source] += words[doc_id]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(order)}
    # Pour out the words in small portions; a source that is full takes no more.
    targets, left = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-6:
        free = [s for s in order if targets[s] < 2 * sizes[s] - 1e-9]
        portion = min(left, *((2 * sizes[s] - targets[s]) * sum(weights[f] for f in free) / weights[s] for s in free))
        for s in free:
            targets[s] += portion * weights[s] / sum(weights[f] for f in free)
        left -= portion
    got = {r.doc_id: r for r in mixing.document_mix(spark, folder).collect()}
    taken = collections.Counter()
    for doc_id, _, _, source in rows:
        r = got[doc_id]
        assert (r["size"], r.source_size) == (words[doc_id], sizes[source]) and r.target == pytest.approx(targets[source])
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[source] += r.taken
    # A source comes as near as whole documents allow; that of the odd texts is nearly one document.
    assert all(abs(taken[s] - targets[s]) <= 60 for s in order if s != "odd")
    assert {i: r.taken for i, r in got.items()} == {r.doc_id: r.taken for r in mixing.document_mix(spark, folder).collect()}


def test_line_dedup_digests_the_remaining_text(spark, corpus):
    folder, rows = corpus
    got = {r.doc_id: r for r in line_dedup.document_line_dedup(spark, folder).collect()}
    for doc_id, text, _, _ in rows:  # no line of these is in three documents
        want = (len((text or "").split("\n")), 0, hashlib.sha256((text or "").encode()).hexdigest())
        assert (got[doc_id].n_lines, got[doc_id].n_dropped, got[doc_id].kept_sha256) == want
