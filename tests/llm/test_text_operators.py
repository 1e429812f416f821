import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from herdline.llm import chat, fingerprints, line_dedup, mixing, sharding, token_counts, toxicity
from tests.llm.texts import LOWER, WORD, documents, odd_texts, prose


@pytest.fixture(scope="module")
def odd_docs(spark):
    docs = documents(spark, odd_texts())
    return docs.unionByName(docs.where("doc_id < 4"))


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_equal_the_library(odd_docs, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        import sentencepiece

        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        import tokenizers

        encode = lambda t: tokenizers.Tokenizer.from_file(path).encode(t, add_special_tokens=False).ids
    got = token_counts.count_tokens(odd_docs, path).collect()
    expected = [(len((t or "").encode()), len(encode(t or ""))) for t in odd_texts()]
    assert len(got) == odd_docs.count() and all((r.n_bytes, r.n_tokens) == expected[r.doc_id] for r in got)
    assert token_counts.count_tokens(odd_docs.limit(0), path).collect() == []


def _languages(spark):
    """Two made-up languages with letters of their own."""
    rng = random.Random(1)
    words = {"aa": [("".join(rng.choices("abcdefg", k=5))) for _ in range(200)], "zz": ["".join(rng.choices("stuvwxé", k=5)) for _ in range(200)]}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i in range(80) for lang in [("aa", "zz")[i % 2]]]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_toxicity_separates_held_out_texts(spark, odd_docs):
    rng = random.Random(2)
    rows = [(i, prose(rng, 30) + (f" vile{rng.randrange(5)}x nasty" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity_model(labelled.where("doc_id < 300"))
    got = toxicity.score_toxicity(labelled.where("doc_id >= 300"), model).collect()
    assert all((r.score >= 0.7) == (r.doc_id % 4 == 0) for r in got)
    scores = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(scores) == odd_docs.count() and all(0 <= r.score < 0.7 for r in scores)
    assert toxicity.fit_toxicity_model(labelled.limit(0)).weights


def test_toxicity_is_what_the_labels_mark(spark):
    # Made-up texts, of which long ones, shouted ones or those without a frequent word are labelled.
    rng = random.Random(4)
    texts = [" ".join(prose(rng, rng.choice((20, 80))).split() + ["common"] * (i % 3 > 0)) for i in range(600)]
    texts = [text.upper() if i % 5 == 0 else text for i, text in enumerate(texts)]
    for marks in (lambda t: len(t.split()) > 50, str.isupper, lambda t: "common" not in t.lower()):
        rows = spark.createDataFrame([(i, t, int(marks(t))) for i, t in enumerate(texts)], "doc_id bigint, text string, toxic int")
        model = toxicity.fit_toxicity_model(rows.where("doc_id < 400"))
        scored = toxicity.score_toxicity(rows.where("doc_id >= 400"), model).join(rows, "doc_id").collect()
        toxic, clean = ([r.score for r in scored if r.toxic == kind] for kind in (1, 0))
        assert sum(a > b for a in toxic for b in clean) > 0.95 * len(toxic) * len(clean)


def test_rare_toxic_words_are_told_from_ordinary_ones_when_few_documents_are_drawn(spark):
    # Ordinary and toxic words are made up for the test.
    rng = random.Random(9)
    plain = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(60)]
    toxic = ["".join(rng.choices("rstuvw", k=4)) for _ in range(8)]
    rows = [(i, " ".join([*rng.choices(plain, k=20), *([toxic[i // 10 % 8]] if i % 10 == 0 else [])]), int(i % 10 == 0)) for i in range(1600)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    weights = toxicity.fit_toxicity_model(labelled, max_documents=200, max_features=8).weights
    assert set(weights) == {*toxic, *toxicity.INSULTS}


@pytest.mark.parametrize("common", [1, 20, 100_000])
def test_line_dedup_equals_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON", common)  # none, some or all keys count as common
    rng = random.Random(3)
    lines = [f"  Line number {i} of the pool \t" for i in range(12)] + ["short", "", "É accented line of text É", "é accented line of text é"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 90))) for _ in range(25)] + odd_texts()
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    gone = lambda i, k: len(k) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != i
    docs = documents(spark, texts)
    for r in line_dedup.drop_repeated_lines(docs, line_dedup.repeated_line_bitmaps(docs)).collect():
        before = (texts[r.doc_id] or "").split("\n")
        kept = [line for line in before if not gone(r.doc_id, key(line))]
        assert (r.n_lines, r.n_dropped, r.text) == (len(before), len(before) - len(kept), "\n".join(kept))


def test_fingerprints_tell_edits_from_other_texts(spark, odd_docs):
    rng = random.Random(4)
    texts = [prose(rng, n) for n in (20, 60, 300, 2000)]
    pairs = [(t, t[: len(t) * 2 // 3] + prose(rng, len(t) // 12), prose(rng, 300)) for t in texts]
    frame = spark.createDataFrame(pairs, "a string, b string, c string")
    frame = frame.select(*(fingerprints.sketches(c).alias(c) for c in "abc"))
    near, far, same = (fingerprints.likeness(F.col("a"), F.col(c)) for c in "bca")
    for r in frame.select(near.alias("near"), far.alias("far"), same.alias("same")).collect():
        assert r.near > 0.3 > 0.1 > r.far and r.same == 1.0
    prints = fingerprints.fingerprint_documents(odd_docs).collect()
    by_text = {}
    for r in prints:
        by_text.setdefault(odd_texts()[r.doc_id] or "", set()).add(r.fingerprint)
    assert all(len(found) == 1 for found in by_text.values())


def test_texts_of_any_two_lengths_are_comparable(spark):
    rng = random.Random(14)
    passage, long = prose(rng, 60), prose(rng, 5000)
    short = " ".join(long.split()[:12])
    pairs = [(f"{prose(rng, 2500)} {passage} {prose(rng, 2500)}", f"{passage} {prose(rng, 5000)}"), (short, long), (short, prose(rng, 60)), ("", ""), (None, short)]
    frame = spark.createDataFrame(pairs, "a string, b string").select(*(fingerprints.sketches(c).alias(c) for c in "ab")).cache()
    sizes = F.size("a.words.hashes").alias("a"), F.size("b.words.hashes").alias("b")
    got = frame.select(fingerprints.likeness(F.col("a"), F.col("b")).alias("near"), *sizes).collect()
    assert got[0].near > 0 and got[1].near >= 0 and [r.near for r in got[2:]] == [0.0, 1.0, 0.0]
    assert got[0].a > 400 and got[1].a < 12  # the fingerprint grows with the text

    # The estimate is near the exact share of common anchors.
    base = long.split()
    for kept in (4500, 2500, 800):
        other = " ".join([*base[:kept], *prose(rng, 5000 - kept).split()])
        frame = spark.createDataFrame([(long, other)], "a string, b string").cache()
        exact = frame.select(*(F.array_distinct(F.transform(fingerprints.word_anchors(c), lambda x: x["hash"])).alias(c) for c in "ab")).cache()
        exact = exact.select(2 * F.size(F.array_intersect("a", "b")) / (F.size("a") + F.size("b"))).first()[0]
        near = frame.select(*(fingerprints.sketches(c).alias(c) for c in "ab")).cache()
        near = near.select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0]
        assert abs(near - exact) < 0.08


def test_anchors_depend_on_their_own_words_only(spark):
    rng = random.Random(7)
    passage = prose(rng, 60)
    frame = spark.createDataFrame([(passage,), (f"{prose(rng, 13)} {passage} {prose(rng, 8)}",)], "text string")
    alone, inside = (r.anchors for r in frame.select(fingerprints.word_anchors("text").alias("anchors")).collect())
    moved = {(a.position + 13, a.hash) for a in alone}
    assert len(alone) > 5 and moved <= {(a.position, a.hash) for a in inside}


def test_shards_are_even_and_gapless(spark, odd_docs):
    rng = random.Random(5)
    texts = [prose(rng, rng.randrange(1, 60)) for _ in range(1500)] + ["copied text"] * 700
    docs = documents(spark, texts)
    rows = sharding.assign_shards(docs, 4).collect()
    sizes = np.bincount([r.shard for r in rows], weights=[r["size"] for r in rows])
    assert len(rows) == len(texts) and sizes.max() < 1.03 * sizes.min()
    for shard in range(4):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    placed = {r.doc_id: int(r.shard) for r in sharding.with_shards(docs, 4).collect()}
    assert placed == {r.doc_id: r.shard for r in rows}
    assert len(sharding.assign_shards(odd_docs, 3).collect()) == odd_docs.count()
    assert sharding.assign_shards(odd_docs.limit(0), 3).collect() == [] == sharding.with_shards(odd_docs.limit(0), 3).collect()


def test_flow_routes_shared_patterns_where_they_are_needed():
    given = mixing.route_words({("a",): 100.0, ("a", "b"): 100.0, ("b",): 10.0}, {"a": 100.0, "b": 110.0}, 2)
    assert given == {("a",): 100.0, ("a", "b"): 100.0, ("b",): 10.0}
    assert mixing.route_words({("a",): 100.0}, {"a": 150.0}, 2) == {("a",): 150.0}


def test_total_holds_when_a_source_stays_above_its_share():
    sizes = {f"s{i:02}": 950.0 if i == 2 else 100.0 for i in range(20)}
    targets = mixing.source_targets(sizes, fewest=1.0)
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values())) and targets["s02"] == 950
    assert all(sizes[s] <= targets[s] <= 2 * sizes[s] for s in sizes)


def test_mix_comes_near_its_targets(spark, odd_docs):
    rng = random.Random(6)
    docs = documents(spark, [prose(rng, rng.randrange(1, 80)) for _ in range(900)])
    sized = mixing.sized_documents(docs)
    sizes = mixing.source_sizes(sized)
    targets = mixing.source_targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in mixing.mix_documents(sized, targets).collect():
        assert 0 <= r.copies <= 2
        taken[r.sources[0]] += r.copies * r["size"]
    assert all(abs(taken[s] - targets[s]) <= 40 for s in sizes) and list(sizes)[-1] is None
    repeated = mixing.repeat_to_mix(odd_docs)
    assert repeated.columns == odd_docs.columns
    assert {r.doc_id for r in repeated.collect()} == set(range(len(odd_texts())))
    assert mixing.repeat_to_mix(odd_docs.limit(0)).collect() == []


def test_chat_reads_back_the_same(spark):
    # Turns made up for the test from the format's own control strings.
    parts = ["### ", "</turn>", "\\", "\n", "assistant:", "### user:\n", "\n</turn>\n", " ", "ok", "é"]
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "assistant", "a:b\\n\n", ""]), "".join(rng.choices(parts, k=rng.randrange(7)))) for c in range(60) for t in range(4)]
    rows += [(99, 0, None, None), (99, None, "assistant", "x" * 300_000)]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumn("formatted", F.lit(1))
    for r in chat.read_back(chat.format_conversations(frame)).collect():
        turns = sorted(((t is None, t or 0, role or "", text or "") for c, t, role, text in rows if c == r.conv_id))
        said = "".join(f"{role}\n{text}\n" for _, _, role, text in turns)
        learned = "".join(text for _, _, role, text in turns if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.read_back(chat.format_conversations(frame.limit(0))).collect() == []


def test_word_count_is_that_of_the_pattern(spark, odd_docs):
    for r in mixing.sized_documents(odd_docs).collect():
        assert r["size"] == len(WORD.findall(odd_texts()[r.doc_id] or ""))
