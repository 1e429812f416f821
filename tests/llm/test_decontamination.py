import random
from collections import Counter

import pytest

from herdline.llm import decontamination
from herdline.llm.decontamination import drop_contaminated, find_benchmark_passages
from tests.llm.texts import documents, odd_texts, prose

ITEMS = "item_id bigint, text string"


def _case(spark):
    rng = random.Random(1)
    items = [prose(rng, n) for n in (5, 14, 30, 60, 200)]
    slightly = items[4].split()
    slightly[100] = "changed"
    texts = [
        items[0], f"{prose(rng, 50)} {items[1].upper()}, {prose(rng, 9)}", f"{items[2]} {prose(rng, 300)}",
        f"{prose(rng, 3)} {' '.join(slightly)}", f"{items[3]} {items[3]}", " ".join(items[3].split()[:30]), prose(rng, 500), *odd_texts(),
    ]
    items = spark.createDataFrame([*enumerate(items), (7, None), (8, ""), (9, "too short")], ITEMS)
    return documents(spark, texts), items, {(0, 0), (1, 1), (2, 2), (3, 4), (4, 3)}


def test_whole_and_nearly_whole_items_are_found(spark):
    docs, items, expected = _case(spark)
    found = find_benchmark_passages(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    assert {r.doc_id: r.first_word for r in found} == {0: 0, 1: 50, 2: 0, 3: 3, 4: 0}


def test_only_documents_with_items_go(spark):
    docs, items, expected = _case(spark)
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(docs.count())) - {d for d, _ in expected}
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert find_benchmark_passages(docs.limit(0), items).collect() == []


def test_short_items_are_found_word_for_word(spark):
    items = ["Tiny item!", "tiny", "three word item", "one two three four", "...", "tiny item"]
    texts = ["a tiny, ITEM here", "tinyitem", "word three item", "x one two three four", "one two three", "Tiny", *odd_texts()]
    benchmark = spark.createDataFrame([*enumerate(items)], ITEMS)
    found = find_benchmark_passages(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(0, 0, 1), (0, 5, 1), (0, 1, 1), (3, 3, 1), (5, 1, 0)}
    assert len(found) == 5 and all(r.similarity == 1 for r in found)
    assert {r.doc_id for r in drop_contaminated(documents(spark, texts), benchmark).collect()} == {1, 2, 4, *range(6, len(texts))}


def test_no_near_copy_just_above_the_limit_is_missed(spark):
    rng = random.Random(2)
    items = [prose(rng, 50).split() for _ in range(500)]
    texts = [" ".join([*item[:25], "changed", *item[26:]]) for item in items]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], ITEMS)
    found = find_benchmark_passages(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(500)]
    assert all(abs(r.similarity - 41 / 51) < 1e-6 for r in found)


def _similarity(window: list, item: list, n_texts: Counter) -> float:
    """Weighted share of common five-word runs, those that the item lacks weighing as its average one."""
    has, there = Counter(item), Counter(window)
    total = sum(1 / n_texts[s] for s in item)
    common = sum(min(n, there[s]) / n_texts[s] for s, n in has.items())
    return common / (sum(1 / n_texts[s] if s in has else total / len(item) for s in window) + total - common)


@pytest.mark.parametrize("block_bytes", [32 << 20, 1000])
def test_repeated_and_templated_items_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(3)
    template = prose(rng, 25)
    items = [prose(rng, 60)] * 2 + [f"{template} {prose(rng, 20)}" for _ in range(4)] + [prose(rng, 12, 2) for _ in range(6)]
    changed = [item.split() for item in items]
    for words in changed:
        words[len(words) // 2] = "changed"
    texts = [f"{prose(rng, 9)} {' '.join(words)} {prose(rng, 9)}" for words in changed] + [prose(rng, 80, 2) for _ in range(20)]
    runs = lambda text: [tuple(text.split()[i : i + 5]) for i in range(len(text.split()) - 4)]
    n_texts = Counter(s for item in set(items) for s in set(runs(item)))
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(map(runs, items)):
            windows = [_similarity(runs(text)[k : k + len(item)], item, n_texts) for k in range(len(runs(text)) - len(item) + 1)]
            if windows and round(max(windows), 9) >= 0.8:
                expected[d, i] = round(max(windows), 6)
    found = find_benchmark_passages(documents(spark, texts), spark.createDataFrame([*enumerate(items)], ITEMS)).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 6) for r in found} == expected and len(found) == len(expected)
    assert {(0, 0), (0, 1), (1, 0), (1, 1)} <= set(expected) and len(expected) >= 10
