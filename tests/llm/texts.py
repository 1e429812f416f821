"""Documents made up for the tests: odd rows, and prose of random words."""

import random
import re

DOCS = "doc_id bigint, text string, lang string, source string, size string, id string, shard string"

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(rng: random.Random, n_words: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def odd_texts() -> list:
    """Null, empty, blank, without letters, one word, one very long text, and repeated lines."""
    rng = random.Random(5)
    return [None, "", " \n\t ", "12 + 34 = 46", "Word", prose(rng, 40_000), "same line of text, said again\n" * 3, "É ß İ\r\nx"]


def documents(spark, texts: list, first_id: int = 0):
    """A row for each text, with columns whose names clash with those that operators use."""
    rows = [(first_id + i, t, None, None if i % 5 == 0 else f"s{i % 3}", "size", "id", "shard") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def shingles(text, size: int) -> set:
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
