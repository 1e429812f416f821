"""All stages of the pipeline over one small made-up corpus."""

import random

import corpus_pipeline
from tests.llm.texts import odd_texts, prose

#: Names that stages use for columns of their own.
NAMES = ["text_hash", "_id", "_size", "_hash", "_copies", "_text_key", "_tokens", "_cell", "id", "hash", "copies", "document", "size"]


def _corpus(spark, folder):
    rng = random.Random(12)
    items = [prose(rng, 40) for _ in range(3)]
    plain = [f"{prose(rng, 120)} line {i}" for i in range(40)]
    near = [text.replace(" line", " lines") for text in plain[:10]]
    leaked = [f"{prose(rng, 30)} {item} {prose(rng, 30)}" for item in items]
    texts = [*plain, *near, *leaked, plain[20], *odd_texts()]
    rows = [(i, text, (None, "aa", "bb")[i % 3], None if i % 7 == 0 else f"s{i % 3}", *(f"{name} {i}" for name in NAMES)) for i, text in enumerate(texts)]
    rows += [rows[25], rows[-3]]
    schema = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{name} string" for name in NAMES)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*enumerate(items), (9, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return rows, texts


def test_stages_keep_clean_documents_and_all_columns(spark, tmp_path):
    rows, texts = _corpus(spark, tmp_path)
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == [*spark.read.parquet(f"{tmp_path}/documents.parquet").columns, "lang_pred", "shard"]
    assert {r.lang_pred for r in got.collect()} <= {"aa", "bb"}
    kept = got.drop("lang_pred", "shard").collect()
    assert {tuple(r) for r in kept} <= set(rows)
    without_language = {53 + 1 + k for k in (0, 1, 2, 3)}  # null, empty, blank, without letters
    assert {r.doc_id for r in kept} == set(range(len(texts))) - set(range(40, 54)) - without_language
    times = [sum(r.doc_id == i for r in kept) for i in {r.doc_id for r in kept}]
    assert set(times) <= {1, 2} and 2 in times
    assert all(0 <= r.shard < corpus_pipeline.SHARDS for r in got.collect())


def test_an_empty_corpus_gives_an_empty_one(spark, tmp_path):
    _corpus(spark, tmp_path / "full")
    docs = spark.read.parquet(f"{tmp_path}/full/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{tmp_path}/full")
    assert docs.isEmpty() and "shard" in docs.columns
