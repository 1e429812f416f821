"""Token counts of whole texts, without keeping any token.

Texts are cut at ASCII white space where the tokenizer is seen to treat the
parts alone as it does together; each distinct part is encoded once, in batches
of about equal bytes, and only its length is kept. A tokenizer that joins white
space to words gets whole texts instead.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdline.llm.arrow_text import byte_slices, text_column
from herdline.sources.tables import read_table

BATCH_BYTES = 1 << 18
#: Lengths a task remembers before it starts anew.
REMEMBERED_PARTS = 500_000

#: Texts on which cutting at white space is tried out.
_PROBES = ("one two", "Don't 12 x", "end.\n\nNext\tline", "a  b", "é ß\r\nñ", "<|endoftext|> a", "( a )")


@functools.lru_cache(maxsize=2)
def _encoder(kind: str, model: bytes) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to their token counts, and whether texts may be cut at white space."""
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        count = lambda texts: [len(ids) for ids in pieces.encode(texts, add_bos=False, add_eos=False)]
    else:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_buffer(model)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        count = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    whole, parts = count(list(_PROBES)), [sum(count(p.split())) for p in _PROBES]
    return count, whole == parts


def _byte_batches(parts: list[bytes]) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for part in sorted(parts, key=len):
        if batch and size + len(part) > BATCH_BYTES:
            yield batch
            batch, size = [], 0
        batch.append(part)
        size += len(part)
    if batch:
        yield batch


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of its text.

    ``tokenizer_path`` is a file of the tokenizers library (``.json``) or of
    sentencepiece (``.model``), read here and sent to the tasks. Begin, end and
    other added tokens aren't counted; nothing is truncated. A null text counts
    as empty; repeated rows give repeated results; other columns are ignored.
    """
    kind = os.path.splitext(tokenizer_path)[1]
    with open(tokenizer_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, can_cut = _encoder(kind, model.value)
        known: dict[bytes, int] = {}
        for batch in (part for whole in batches for part in byte_slices(whole, "text")):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            parts = [t.split() if can_cut else [t] for t in texts]
            if len(known) > REMEMBERED_PARTS or not can_cut:
                known.clear()
            for new in _byte_batches([p for p in set().union(*parts) if p not in known]):
                known.update(zip(new, count([p.decode() for p in new]), strict=True))
            tokens = [sum(map(known.__getitem__, p)) for p in parts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(len, texts), pa.int64()), pa.array(tokens, pa.int64())],
                ["id", "n_bytes", "n_tokens"],
            )

    source = docs.select(F.col(id_col).cast("bigint").alias("id"), text_column(docs, text_col).alias("text"))
    counted = source.mapInArrow(lengths, "id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 2048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)
