"""From raw documents to training shards: five steps over one corpus.

    run(spark, data_dir)

applies ``STAGES`` to the table ``documents`` in ``data_dir``. Each stage takes
what the one before kept, written as Parquet and read again, so a lost executor
or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from herdline.llm.decontamination import drop_contaminated
from herdline.llm.language import fit_language_model, with_known_languages
from herdline.llm.mixing import repeat_to_mix
from herdline.llm.sharding import with_shards
from herdline.llm.similarity_join import keep_one_of_each_group
from herdline.session import new_output_path
from herdline.sources.tables import read_table

SHARDS = 24


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the language of each text; drop documents in no known one."""
    return with_known_languages(docs, fit_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    return keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the evaluation benchmark."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of the heavier sources once; every document stays."""
    return repeat_to_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the number of each row's training shard."""
    return with_shards(docs, SHARDS)


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("decontamination", decontaminate),
    ("mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_output_path(spark, f"corpus/{name.replace(' ', '_')}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
