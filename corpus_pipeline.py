"""From raw documents to token ids: the stages that prepare a training corpus.

Every stage takes the documents that the stage before it kept, as written to storage. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.llm import bpe, language_id, pseudonyms, shingle_join, source_mix
from reelbase.operators.common import cut_lineage


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, which are in no language."""
    # Columns go by number meanwhile, so that none can clash with the added ones.
    numbered = {name: f"column{i}" for i, name in enumerate(docs.columns)}
    plain = docs.select(*[F.col(name).alias(number) for name, number in numbered.items()])
    identified = language_id.identify(plain, language_id.fit(docs), numbered["text"])
    return identified.where(F.col("lang_pred") != language_id.UNKNOWN).select(
        *[F.col(number).alias(name) for name, number in numbered.items()])


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return shingle_join.one_of_each_group(docs, words=5, percent=80)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms of the same format."""
    return pseudonyms.pseudonymised(docs, pseudonyms.secret_key(spark))


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources have their target shares."""
    return source_mix.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text")).drop("text").withColumn(
        "n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("language identification", known_language),
    ("near copies", near_copies),
    ("personal data", personal_data),
    ("source mix", source_weights),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
