"""Each operation applied to whole tables: functions of (session, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelbase.llm import (
    bpe, collocations, language_id, page_text, periodic_runs, permutation_index, pseudonyms,
    repeated_passages, shingle_join, source_mix, token_blocks, toxicity, vector_links,
)
from reelbase.operators.common import cut_lineage
from reelbase.session import scratch_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def id_remainder(divisor: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token blocks and read every document back."""
    path = scratch_path(spark, "token-blocks")
    token_blocks.write_token_blocks(documents(spark, folder), path)
    return token_blocks.read_token_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of the same format."""
    docs = documents(spark, folder).select("doc_id", "text")
    return pseudonyms.pseudonymised(docs, pseudonyms.secret_key(spark))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    sized = cut_lineage(source_mix.measured(documents(spark, folder)).select(
        "doc_id", "source", "size", "_hash"))
    laid, wanted = source_mix.lay_out(sized)
    kept = ["doc_id", "size", "source_size", "target"]
    return source_mix.taken_words(laid, wanted).groupBy("_source", "_row", *kept).agg(
        F.sum("words").cast("long").alias("taken")).select(*kept, "taken")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(id_remainder(5) != 0)
    model = toxicity.fit(docs, labels)
    return toxicity.score(docs, model).select(
        "doc_id", (F.coalesce(id_remainder(5), F.lit(1)) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = bpe.encode(documents(spark, folder).select("doc_id", "text")).drop("text")
    return bpe.decode(coded).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, folder).select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(id_remainder(4) != 2))
    return language_id.identify(docs.drop("lang"), model).select(
        "doc_id", (F.coalesce(id_remainder(4), F.lit(0)) == 2).alias("held_out"), "lang_pred",
        F.col("lang_score").alias("score"), "span_langs", "span_ends")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return permutation_index.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.9 or more."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return vector_links.linked_vectors(vectors, threshold=0.9)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return shingle_join.similar_documents(documents(spark, folder), words=4, percent=85).select(
        "doc_id", "n_shingles", "component_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur again."""
    return repeated_passages.without_repeats(documents(spark, folder), length=400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document, and digests of all runs and of the rest."""
    found = periodic_runs.with_runs(docs)
    # The longest run; of equally long ones the first, then the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("place"), (-run["period"]).alias("lag"))))
    lines = F.transform("runs", lambda run: F.concat_ws(
        ",", run["start"], run["length"], run["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.place")).alias("start"), F.col("_longest.length").alias("length"),
        (-F.col("_longest.lag")).alias("period"),
        F.floor(F.col("_longest.length") * 1000 / -F.col("_longest.lag")).cast("long")
        .alias("exponent_milli"),
        F.sha2(text.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most tightly bound phrases of each language of the documents."""
    return collocations.collocations(documents(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return page_text.with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
