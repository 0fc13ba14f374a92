"""The operators on a folder of tables: each function takes (spark, folder) and returns its whole result.

They read `documents`, `conversations`, `embeddings` and `benchmark`, and add short
digests to what the operators return, so that two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brand_affinity.llm import best_fit_packing, centroid_clustering, chat_format, decontaminate, harmonic_packing, language_id, license_scan
from brand_affinity.llm import multiprobe_search, phrase_mining, secret_scan, similarity_join, token_counts, top_k_search
from brand_affinity.llm.token_ids import RANKS_FILE


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_path() -> str:
    """The tokenizer's ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    found = top_k_search.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", "rank", "vec_id", "score")


def chat_texts(conversations: DataFrame) -> DataFrame:
    """Formatted conversations, with digests of the turns and the learned text as read back from them."""
    chats = chat_format.format_chats(conversations)
    text, learned = chat_format.formatted(F.col("segments")), chat_format.learned_text(F.col("segments"))
    rows = chats.select("conv_id", "broken_at", text.alias("text"), learned.alias("learned"))
    rows = rows.withColumn("turns", chat_format.read_turns(F.col("text")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"),
        "broken_at",
    )


def stated_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence that a document states, with its place."""
    found = license_scan.find_licenses(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.inline("licenses"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near-duplicates and its number of links."""
    return similarity_join.near_duplicates(table(spark, folder, "documents"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every string that could be a secret, with the forest's verdict."""
    return secret_scan.scan(table(spark, folder, "documents"))


def packed_id_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of packed id matrices."""
    return best_fit_packing.pack_rows(table(spark, folder, "documents"), ranks_path())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies among sequences of 1024 tokens, with a checksum of its ids."""
    pieces = harmonic_packing.pack(table(spark, folder, "documents"), ranks_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens within and over every context limit."""
    return token_counts.limits(token_counts.length_histogram(table(spark, folder, "documents"), ranks_path()))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, from which the language model learns nothing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out fifth."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(documents.where(~held_out(F.col("doc_id"))))
    found = language_id.predict(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats test items, and which."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_items(documents, table(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "hits", n_hit.alias("n_hit")).select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        "n_hit",
        F.size("hits.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster among 16, after three moves of the centroids."""
    return centroid_clustering.clusters(table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors that hashing finds for every twentieth vector."""
    found = multiprobe_search.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", "rank", "vec_id", "score")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best collocations of each language."""
    return phrase_mining.best_collocations(phrase_mining.collocations(table(spark, folder, "documents")))
