"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame. `run`
writes every stage's result to the shared checkpoint folder and reads it again for
the next, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brand_affinity.llm import decontaminate, harmonic_packing, language_id, secret_scan, similarity_join
from brand_affinity.llm.queries import ranks_path, table
from brand_affinity.llm.tables import Tables

#: Documents whose language is less certain are dropped.
LEAST_LANGUAGE_SCORE = 0.5
TEXT_KEY = "secret_scan_text_key"
ROW = "near_duplicates_row"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a language that the model recognises; a missing language is filled in.

    Without any labelled document there is nothing to recognise, and all that have letters stay.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict(docs, model, into="predicted_language")
    sure = F.col("predicted_language.score") >= LEAST_LANGUAGE_SCORE
    return found.where(sure).withColumn("lang", F.coalesce("lang", F.col("predicted_language.lang"))).select(docs.columns)


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every class of near-duplicates.

    Ids may be missing or repeated: a stored row number tells the documents apart.
    """
    rows = Tables(spark, "numbered").save(docs.withColumn(ROW, F.monotonically_increasing_id()))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col(ROW).alias("row"))
    classes = similarity_join.near_duplicates(rows.withColumn(ROW, order), id_col=ROW)
    others = classes.where(F.col(f"{ROW}.row") != F.col("class_id.row")).select(F.col(f"{ROW}.row").alias(ROW))
    return rows.join(others, ROW, "left_anti").select(docs.columns)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that repeat a passage of the benchmark."""
    found = decontaminate.find_items(docs, table(spark, sf_dir, "benchmark"), into="benchmark_hits")
    return found.where(F.size("benchmark_hits.spans") == 0).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps all documents and blots out their secrets.

    Findings belong to a text, not to an id, so documents without one lose their secrets too.
    """
    keyed = docs.withColumn(TEXT_KEY, F.xxhash64("text"))
    secrets = secret_scan.scan(keyed, id_col=TEXT_KEY).where("is_secret")
    return secret_scan.redact(keyed, secrets, id_col=TEXT_KEY).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 1024 tokens, a row for each piece."""
    return harmonic_packing.pack(docs, ranks_path())


STAGES = [
    ("language", known_language),
    ("near-duplicates", one_of_each_class),
    ("benchmark", without_test_items),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs, tables = table(spark, sf_dir, "documents"), Tables(spark, "corpus")
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, sf_dir))
    return docs
