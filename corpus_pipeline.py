"""Cleans a document table and packs it into token sequences for training.

Each stage takes (spark, docs, root), works on all documents that the stage before it
kept, and is written as Parquet before the next one reads it. ``root`` is the folder of
the source tables. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actseq.llm import credentials, language, packing, quality, queries, simhash
from actseq.llm.tables import read_table, written
from actseq.session import new_run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier scores as poor."""
    score = quality.scorer(queries.quality_model(docs, read_table(spark, root, "labels")))
    return docs.where(score(F.col("text"), F.col("n_chars")) >= queries.GOOD)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter and those in no language of the corpus."""
    identify = language.identifier(queries.language_model(docs))
    return docs.where(identify(F.col("text")).accepted)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest id.

    Of rows that share this id, and of groups without any id, the first row stays.
    """
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("number"))
    rows = written(numbered, "numbered-documents")
    place = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), "doc.doc_id", "number")
    groups = simhash.near_duplicates(rows.select(place.alias("place"), F.col("doc.text").alias("text")), id_col="place")
    others = groups.where("doc_id != component_id").select("doc_id.number")
    return rows.join(others, "number", "left_anti").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", credentials.redacted(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row per piece of a document, with its token ids and its place in a sequence."""
    return packing.pack(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root`` and return the packed pieces."""
    docs = read_table(spark, root, "documents")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
