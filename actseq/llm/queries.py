"""The operators applied to the tables of a folder; each function takes (spark, root).

Tokenizer files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actseq.llm import (
    balltrees,
    credentials,
    filteraudit,
    language,
    lexical,
    packing,
    pieces,
    quality,
    sharding,
    simhash,
    tokenfiles,
    vectors,
    winnowing,
)
from actseq.llm.tables import read_table
from actseq.session import new_run_folder

#: Documents with at least this score are of good quality.
GOOD = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """A stable fold from 0 of each document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.FactorisationMachine:
    """Learned from the labelled documents outside fold 0 of 5."""
    labels = labels.select("doc_id", "quality").where(fold(5) != 0)
    return quality.learn(documents.select("doc_id", "text", "n_chars").join(labels, "doc_id"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, and whether its fold was held out of training."""
    documents = read_table(spark, root, "documents")
    score = quality.scorer(quality_model(documents, read_table(spark, root, "labels")))
    scored = documents.select("doc_id", (fold(5) == 0).alias("held_out"), score("text", "n_chars").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vectors.near_duplicates(read_table(spark, root, "embeddings"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    packed = packing.pack(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = credentials.secret_spans(F.col("text"))
    spans = read_table(spark, root, "documents").select("doc_id", found.alias("found"))

    def listed(only: str) -> Column:
        return F.expr(f"array_join(transform(filter(found, s -> {only}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    def count(kind: str) -> Column:
        return F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")

    return spans.select(
        "doc_id",
        *map(count, ("assign", "access", "hex")),
        F.sha2(listed("s.strong"), 256).alias("base_sha256"),
        listed("true").alias("spans"),
    )


def language_model(documents: DataFrame) -> language.LanguageModel:
    """Learned from the documents outside fold 1 of 3."""
    return language.learn(documents.where(fold(3) != 1))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, and whether its fold was held out of training."""
    documents = read_table(spark, root, "documents")
    identify = language.identifier(language_model(documents))
    found = documents.select("doc_id", (fold(3) == 1).alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def piece_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    both = pieces.encode_and_decode(F.col("text"), model)
    return (
        read_table(spark, root, "documents")
        .select("doc_id", both.alias("both"))
        .select(
            "doc_id",
            (F.length("both.ids") / 4).cast("long").alias("n_tokens"),
            F.sha2("both.ids", 256).alias("ids_sha256"),
            F.sha2("both.text", 256).alias("decoded_sha256"),
        )
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Winnowed fingerprints of every document and of a half-edited copy, compared."""
    return winnowing.compare_with_edited(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in forty shards with the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    digests = {"size": F.length(text).cast("long") + 16, "text_crc32": F.crc32(text)}
    shards = sharding.interleaved_shards(read_table(spark, root, "documents"), 40, columns=digests)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_file_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Place and checksum of every document's token ids, from the files written for them."""
    path = new_run_folder(spark, "token-files")
    tokenfiles.write_token_files(read_table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), 2)

    def checksum(ids: pa.Array) -> pa.Array:
        return tokenfiles.ids_checksum(ids)

    files = tokenfiles.read_token_files(spark, path)
    return files.select("doc_id", "start", "n_tokens", F.arrow_udf(checksum, "long")("ids").alias("ids_crc32"))


def corpus_filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """How five filters of the documents act together, per language and order of the filters.

    A fails short texts, B repetitive ones, C texts in capitals, D texts with symbols of
    markup or code, and E repeated texts.
    """
    text = F.col("text")
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    failures = {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return filteraudit.filter_interactions(documents, failures, "E", labels)


def embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding, on a grid of 1/256."""
    grid = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256)))
    vectors = read_table(spark, root, "embeddings").select("vec_id", grid.alias("embedding"))
    found = balltrees.largest_products(vectors, F.col("vec_id") % 50 == 0)
    return found.withColumn("score", F.col("score").cast("long"))


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that best match the words of each benchmark item."""
    return lexical.best_documents(lexical.build_index(read_table(spark, root, "documents")), read_table(spark, root, "benchmark"))
