"""The text operators applied to the tables of one folder.

Each function takes a session and the folder with ``documents.parquet`` and, where
needed, ``benchmark.parquet`` or ``labels.parquet``, and returns one row per
document. Vocabulary files come from the folder in ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.llm import collocations, decontamination, fill_in_middle, language, line_runs, near_duplicates, packing
from recordfold.llm import pieces, quality, repeated_passages, sharding, token_counts, toxicity
from recordfold.sources.tables import table_path

TOKEN_LIMIT = 2048
TOXIC = 0.3


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text; 0 without an id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from two of three folds of the labelled documents."""
    docs = read(spark, folder, "documents").withColumn("held_out", fold(F.col("doc_id"), 3) == 1)
    model = language.learn_languages(docs.where("NOT held_out"))
    docs = docs.select("doc_id", "held_out", language.predicted_language(F.col("text"), model).alias("found"))
    return docs.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of eight, its number in there, and its shard once there are nine."""
    tree = sharding.even_tree(regions=2, racks=2, shards=2)
    placed = sharding.shard_documents(read(spark, folder, "documents"), tree, sharding.grown(tree, 8))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), percent=85, words=5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from three of four folds of the labelled documents."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", fold(F.col("doc_id"), 4) == 2)
    labels = read(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs.where("NOT held_out"), labels)
    scored = docs.select("doc_id", "held_out", toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds the context."""
    docs = read(spark, folder, "documents")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    tokens = token_counts.token_count(F.col("text"), tokenizer_path("word_bpe_49k.json"))
    counted = docs.select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much benchmark text each document holds, and of which items."""
    docs = read(spark, folder, "documents")
    hits = decontamination.benchmark_hits(F.col("text"), read(spark, folder, "benchmark"), length=10)
    found = docs.select("doc_id", hits.alias("hits"))
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("hits.n_hit") > 0).alias("contaminated"),
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without later copies of repeated line runs."""
    return line_runs.remove_repeated_lines(read(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages that occur again, and what is left."""
    found = repeated_passages.remove_repeated_passages(read(spark, folder, "documents"), length=35, digest=True)
    return found.withColumnRenamed("kept", "kept_sha256")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures for the quality rules, and the verdict."""
    rated = quality.rate_quality(read(spark, folder, "documents"), host="source")
    return rated.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of SentencePiece ids, with digests of the ids and of their decoded text."""
    docs = read(spark, folder, "documents")
    encoded = pieces.encode_pieces(F.col("text"), tokenizer_path("piece_bpe_32k.model"), digest=True)
    encoded = docs.select("doc_id", encoded.alias("of"))
    return encoded.select(
        "doc_id", "of.n_tokens", F.col("of.ids").alias("ids_sha256"), F.col("of.decoded").alias("decoded_sha256")
    )


def documents_with_middle_last(spark: SparkSession, folder: str) -> DataFrame:
    """Each document rearranged for learning to fill in its middle, with digests of the result and of the text rebuilt from it."""
    docs = read(spark, folder, "documents")
    key = F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    made = docs.select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), key, digest=True).alias("of"))
    return made.select(
        "doc_id",
        F.col("of.n_units").alias("n"),
        "of.form",
        "of.prefix_chars",
        "of.middle_chars",
        F.col("of.output").alias("output_sha256"),
        F.col("of.restored").alias("restored_sha256"),
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases whose words belong together most, per language."""
    return collocations.collocations(read(spark, folder, "documents"), least=30, top=2000)


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return packing.pack_examples(docs, tokenizer_path("word_bpe_49k.json"), packing.Limits(tokens=TOKEN_LIMIT), digest=True)
