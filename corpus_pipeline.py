"""Prepare a corpus for training: filter, deduplicate, decontaminate and tokenize documents.

``run(spark, folder)`` applies ``STAGES`` to ``documents.parquet`` in a folder that
also holds ``benchmark.parquet``. Each stage is a function of the session, the
documents that its predecessor kept, and the folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.llm.decontamination import decontaminate
from recordfold.llm.line_runs import remove_repeated_lines
from recordfold.llm.near_duplicates import drop_near_duplicates
from recordfold.llm.pieces import encode_pieces
from recordfold.llm.quality import keep_good_documents
from recordfold.llm.queries import read, tokenizer_path
from recordfold.session import new_work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Good documents, without the boilerplate lines of their host."""
    return keep_good_documents(docs, host="source")


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without line runs that an earlier document has; those with nothing left go."""
    return remove_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts share at least 80 percent of their word shingles."""
    return drop_near_duplicates(docs, percent=80)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark text."""
    return decontaminate(docs, read(spark, folder, "benchmark"))


def piece_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, and the text that they decode to."""
    encoded = encode_pieces(F.col("text"), tokenizer_path("piece_bpe_32k.model"))
    return docs.select("doc_id", encoded.alias("of")).select(
        "doc_id", "of.n_tokens", F.split("of.ids", " ").cast("array<int>").alias("ids"), F.col("of.decoded").alias("text")
    )


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("SentencePiece encoding", piece_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages; each one's documents are stored before the next begins."""
    docs, store = read(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{store}/{number}.parquet"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
