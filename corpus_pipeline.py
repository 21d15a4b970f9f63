"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the stage before kept.  They are written
between stages, so a lost executor costs one stage at most.  Besides the
documents, the folder holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiograph.llm import contamination, pieces, repeated_lines, similar_documents, toxicity
from regiograph.session import Stager


def clean_of_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a factorization machine takes for toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier one, and documents that held nothing else."""
    left = repeated_lines.drop_repeated_lines(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similar_documents.drop_similar(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark."""
    return contamination.decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text and the text they decode to."""
    tables = pieces.PieceTables(pieces.default_model())
    return pieces.decode(pieces.encode(docs, tables), tables)


STAGES = [
    ("toxicity", clean_of_toxicity),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("pieces", to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages."""
    stage, docs = Stager(spark, "corpus"), spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
