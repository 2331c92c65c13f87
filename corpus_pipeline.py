"""Prepare a folder's documents for training a language model, stage by stage.

Toxic documents go, then lines that resemble earlier ones, then all but one of
each group of similar documents, then documents with benchmark passages; the
rest become SentencePiece ids. Every stage but the last returns the columns of
its input. Rows with a null text pass every filter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import decontaminate, lines, ngram_join, pieces, toxicity
from marquee.llm.queries import held_out, read
from marquee.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.3; learns from the labels of the folds used for training."""
    labels = read(spark, tables_dir, "labels").where(~held_out(4))
    model = toxicity.train(read(spark, tables_dir, "documents"), labels)
    return toxicity.score_texts(docs, F.struct(*docs.columns), "text", model).where("score < 0.3").select("key.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that resemble an earlier one; those that lose all their text go.

    ``n_chars`` is counted anew where lines are removed.
    """
    found = lines.dedup_lines(docs)
    emptied = (F.col("n_removed_lines") > 0) & (F.trim(F.translate("text", "\n\t\r", "   ")) == "")
    size = F.when(F.col("n_removed_lines") > 0, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return found.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", size).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group whose five-word shingles agree to 80 percent.

    Documents without an id stay.
    """
    first = ngram_join.join_similar(docs, n=5, percent=80).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of any benchmark item."""
    found = decontaminate.find_benchmark_text(docs, F.struct(*docs.columns), F.col("text"), read(spark, tables_dir, "benchmark"))
    return found.where(F.size("hits") == 0).select("key.*")


def to_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their SentencePiece ids, and whether decoding them gives the text back.

    Columns named ``ids`` or ``restored`` are replaced.
    """
    docs = docs.drop("ids", "restored")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(docs, F.struct(*docs.columns), "text", model).select("key.*", "ids", "restored")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_text),
    ("sentencepiece", to_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs, folder = read(spark, tables_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
