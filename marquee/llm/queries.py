"""Named jobs over a folder of tables: each takes (spark, tables_dir) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    decontaminate,
    language,
    licenses,
    lines,
    ngram_join,
    perplexity,
    pieces,
    search,
    spelling,
    substrings,
    toxicity,
    vectors,
    whitening,
)
from marquee.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(folds: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document: doc_id, held_out, score (0 to 1), predicted (1 from 0.3 on)."""
    docs = read(spark, tables_dir, "documents")
    model = toxicity.train(docs, read(spark, tables_dir, "labels").where(~held_out(4)))
    scored = toxicity.score_texts(docs, F.struct(F.col("doc_id"), held_out(4).alias("held_out")), F.col("text"), model)
    return scored.select("key.*", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document.

    Columns: doc_id, n_words, n_hit (words inside a passage), n_items and
    items_sha256 (the items they come from), contaminated (n_hit > 0).
    """
    docs, benchmark = (read(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = decontaminate.find_benchmark_text(docs, F.col("doc_id"), F.col("text"), benchmark)
    return found.select(
        F.col("key").alias("doc_id"),
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def piece_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids: doc_id, ids, n_ids, restored (decoding gives the text back).

    The model is piece_bpe_32k.model in ``tokenizer_dir`` (default: the
    environment variable TOKENIZER_DIR).
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = pieces.encode_texts(read(spark, tables_dir, "documents"), F.col("doc_id"), F.col("text"), model)
    return found.select(F.col("key").alias("doc_id"), "ids", F.size("ids").cast("long").alias("n_ids"), "restored")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document from its text alone: doc_id, held_out, lang_pred, score."""
    docs = read(spark, tables_dir, "documents")
    parser = language.learn(docs.where(~held_out(4)), F.col("doc_id"))
    return language.identify(docs, F.struct(F.col("doc_id"), held_out(4).alias("held_out")), F.col("text"), parser).select(
        "key.*", "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 13 words that start in an earlier one: doc_id, n_words, n_removed, kept_sha256."""
    found = substrings.remove_repeats(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent: doc_id, n_shingles, component_id."""
    return ngram_join.join_similar(read(spark, tables_dir, "documents"))


def distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without lines that resemble an earlier one to 80 percent: doc_id, text, n_removed_lines."""
    return lines.dedup_lines(read(spark, tables_dir, "documents").select("doc_id", "text"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document.

    Columns: doc_id, n_words, n_base (places of phrases), first_word, last_word,
    base_labels, labels (with those of notices), score.
    """
    found = licenses.scan_licenses(read(spark, tables_dir, "documents"))
    base = F.array_sort(F.array_distinct("places.label"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").cast("long").alias("first_word"),
        F.array_max("places.at").cast("long").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, "notices")), ",").alias("labels"),
        "score",
    )


def near_equal_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of 0.98 or more: vec_id, n_links, component_id, kept."""
    return vectors.dedup_vectors(read(spark, tables_dir, "embeddings"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under a letter model and under single word counts.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    key = F.struct(F.col("doc_id"), held_out(7).alias("held_out"))
    return perplexity.score_texts(read(spark, tables_dir, "documents"), key, F.col("text"), ~held_out(7)).select("key.*", "*").drop("key")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four leading principal components, scaled to unit variance.

    Columns: vec_id, component, n, deviation, whitened, explained, identity_error.
    """
    return whitening.whiten(read(spark, tables_dir, "embeddings"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words of all documents with their more frequent neighbours one edit away: word, form, root, n, n_near, form_n."""
    runs = spelling.letter_runs(read(spark, tables_dir, "documents"), "doc_id", "text", least=6)
    return spelling.group_variants(spelling.count_words(runs))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one: query_id, rank, vec_id, score."""
    rows = read(spark, tables_dir, "embeddings")
    return search.nearest(rows, rows.where("vec_id % 100 = 0"))
