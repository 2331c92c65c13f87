"""Group spelling variants: words one edit apart, found by asymmetric q-chunks.

One word of a pair gives two disjoint chunks, its first and its last half. A
single edit changes at most one of them, so the other stands unchanged in the
second word, at most one place further on. The second word gives its positional
grams. Of those only the ones that start where a chunk can stand after one edit
are sent, which for the first half is the start and for the last half the end,
so a word of any length sends a handful. Words that share a chunk are then
compared exactly.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import cut_lineage, fresh_dir

LETTERS = "[A-Za-zÀ-ÿ]"


def lower_ascii(word: Column) -> Column:
    """The word with A-Z in lower case and all other letters as they are."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def letter_runs(docs: DataFrame, doc_id: str, text: str, least: int) -> DataFrame:
    """Rows (doc_id, word): every maximal run of at least ``least`` letters, A-Z in lower case."""
    runs = F.regexp_extract_all(F.col(text).cast("string"), F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("run")).select(
        "doc_id", lower_ascii(F.col("run")).alias("word")
    )


def near_words(words: DataFrame) -> DataFrame:
    """Rows (a, n_a, b, n_b) for every two of the distinct ``words`` (word, n) that are one edit apart, once each."""
    size, word = F.length("word"), F.col("word")

    def chunks(length: Column) -> Column:
        """First and last half, as a word of ``length`` letters is cut, seen from this word's two ends."""
        half = F.floor(length / 2).cast("int")
        ends = (F.lit(1), half), (F.col("size") - (length - half) + 1, length - half)
        return F.array(*(
            F.struct(F.lit(side).alias("side"), length.alias("length"), F.xxhash64(F.substring(word, at, n)).alias("text"))
            for side, (at, n) in enumerate(ends)
        ))

    sized = words.select("word", "n", size.alias("size"))
    cut = sized.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(chunks(F.col("size"))).alias("chunk"))
    # The word that gives the grams is as long as the other or one letter longer.
    grams = sized.select(
        F.col("word").alias("b"), F.col("n").alias("n_b"),
        F.explode(F.concat(chunks(F.col("size")), chunks(F.col("size") - 1))).alias("chunk"),
    )
    ordered = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    # A pair that shares its first half too is taken from there alone.
    half = F.floor(F.length("a") / 2).cast("int")
    again = (F.col("chunk.side") == 1) & (F.substring("a", F.lit(1), half) == F.substring("b", F.lit(1), half))
    return cut.join(grams, "chunk").where(ordered & ~again & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b")


def last_forms(forms: DataFrame) -> DataFrame:
    """Rows (word, root): the last word reached from each ``word`` by following ``form``, in doubling steps."""
    ways = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = cut_lineage(
            ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        )
        if longer.where("moved").isEmpty():
            return ways
        ways = longer.drop("moved")


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Variants among counted words: one row for every row of ``words`` (word, n), whose words must differ.

    Columns: word, form, root, n, n_near, form_n. ``form`` is the most frequent
    word one edit away (ties: the smallest), if it occurs at least ``times``
    times as often, else null; ``root`` is where following forms ends.
    """
    sides = [F.struct(F.col(w).alias("word"), F.col(v).alias("near"), F.col(f"n_{v}").alias("near_n")) for w, v in ("ab", "ba")]
    both = near_words(words).select(F.explode(F.array(*sides)).alias("side")).select("side.*")
    best = both.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    often = -F.col("best.less") >= times * F.col("n")
    placed = cut_lineage(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n"),
        )
    )
    return placed.join(last_forms(placed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def count_words(found: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Rows (word, n) for the words of ``found`` that are long and frequent enough, as a written table."""
    folder = fresh_dir(found.sparkSession, "words")
    counted = found.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counted.where(F.col("n") >= least_count).write.parquet(folder)
    return found.sparkSession.read.schema("word string, n bigint").parquet(folder)
