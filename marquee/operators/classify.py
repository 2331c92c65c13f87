"""Suggest a segment and genre for events listed without one.

Events whose classification is ``Undefined`` or ``NONE`` drop out of the city
mart. This job learns (segment, genre) from the words of the event name, the
venue name and the promoter of classified listings, and suggests a class for
the unclassified ones.

Plan: hashed term counts of words and word pairs (no vocabulary pass, fixed
width) feed a multinomial naive Bayes model, which trains in one distributed
aggregation per class. Training rows are the distinct classified listings of
the warehouse and the archive, so repeated snapshots do not weight an event
more. Only the list of class labels reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_COLUMNS = ["event_name", "venue_name", "promoter"]
UNCLASSIFIED = ["Undefined", "NONE"]
NOT_A_CLASS = ["Undefined", "NONE", "Miscellaneous"]
SEPARATOR = " / "


def listed_events(listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    cols = ["event_tid", *TEXT_COLUMNS, "segment", "genre"]
    return listings.select(*cols).unionByName(snapshots.select(*cols)).distinct()


def _classified(events: DataFrame) -> DataFrame:
    def ok(c: str):
        return F.col(c).isNotNull() & ~F.col(c).isin(NOT_A_CLASS)

    return events.where(ok("segment") & ok("genre")).withColumn(
        "label_text", F.concat_ws(SEPARATOR, "segment", "genre")
    )


def unclassified(events: DataFrame) -> DataFrame:
    return events.where(F.col("segment").isin(UNCLASSIFIED) | F.col("genre").isin(UNCLASSIFIED))


def pipeline(num_features: int = 1 << 18, smoothing: float = 0.5) -> Pipeline:
    text = SQLTransformer(
        statement="SELECT *, lower(concat_ws(' ', " + ", ".join(f"coalesce({c}, '')" for c in TEXT_COLUMNS)
        + ")) AS text FROM __THIS__"
    )
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+")
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    merged = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features)
    labels = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip")
    nb = NaiveBayes(modelType="multinomial", smoothing=smoothing)
    return Pipeline(stages=[text, words, pairs, merged, tf, labels, nb])


def fit(events: DataFrame) -> PipelineModel:
    return pipeline().fit(_classified(events))


def suggest(model: PipelineModel, events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Suggested segment and genre, with the model's probability, for each event given."""
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    scoring = PipelineModel([s for s in model.stages if s is not indexer])
    decoded = IndexToString(inputCol="prediction", outputCol="suggested", labels=indexer.labels)
    scored = decoded.transform(scoring.transform(events))
    parts = F.split("suggested", SEPARATOR, 2)
    return scored.select(
        "event_tid",
        *TEXT_COLUMNS,
        "segment",
        "genre",
        *(keep or []),
        parts[0].alias("suggested_segment"),
        parts[1].alias("suggested_genre"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def segment_fill_model(listings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Train on classified listings and suggest classes for the unclassified ones."""
    events = listed_events(listings, snapshots)
    return suggest(fit(events), unclassified(events))


def held_out_accuracy(listings: DataFrame, snapshots: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Accuracy on events held out by a hash of their id, next to the majority-class rate."""
    events = _classified(listed_events(listings, snapshots))
    bucket = F.abs(F.xxhash64("event_tid", "event_name")) % 1000
    train = events.where(bucket >= int(test_share * 1000))
    test = events.where(bucket < int(test_share * 1000))
    model = pipeline().fit(train)
    scored = suggest(model, test, keep=["label_text"])
    hit = F.concat_ws(SEPARATOR, "suggested_segment", "suggested_genre") == F.col("label_text")
    majority = train.groupBy("label_text").count().orderBy(F.desc("count"), "label_text").limit(1)
    top = majority.select(F.col("label_text").alias("majority_class"))
    return scored.crossJoin(F.broadcast(top)).agg(
        F.count("*").alias("test_rows"),
        F.avg(hit.cast("double")).alias("accuracy"),
        F.avg((F.col("label_text") == F.col("majority_class")).cast("double")).alias("majority_rate"),
    )
