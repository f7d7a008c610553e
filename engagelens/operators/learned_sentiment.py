"""A sentiment model learned from comments that another model has labelled.

A message is its set of words and of groups of one to three characters, hashed to
a fixed number of features, so no vocabulary grows with the data.  Logistic
regression weighs them.  Characters carry most of the meaning in languages that
are written without spaces.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelens.workspace import path_exists

FEATURES = 2**18
LONGEST_GROUP = 3


def with_features(messages: DataFrame) -> DataFrame:
    """Add the vector ``features`` of each ``message``; null counts as an empty text."""
    low = F.lower(F.coalesce("message", F.lit("")))
    split = messages.withColumn("_characters", F.regexp_extract_all(low, F.lit("(?s)."), F.lit(0)))
    groups_of = lambda n: F.transform("_characters", lambda _, i: F.array_join(F.slice("_characters", i + 1, F.lit(n)), ""))
    groups = [groups_of(n) for n in range(1, LONGEST_GROUP + 1)]
    words = F.transform(F.split(low, r"\s+"), lambda w: F.concat(F.lit(" "), w))
    listed = split.withColumn("_parts", F.concat(*groups, words)).drop("_characters")
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_parts", outputCol="features").transform(listed).drop("_parts")


@dataclass
class MessageModel:
    """A fitted classifier; without one every message gets ``base``."""

    classifier: LogisticRegressionModel | None
    base: float

    def score(self, messages: DataFrame) -> DataFrame:
        """Add ``p_positive``, the probability that a message is positive, from the message alone."""
        if self.classifier is None:
            return messages.withColumn("p_positive", F.lit(self.base))
        found = self.classifier.transform(with_features(messages))
        return found.select(*messages.columns, vector_to_array("probability")[1].alias("p_positive"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Store the model in a new folder; the table ``base`` is written last and marks it as complete."""
        if self.classifier is not None:
            self.classifier.save(f"{folder}/classifier")
        spark.createDataFrame([(self.base, self.classifier is not None)], "base double, fitted boolean").coalesce(1) \
            .write.parquet(f"{folder}/base")


def load(spark: SparkSession, folder: str) -> MessageModel | None:
    """The model stored in a folder, or None if none was stored completely."""
    if not path_exists(spark, f"{folder}/base/_SUCCESS"):
        return None
    row = spark.read.parquet(f"{folder}/base").first()
    return MessageModel(LogisticRegressionModel.load(f"{folder}/classifier") if row.fitted else None, row.base)


def train(labelled: DataFrame) -> MessageModel:
    """Fit a model on ``message`` and ``positive`` (boolean).

    Equal messages are counted before they are learned, so a text that thousands
    have posted is one weighted row.  Labels of one kind give their smoothed share
    as the base of every message, no labels at all give 0.5.
    """
    rows = (labelled.groupBy("message", F.col("positive").cast("double").alias("label"))
            .agg(F.count("*").cast("double").alias("weight")))
    kinds = {r.label: r.n for r in rows.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    base = (kinds.get(1.0, 0) + 1) / (sum(kinds.values()) + 2)
    if len(kinds) < 2:
        return MessageModel(None, base)
    regression = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=40, standardization=False)
    return MessageModel(regression.fit(with_features(rows)), base)


def split_of(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``sentiment_label`` from ``labels`` and ``split`` to every comment.

    Comments whose id ends in 0 are for testing, other positive and negative ones
    for training; neutral and unlabelled comments belong to neither ('none').
    """
    clear = F.coalesce(F.col("sentiment_label").isin("positive", "negative"), F.lit(False))
    return (comments.join(labels.select("rpid", "sentiment_label"), "rpid", "left")
            .withColumn("split", F.when(~clear, "none").when(F.col("rpid") % 10 == 0, "test").otherwise("train")))


def agreement(scored: DataFrame) -> DataFrame:
    """One row: held-out comments, how many the model judges as their label does, and that share."""
    same = (F.col("p_positive") > 0.5) == (F.col("sentiment_label") == "positive")
    held = scored.where("split = 'test'").agg(F.count("*").alias("comments"), F.count_if(same).alias("agreeing"))
    return held.withColumn("share", F.try_divide("agreeing", "comments"))
