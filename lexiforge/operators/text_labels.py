"""Label short unsegmented texts by the company that their characters keep.

A text is seen as the set of its characters and pairs of neighbouring
characters, so no lexicon is needed. A complement naive Bayes model, which isn't
drawn to the most common label, holds one number for each label and feature
bucket: its size doesn't grow with the texts.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18


def _features(texts: DataFrame, text: str) -> DataFrame:
    """Add the hashed characters and character pairs of each text."""
    grams = F.regexp_extract_all(text, F.lit("(?s)(?=(..?))."), 1)
    grams = F.concat(F.split(text, ""), grams)
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features").transform(texts.withColumn("_grams", grams))


def suggest_labels(known: DataFrame, unknown: DataFrame, text: str, label: str) -> DataFrame:
    """``unknown`` with the ``label`` of ``known`` that fits each text best.

    Labels are few; texts may be many. Texts decide alone, so equal ones get
    equal labels. An empty text gets NULL, and so do all if ``known`` is empty.
    Rows of ``known`` without a label are ignored.
    """
    labels = sorted(r[0] for r in known.where(F.col(label).isNotNull()).groupBy(label).count().select(label).collect())
    kind = known.schema[label].dataType
    unknown = unknown.drop(label)
    if not labels:
        return unknown.withColumn(label, F.lit(None).cast(kind))
    number = F.array_position(F.array(*[F.lit(x).cast(kind) for x in labels]), F.col(label)) - 1
    taught = _features(known.where(F.col(label).isNotNull()), text).select("_features", number.cast("double").alias("_number"))
    model = NaiveBayes(featuresCol="_features", labelCol="_number", predictionCol="_best", modelType="complement", smoothing=0.1).fit(taught)
    judged = model.transform(_features(unknown, text))
    best = F.get(F.array(*[F.lit(x).cast(kind) for x in labels]), F.col("_best").cast("int"))
    return judged.select(*unknown.columns, F.when(F.length(text) > 0, best).alias(label))
