"""Learning message intent from agent labels (a stand-in for model-based tool choice).

A Spark ML pipeline: lower-cased word tokens and word pairs, hashed term
frequencies with IDF weights, and a multinomial logistic regression. Every
message gets a prediction, including NULL or empty text. Messages whose
request_id's SHA-256 starts with 0, 1 or 2 are held out from training and
scored for accuracy.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IDF, IndexToString, NGram, RegexTokenizer, StringIndexer,
                                StringIndexerModel, VectorAssembler)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The intents a message can be labelled with.
INTENTS = ["order_status", "recent_orders", "product_search", "policy_question", "return_check", "escalation",
           "order_status_hinglish", "damaged_item"]
HOLD_OUT_PREFIXES = ["0", "1", "2"]
FEATURES = 1 << 14


def prepared(messages: DataFrame) -> DataFrame:
    """Distinct messages with a cleaned text column and the hold-out flag."""
    m = messages.dropDuplicates(["request_id"])
    clean = F.regexp_replace(F.lower(F.coalesce(F.col("text"), F.lit(""))), "[0-9]+", "0")
    held = F.substring(F.sha2(F.col("request_id"), 256), 1, 1).isin(*HOLD_OUT_PREFIXES)
    return m.select("request_id", "intent_label", clean.alias("clean"), held.alias("held_out"))


def model_stages() -> Pipeline:
    tok = RegexTokenizer(inputCol="clean", outputCol="words", pattern="[^\\p{L}\\p{M}\\p{Nd}]+", toLowercase=False,
                         minTokenLength=1)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    tf_w = HashingTF(inputCol="words", outputCol="tf_w", numFeatures=FEATURES)
    tf_p = HashingTF(inputCol="pairs", outputCol="tf_p", numFeatures=FEATURES)
    idf_w = IDF(inputCol="tf_w", outputCol="idf_w")
    idf_p = IDF(inputCol="tf_p", outputCol="idf_p")
    features = VectorAssembler(inputCols=["idf_w", "idf_p"], outputCol="features")
    label = StringIndexer(inputCol="intent_label", outputCol="label", stringOrderType="alphabetAsc",
                          handleInvalid="skip")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.001,
                            elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[tok, pairs, tf_w, tf_p, idf_w, idf_p, features, label, lr])


TRAINING_PARTITIONS = 8


def train(messages: DataFrame) -> PipelineModel:
    """Fit on labelled messages that are not held out.

    The training rows get a canonical layout (hash-partitioned by request_id,
    sorted within partitions) so the optimiser sums in the same order however
    the input was ordered, and the model does not depend on row order.
    """
    data = prepared(messages).where(F.col("intent_label").isNotNull() & ~F.col("held_out"))
    canonical = data.repartition(TRAINING_PARTITIONS, "request_id").sortWithinPartitions("request_id")
    return model_stages().fit(canonical)


def predict(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """``request_id, predicted_intent`` for every distinct message."""
    indexer = [s for s in model.stages if isinstance(s, StringIndexerModel)][0]
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_intent", labels=indexer.labels)
    # The label indexer would skip unlabelled rows, so scoring uses the feature stages and the classifier.
    scorer = PipelineModel(stages=[s for s in model.stages if not isinstance(s, StringIndexerModel)])
    return to_name.transform(scorer.transform(prepared(messages))).select("request_id", "predicted_intent")


def held_out_accuracy(predictions: DataFrame, messages: DataFrame) -> DataFrame:
    """One row: held-out labelled messages and the share predicted correctly."""
    truth = prepared(messages).where(F.col("intent_label").isNotNull() & F.col("held_out"))
    j = truth.join(predictions, "request_id")
    return j.agg(F.count(F.lit(1)).alias("held_out"),
                 F.avg((F.col("predicted_intent") == F.col("intent_label")).cast("double")).alias("accuracy"))
