"""Streaming enrichment with previously fitted fill values and models, which the stream never updates."""

from pyspark.sql import DataFrame, SparkSession

from roadlake.ml.classifiers import Classifier
from roadlake.operators.fill_values import FillValues
from roadlake.operators.messages import (
    decode_normalized_messages,
    decode_typed_messages,
)
from roadlake.operators.records import with_hour
from roadlake.schema import FATAL, FIELDS, MESSAGE_ID
from roadlake.sources.topics import Topic
from roadlake.streaming.sinks import append_stream


def impute_messages(
    spark: SparkSession, topic: Topic, fill_values_path: str, folder: str
) -> DataFrame:
    """Append each readable message, typed, imputed from saved values and with ``hour``; return the full output."""
    imputed = FillValues.load(spark, fill_values_path).apply(
        decode_normalized_messages(topic.stream(spark))
    )
    return append_stream(
        with_hour(imputed).select(*MESSAGE_ID, *FIELDS, "hour"), folder
    )


def score_severity(
    spark: SparkSession, topic: Topic, model_path: str, folder: str
) -> DataFrame:
    """Append the saved model's ``prediction`` and ``p_fatal`` for each readable message; return the full output."""
    classifier = Classifier.load(spark, model_path)
    scored = classifier.predict(
        decode_typed_messages(topic.stream(spark), ["num_acc", *classifier.task.fields])
    )
    p_fatal = classifier.probability_of(FATAL).alias("p_fatal")
    return append_stream(
        scored.select(*MESSAGE_ID, "num_acc", "prediction", p_fatal), folder
    )
