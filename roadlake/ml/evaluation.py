"""Classification metrics for integer ``label`` and ``prediction`` columns, and a baseline for comparing models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    try_divide,
    when,
)

from roadlake.ml.features import Task, is_held_out
from roadlake.operators.groups import group_counts
from roadlake.operators.joins import join_null_safe
from roadlake.operators.ranking import most_frequent
from roadlake.operators.records import accident_hour
from roadlake.workspace import materialize

WEIGHTED = "weighted"


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def confusion_matrix(counts: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Sum ``n_rows`` for every (label, prediction) pair, zero-filled, and add its share of the label's rows."""
    all_classes = explode(lit(list(classes)))
    one_row = counts.sparkSession.range(0, 1, numPartitions=1)
    zeros = one_row.select(all_classes.alias("label")).select(
        "label", all_classes.alias("prediction"), lit(0)
    )
    return (
        counts.select("label", "prediction", "n_rows")
        .union(zeros)
        .groupBy("label", "prediction")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn(
            "label_share",
            try_divide("n_rows", F.sum("n_rows").over(Window.partitionBy("label"))),
        )
    )


def f1_report(matrix: DataFrame) -> DataFrame:
    """Compute per-class precision, recall and F1 from a ``confusion_matrix``, plus support-weighted averages."""
    n_true = col("n_true")
    n_predicted = col("n_predicted")
    n_correct = col("n_correct")
    is_true = col("label") == col("class")
    is_predicted = col("prediction") == col("class")
    conditions = {
        "n_true": is_true,
        "n_predicted": is_predicted,
        "n_correct": is_true & is_predicted,
    }
    scores = {
        "precision_score": _safe_divide(n_correct, n_predicted),
        "recall_score": _safe_divide(n_correct, n_true),
        "f1_score": _safe_divide(2 * n_correct, n_true + n_predicted),
    }
    # A class with zero support scores 0 on every metric, so the same weighted mean works at both rollup levels.
    return (
        matrix.withColumn(
            "class", explode(array_distinct(array("label", "prediction")))
        )
        .groupBy("class")
        .agg(
            *[
                F.sum(when(cond, col("n_rows")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ]
        )
        .withColumns(scores)
        .rollup("class")
        .agg(
            *[F.sum(name).alias(name) for name in conditions],
            *[
                _safe_divide(F.sum(col(name) * n_true), F.sum(n_true)).alias(name)
                for name in scores
            ],
        )
        .select(
            coalesce(col("class").cast("string"), lit(WEIGHTED)).alias("class_name"),
            *conditions,
            *scores,
        )
    )


def hour_baseline(accidents: DataFrame, task: Task) -> DataFrame:
    """Predict each hour's most frequent training label and count held-out accidents by label and prediction.

    Hours with no training rows fall back to the most frequent label overall, then to the first class.
    """
    labelled = task.labelled(accidents).select(
        is_held_out().alias("held_out"), accident_hour().alias("hour"), "label"
    )
    counts = materialize(group_counts(labelled, labelled.columns))
    train_counts = counts.where(~col("held_out"))
    hour_modes = train_counts.groupBy("hour").agg(most_frequent("label").alias("usual"))
    global_mode = (
        train_counts.groupBy("label")
        .agg(F.sum("n_rows").alias("n_rows"))
        .agg(most_frequent("label"))
    )
    prediction = coalesce("usual", global_mode.scalar(), lit(task.classes[0])).alias(
        "prediction"
    )
    return join_null_safe(
        counts.where("held_out"), hour_modes, ["hour"], "left"
    ).select("label", prediction, "n_rows")
