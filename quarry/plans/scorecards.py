"""The classifiers side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.scorecard import scorecard
from quarry.plans.heart import LABELS, heart_nb_predict
from quarry.plans.names import EVENT, OTHER, name_gender_predict
from quarry.plans.students import TARGETS, student_logit_predict


def scored_rows(model: str, predictions: DataFrame, actual: str, chances: dict) -> DataFrame:
    """Predictions of one model in the form that ``scorecard`` takes."""
    p = F.create_map(*(x for label, chance in chances.items() for x in (F.lit(str(label)), chance)))
    text = lambda c: F.col(c).cast("string")
    return predictions.select(F.lit(model).alias("model"), text(actual).alias("actual"), text("predicted").alias("predicted"), p.alias("p")).where("actual is not null")


def classifier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, AUC and RASE of the heart, student and name classifiers on the rows
    that they score, beside always guessing the commonest label."""
    female = F.col("p_female")
    models = [
        scored_rows("heart", heart_nb_predict(spark, data_dir), "label", {label: F.col(f"p{label}") for label in LABELS}),
        scored_rows("student", student_logit_predict(spark, data_dir), "actual", {t: F.col(f"p_{t.lower()}") for t in TARGETS}),
        scored_rows("name", name_gender_predict(spark, data_dir), "actual", {EVENT: female, OTHER: 1 - female}),
    ]
    return scorecard(reduce(DataFrame.unionByName, models), ["model"])
