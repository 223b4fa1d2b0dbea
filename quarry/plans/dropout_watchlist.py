"""Which students still enrolled are likeliest to drop out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.students import DROPOUT_CATEGORICAL, DROPOUT_NUMERIC, TARGETS, DropoutModel
from quarry.sources import read_table

DROPPED_OUT, ENROLLED, GRADUATED = TARGETS
#: The fit ends when a step gains less log-likelihood than this, so that probabilities
#: are near their limits where estimates are infinite.
LEAST_GAIN = 1e-7


def watchlist(students: DataFrame) -> DataFrame:
    """One row per enrolled student: student_id, course, p_dropout by a binary logit of
    the finished ones, course_rank (1 is the most endangered), and the finished students
    with the same predictor values: n_alike, and n_alike_dropout of them.

    p_dropout and course_rank are null without finished students, or if a categorical
    value of the student occurs among none of them. Students are scored and ranked by
    predictor pattern, of which each course has few; the list is joined at the end.
    """
    predictors = [*DROPOUT_CATEGORICAL, *DROPOUT_NUMERIC]
    finished = students.where(F.col("target").isin(DROPPED_OUT, GRADUATED))
    enrolled = students.where(F.col("target") == ENROLLED).select("student_id", "course", *predictors)
    patterns = enrolled.groupBy("course", *predictors).agg(F.count("*").alias("n"))
    if finished.isEmpty():
        scored = patterns.select("*", F.lit(None).cast("double").alias("p_dropout"), F.lit(0).alias("n_alike"), F.lit(0).alias("n_alike_dropout"))
    else:
        model = DropoutModel(finished, least_gain=LEAST_GAIN)
        levels = {p: [t.level for t in model.design.terms if t.predictor == p] for p in DROPOUT_CATEGORICAL}
        known = reduce(lambda a, b: a & b, (F.col(p).isin(own) for p, own in levels.items()))
        alike = model.patterns.select(*predictors, F.col("n").alias("n_alike"), F.col("n_event").alias("n_alike_dropout"))
        scored = patterns.withColumn("p_dropout", F.when(known, model.prob_expr())).join(alike, predictors, "left")
    # Those above: all students of the course up to this probability, less its own.
    above = Window.partitionBy("course").orderBy(F.desc_nulls_last("p_dropout")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ties = Window.partitionBy("course", "p_dropout")
    rank = F.when(F.col("p_dropout").isNotNull(), 1 + F.sum("n").over(above) - F.sum("n").over(ties))
    scored = scored.withColumn("course_rank", rank).drop("n")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_alike", "n_alike_dropout")]
    return enrolled.join(scored, ["course", *predictors]).select("student_id", "course", "p_dropout", "course_rank", *counts)


def student_dropout_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlist(read_table(spark, data_dir, "student_records"))
