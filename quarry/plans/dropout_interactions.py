"""Which pairs of student predictors act together on dropping out."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.stats import chi2_sf
from quarry.operators.logit import Design, PatternSource, fit_logits
from quarry.plans.students import DROPOUT_NUMERIC, EVENT, FLAGS, PREDICTORS
from quarry.sources import read_table

#: Fits end when a step gains less log-likelihood than this.
LEAST_GAIN = 1e-7


def interaction_tests(students: DataFrame, categorical: list[str], numeric: list[str]) -> list[tuple]:
    """Likelihood ratio test of each pair's interaction against the model without any.

    One row per pair, in the order of ``students``' predictors: both names, the
    log-likelihood with the interaction, degrees of freedom (columns that it adds to
    the rank of the design), chi2 and p (null without degrees of freedom). If rows are
    separated, some estimates are infinite and the log-likelihood is its limit.

    All models are fitted together on the distinct predictor patterns, whose number is
    bounded by the predictors' levels.
    """
    predictors = sorted([*categorical, *numeric], key=students.columns.index)
    event = F.coalesce(F.col("target") == EVENT, F.lit(False))
    patterns = students.groupBy(*predictors, event.alias("event")).agg(F.count("*").alias("w"))
    patterns = patterns.withColumn("one", F.lit(1)).cache()
    levels = patterns.select(*(F.array_sort(F.collect_set(p)).alias(p) for p in categorical)).first()
    of = lambda *pairs: Design.build([(p, levels[p]) for p in categorical], numeric, interactions=pairs)
    pairs = list(combinations(predictors, 2))
    if patterns.isEmpty():
        return [(a, b, 0.0, 0, None, None) for a, b in pairs]
    # Aliased columns are found among the patterns, so that rare ones are not overlooked.
    options = {"rank_weight": "one", "least_gain": LEAST_GAIN}
    fits = fit_logits(PatternSource(patterns), {"base": of()} | {f"{a} * {b}": of((a, b)) for a, b in pairs}, "event", [False, True], **options)
    base, rows = fits["base"], []
    for a, b in pairs:
        fit = fits[f"{a} * {b}"]
        df = fit.rank - base.rank
        chi2 = max(0.0, 2 * (fit.loglik - base.loglik)) if df else None
        rows.append((a, b, fit.loglik, df, chi2, chi2_sf(chi2, df) if df else None))
    patterns.unpersist()
    return rows


def dropout_interaction_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every pair of the flags and the approved units for an interaction in the
    binary dropout logit."""
    students = read_table(spark, data_dir, "student_records").select(*PREDICTORS, "target")
    rows = interaction_tests(students, list(FLAGS), list(DROPOUT_NUMERIC))
    return spark.createDataFrame(rows, "effect_a string, effect_b string, loglik double, test_df int, chi2 double, p_value double")
