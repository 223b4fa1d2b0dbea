"""Accuracy, AUC and RASE of classifiers from their scored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def areas_under_roc(scores: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, auc): for each key, the chance that a positive row scores above a
    negative one, equal scores counting half; null without both kinds.

    ``scores`` has keys, score, positive and rows, the number of equal rows that it
    stands for. Rows of equal score are counted together first. The counts are then sorted over ranges of scores; each range
    needs only the total of those below it, so a key with most of the rows is
    still worked on by many tasks.
    """
    count = lambda on: F.sum(F.when(on, F.col("rows")).otherwise(0)).cast("double")
    ties = scores.groupBy(*keys, "score").agg(count(F.col("positive")).alias("pos"), count(~F.col("positive")).alias("neg"))
    ranges = cut_lineage(ties.repartitionByRange(*keys, "score").withColumn("range", F.spark_partition_id()))
    totals = ranges.groupBy(*keys, "range").agg(F.sum("neg").alias("held"))
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "range", F.coalesce(F.sum("held").over(earlier), F.lit(0.0)).alias("earlier"))
    before = Window.partitionBy(*keys, "range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("neg").over(before), F.lit(0.0))
    won = ranges.withColumn("below", below).join(totals, [*keys, "range"]).withColumn("won", F.col("pos") * (F.col("earlier") + F.col("below") + F.col("neg") / 2))
    return won.groupBy(*keys).agg(F.try_divide(F.sum("won"), F.sum("pos") * F.sum("neg")).alias("auc"))


def scorecard(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: n, labels (that occur), accuracy, guess_accuracy (always the
    commonest label), auc (mean over labels of one against the rest; null if only one
    occurs) and rase, the root of the mean squared shortfall of the true label's
    probability.

    ``scored`` has keys, actual, predicted (null is wrong) and p, a map from label to
    probability; a label that is missing there, or null, has probability 0. With a column
    rows, each row stands for that many equal ones.
    """
    chance = lambda label: F.coalesce(F.try_element_at("p", label), F.lit(0.0))
    right = F.coalesce(F.col("actual") == F.col("predicted"), F.lit(False)).cast("double")
    short = F.pow(1 - chance(F.col("actual")), F.lit(2.0))
    # Rows with equal predictor values are equal here, so they are counted once and
    # stand for each other from then on.
    equal = scored.groupBy(*keys, "actual", "predicted", F.map_entries("p").alias("p")).agg((F.sum("rows") if "rows" in scored.columns else F.count("*")).alias("rows"))
    scored = cut_lineage(equal.withColumn("p", F.map_from_entries("p")))
    # Each label's rows are summed first, so few values are left for each key.
    labels = scored.groupBy(*keys, "actual").agg(F.sum("rows").alias("n"), F.sum(right * F.col("rows")).alias("right"), F.sum(short * F.col("rows")).alias("short"))
    labels = cut_lineage(labels)
    total = F.sum("n")
    card = labels.groupBy(*keys).agg(
        total.alias("n"),
        F.count("*").cast("int").alias("labels"),
        (F.sum("right") / total).alias("accuracy"),
        (F.max("n") / total).alias("guess_accuracy"),
        F.sqrt(F.sum("short") / total).alias("rase"),
        F.collect_list("actual").alias("each"),
    )
    against = scored.join(F.broadcast(card.select(*keys, "each")), keys).select(*keys, "actual", "p", "rows", F.explode("each").alias("label"))
    against = against.select(*keys, "label", chance(F.col("label")).alias("score"), (F.col("actual") == F.col("label")).alias("positive"), "rows")
    areas = areas_under_roc(against, [*keys, "label"]).groupBy(*keys).agg(F.avg("auc").alias("auc"))
    return card.join(areas, keys).select(*keys, "n", "labels", "accuracy", "guess_accuracy", "auc", "rase")
