"""How far arrest rules learned in one police district can be trusted in another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import parse_local_timestamp
from quarry.functions.items import nonempty_subsets
from quarry.operators import rules as R
from quarry.operators.relational import broadcast_if_small
from quarry.plans import theft
from quarry.session import output_dir
from quarry.sources import read_table


def district_items(reports: DataFrame, year: int = theft.RULE_YEAR) -> DataFrame:
    """(district, items, arrest, n): retail reports of one year, equal ones counted.

    Reports without a district are left out. What follows works on these counts,
    whose number is bounded by the items and not by the reports.
    """
    kept = reports.where((F.col("year") == year) & F.col("location").isin(*theft.RETAIL_LOCATIONS) & F.col("district").isNotNull())
    return kept.groupBy("district", theft.report_items().alias("items"), "arrest").agg(F.count(F.lit(1)).alias("n"))


def district_rules(items: DataFrame, min_count: int = 5) -> DataFrame:
    """Arrest rules of every district, mined for all districts at once."""
    totals = items.groupBy("district").agg(F.sum("n").alias("total"))
    sets = (items.select("district", "n", F.explode(nonempty_subsets(F.col("items"))).alias("itemset"))
            .groupBy("district", "itemset").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
            .withColumn("size", F.size("itemset")).join(totals, "district"))
    by = ("district",)
    rules = R.association_rules(sets, F.col("total"), by=by)
    return R.prune_rules(R.class_rules(rules, theft.ARREST_CLASSES, by=by), by)


def transfer(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Per ordered pair of districts: how well the rules of the first predict the
    arrests of the second, beside always guessing its commoner outcome."""
    subsets = items.select(F.col("district").alias("tested_on"), "items", "arrest", "n",
                           F.explode(nonempty_subsets(F.col("items"))).alias("antecedent"))
    known = rules.select(F.col("district").alias("rules_from"), "antecedent", "class", "confidence", "rule_no")
    order = F.struct("confidence", F.col("class") == "T", -F.col("rule_no"))
    decided = (subsets.join(broadcast_if_small(known), "antecedent").where(F.col("rules_from") != F.col("tested_on"))
               .groupBy("rules_from", "tested_on", "items", "arrest").agg(F.first("n").alias("n"), F.max_by("class", order).alias("class")))
    right = (F.col("class") == "T") == F.col("arrest")
    scores = decided.groupBy("rules_from", "tested_on").agg(F.sum("n").alias("n_predicted"), F.sum(F.when(right, F.col("n")).otherwise(0)).alias("n_correct"))
    arrests, others = (F.sum(F.when(F.col("arrest") == x, F.col("n")).otherwise(0)) for x in (True, False))
    tested = items.groupBy(F.col("district").alias("tested_on")).agg(F.sum("n").alias("n"), F.greatest(arrests, others).alias("commoner"))
    n_rules = rules.groupBy(F.col("district").alias("rules_from")).agg(F.count(F.lit(1)).alias("n_rules"))
    learned = items.select(F.col("district").alias("rules_from")).distinct().join(n_rules, "rules_from", "left")
    # Every pair of districts is a row of the result.
    pairs = learned.join(tested, F.col("rules_from") != F.col("tested_on")).join(scores, ["rules_from", "tested_on"], "left")
    pairs = pairs.fillna(0, ["n_rules", "n_predicted", "n_correct"])
    return pairs.select(
        "rules_from", "tested_on", "n_rules", "n", "n_predicted", "n_correct",
        F.when(F.col("n_predicted") > 0, F.col("n_correct") / F.col("n_predicted")).otherwise(0.0).alias("accuracy"),
        (1 - F.col("n_predicted") / F.col("n")).alias("abstain_rate"),
        (F.col("commoner") / F.col("n")).alias("guess_accuracy"))


def theft_rule_transfer(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: write every district's arrest rules, then test them in every other district."""
    latest = theft.latest_reports(read_table(spark, data_dir, "theft_reports"), ["date", "year", "location_description", "district", "arrest"])
    reports = latest.select("year", "district", "arrest", theft.clean_location(F.col("location_description")).alias("location"),
                            parse_local_timestamp(F.col("date")).alias("occurred_at"))
    out = output_dir(spark, "theft_rule_transfer", out_dir)
    district_items(reports).write.mode("overwrite").parquet(f"{out}/items")
    items = spark.read.parquet(f"{out}/items")
    district_rules(items).write.mode("overwrite").parquet(f"{out}/rules")
    return transfer(items, spark.read.parquet(f"{out}/rules"))
