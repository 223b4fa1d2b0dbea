"""Retail theft reports: clean ingest, watch/month profiles and an arrest
rule classifier mined from item sets of training beats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.dates import hour_label, parse_local_timestamp
from quarry.functions.items import bool_text, item, item_value
from quarry.operators import rules as R
from quarry.operators.relational import latest_per_key
from quarry.session import output_dir
from quarry.sources import read_table
from quarry.sources.exports import ingest_exports

# Retail location types kept for rule mining (as they appear after trimming
# and upper-casing; the two tavern spellings are distinct levels).
RETAIL_LOCATIONS = (
    "DEPARTMENT STORE", "SMALL RETAIL STORE", "GROCERY FOOD STORE", "DRUG STORE",
    "CONVENIENCE STORE", "GAS STATION", "TAVERN/LIQUOR STORE", "TAVERN / LIQUOR STORE",
    "COMMERCIAL / BUSINESS OFFICE", "RESTAURANT", "APPLIANCE STORE", "WAREHOUSE",
)
TRAIN_BEATS = (111, 112, 113)
TEST_BEATS = (1834,)
RULE_YEAR = 2025
ARREST_CLASSES = {"T": "Arrest=True", "F": "Arrest=False"}


def clean_location(c):
    """Trim surrounding white space and upper-case; inner spacing is kept."""
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def latest_reports(raw: DataFrame, columns: list[str] | None = None, with_versions: bool = False) -> DataFrame:
    """Latest version of each report (greatest updated_on), optionally pruned
    to ``columns`` before the shuffle."""
    if columns:
        raw = raw.select(*sorted(set(columns) | {"report_id", "updated_on"}, key=raw.columns.index))
    return latest_per_key(raw, ["report_id"], "updated_on", "n_versions" if with_versions else None)


def clean_reports(raw: DataFrame) -> DataFrame:
    latest = latest_reports(raw, with_versions=True)
    return latest.select(
        "report_id", "case_number", parse_local_timestamp(F.col("date")).alias("occurred_at"), "year",
        clean_location(F.col("location_description")).alias("location"), "description", "arrest",
        "domestic", "beat", "district", "ward", "latitude", "longitude", "updated_on", "n_versions")


def theft_reports_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest version of every report with parsed dates; written partitioned by year."""
    path = f"{output_dir(spark, 'theft_reports_ingest', out_dir)}/reports"
    clean_reports(read_table(spark, data_dir, "theft_reports")).write.mode("overwrite").partitionBy("year").parquet(path)
    return spark.read.parquet(path).select(*_REPORT_COLS)


_REPORT_COLS = ["report_id", "case_number", "occurred_at", "year", "location", "description", "arrest",
                "domestic", "beat", "district", "ward", "latitude", "longitude", "updated_on", "n_versions"]


#: The raw reports as their exports carry them; the local time of an incident stays text.
EXPORT_COLUMNS = (
    "report_id bigint, case_number string, date string, primary_type string, description string, "
    "location_description string, arrest boolean, domestic boolean, beat int, district int, ward int, "
    "year int, latitude double, longitude double, updated_on timestamp_ntz"
)


def ingest_text_exports(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raw reports from a folder of comma-separated exports, written as a typed table.

    Records that don't fit the columns are kept in the same place, apart from the
    table; ``ingest_exports`` returns both.
    """
    path = f"{output_dir(spark, 'theft_text_exports', out_dir)}/reports"
    return ingest_exports(spark, folder, StructType.fromDDL(EXPORT_COLUMNS), path)[0]


# ---------------------------------------------------------------- watch profile

def watch_profile(latest: DataFrame) -> DataFrame:
    ts = parse_local_timestamp(F.col("date"))
    return (latest.select("year", F.month(ts).alias("month"), hour_label(F.hour(ts)).alias("watch"), "arrest")
            .groupBy("year", "month", "watch")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("arrest")).alias("arrests"))
            .withColumn("arrest_rate", F.col("arrests") / F.col("n")))


def theft_watch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and arrests per year, month and police watch."""
    raw = read_table(spark, data_dir, "theft_reports")
    return watch_profile(latest_reports(raw, ["date", "year", "arrest"]))


# ---------------------------------------------------------------- rule mining

def report_items():
    """Sorted items of a report: arrest, kind of store, month and police watch."""
    ts = F.col("occurred_at")
    return F.array_sort(F.array(
        item("Arrest", bool_text(F.col("arrest"))),
        item("Location Description", F.col("location")),
        item("Month", F.month(ts)),
        item("Police Watch", hour_label(F.hour(ts))),
    ))


def watch_items(reports: DataFrame, year: int = RULE_YEAR) -> DataFrame:
    """Item sets of retail reports of one year on the training and test beats.

    ``reports`` holds one version per report with ``occurred_at`` (parsed
    local time) and ``location`` (cleaned location text).
    """
    split = (F.when(F.col("beat").isin(*TRAIN_BEATS), F.lit("train"))
             .when(F.col("beat").isin(*TEST_BEATS), F.lit("test")))
    kept = reports.where((F.col("year") == year) & F.col("location").isin(*RETAIL_LOCATIONS)
                         & F.col("beat").isin(*TRAIN_BEATS, *TEST_BEATS))
    return kept.select("report_id", split.alias("split"), report_items().alias("items"), "arrest")


def parsed_latest(raw: DataFrame) -> DataFrame:
    """Latest version per report with only the columns rule mining reads."""
    latest = latest_reports(raw, ["date", "year", "location_description", "beat", "arrest"])
    return latest.select("report_id", "year", "beat", "arrest",
                         clean_location(F.col("location_description")).alias("location"),
                         parse_local_timestamp(F.col("date")).alias("occurred_at"))


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return watch_items(parsed_latest(read_table(spark, data_dir, "theft_reports")))


def theft_watch_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _items(spark, data_dir).select("report_id", "split", "items")


def mine_itemsets(items: DataFrame, min_count: int = 5) -> tuple[DataFrame, int]:
    train = items.where(F.col("split") == "train")
    total = train.count()
    return R.frequent_itemsets(train, "items", min_count), total


def theft_frequent_itemsets(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    sets, _ = mine_itemsets(_items(spark, data_dir), min_count)
    return sets


def mine_rules(items: DataFrame, min_count: int = 5, min_lift: float = 1.0) -> DataFrame:
    sets, total = mine_itemsets(items, min_count)
    return R.association_rules(sets.cache(), total, min_lift)


def theft_association_rules(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    return mine_rules(_items(spark, data_dir), min_count)


def arrest_rules(rules: DataFrame) -> DataFrame:
    return R.prune_rules(R.class_rules(rules, ARREST_CLASSES))


def _arrest_rules(items: DataFrame, min_count: int = 5) -> DataFrame:
    return arrest_rules(mine_rules(items, min_count)).cache()


_RULE_COLS = ["rule_id", "class", "antecedent", "consequent", "support", "confidence", "lift"]


def theft_arrest_rules(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    return _arrest_rules(_items(spark, data_dir), min_count).select(*_RULE_COLS)


def predict(items: DataFrame, rules: DataFrame) -> DataFrame:
    test = items.where(F.col("split") == "test").select("report_id", "items", "arrest")
    pred = R.predict_by_rules(test, rules, list(ARREST_CLASSES))
    return pred.select("report_id", F.col("arrest").alias("actual"),
                       F.when(F.col("pred_class") == "T", True).when(F.col("pred_class") == "F", False)
                       .alias("predicted"), "rule_id")


def theft_rule_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    items = _items(spark, data_dir).cache()
    return predict(items, _arrest_rules(items))


def evaluate(pred: DataFrame) -> DataFrame:
    """Counts over the full actual x predicted grid with accuracy among
    predicted rows and the abstention share."""
    counts = {(r["actual"], r["predicted"]): r["n"]
              for r in pred.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    decided = sum(n for (_, p), n in counts.items() if p is not None)
    right = sum(n for (a, p), n in counts.items() if p is not None and a == p)
    accuracy = right / decided if decided else 0.0
    abstain = (total - decided) / total if total else 0.0
    return pred.sparkSession.createDataFrame(
        [(a, p, counts.get((a, p), 0), accuracy, abstain) for a in (True, False) for p in (True, False, None)],
        "actual boolean, predicted boolean, n bigint, accuracy double, abstain_rate double")


def theft_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(theft_rule_predict(spark, data_dir))


def invocations(items: DataFrame, rules: DataFrame, top: int = 3) -> DataFrame:
    """Matches per surviving rule on test rows, the ``top`` most invoked per class."""
    test = items.where(F.col("split") == "test").select("report_id", "items")
    hits = R.match_rules(test, rules.select("antecedent", "rule_id")).groupBy("rule_id") \
        .agg(F.sum("n_rows").alias("invocations"))
    full = rules.join(hits, "rule_id", "left").fillna(0, ["invocations"])
    w = Window.partitionBy("class").orderBy(F.desc("invocations"), "rule_no")
    return (full.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("class", F.col("rank").cast("int"), "rule_id", F.col("invocations").cast("long"),
                    "antecedent", "confidence", "lift"))


def theft_rule_invocations(spark: SparkSession, data_dir: str) -> DataFrame:
    items = _items(spark, data_dir).cache()
    return invocations(items, _arrest_rules(items))


def recommend(rules: DataFrame, cls: str = "F",
              item_text: str = "Location Description=SMALL RETAIL STORE") -> DataFrame:
    sel = rules.where((F.col("class") == cls) & F.array_contains("antecedent", item_text))
    w = Window.orderBy(F.desc("confidence"), "rule_no")  # rules of one class and item: a small table
    return sel.select(F.row_number().over(w).cast("int").alias("position"), "rule_id", "antecedent",
                      "consequent", "confidence", "lift",
                      item_value(F.col("antecedent"), "Police Watch").alias("watch"),
                      item_value(F.col("antecedent"), "Month").cast("int").alias("month"))


def theft_rule_recommend(spark: SparkSession, data_dir: str, cls: str = "F",
                         item_text: str = "Location Description=SMALL RETAIL STORE") -> DataFrame:
    return recommend(_arrest_rules(_items(spark, data_dir)), cls, item_text)


def theft_rule_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          min_count: int = 5) -> DataFrame:
    """Whole job: clean reports, item sets, rules, test predictions and their
    evaluation, each written; returns per-class rule and prediction counts."""
    out = output_dir(spark, "theft_rule_classifier", out_dir)
    clean_reports(read_table(spark, data_dir, "theft_reports")).write.mode("overwrite") \
        .partitionBy("year").parquet(f"{out}/reports")
    items = watch_items(spark.read.parquet(f"{out}/reports"))
    items.write.mode("overwrite").parquet(f"{out}/watch_items")
    items = spark.read.parquet(f"{out}/watch_items")
    sets, total = mine_itemsets(items, min_count)
    sets.write.mode("overwrite").parquet(f"{out}/itemsets")
    sets = spark.read.parquet(f"{out}/itemsets")
    R.association_rules(sets, total).write.mode("overwrite").parquet(f"{out}/association_rules")
    rules = arrest_rules(spark.read.parquet(f"{out}/association_rules"))
    rules.write.mode("overwrite").parquet(f"{out}/arrest_rules")
    rules = spark.read.parquet(f"{out}/arrest_rules")
    predict(items, rules).write.mode("overwrite").parquet(f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    ev = evaluate(pred)
    ev.write.mode("overwrite").parquet(f"{out}/evaluation")
    overall = spark.read.parquet(f"{out}/evaluation").select("accuracy", "abstain_rate").first()
    per = pred.where(F.col("predicted").isNotNull()).groupBy(
        F.when(F.col("predicted"), "T").otherwise("F").alias("class")).agg(
        F.count(F.lit(1)).alias("n_predicted"), F.count_if(F.col("predicted") == F.col("actual")).alias("n_correct"))
    n_rules = rules.groupBy("class").agg(F.count(F.lit(1)).alias("n_rules"))
    classes = spark.createDataFrame([(c,) for c in ARREST_CLASSES], "class string")
    return (classes.join(n_rules, "class", "left").join(per, "class", "left")
            .select("class", F.coalesce("n_rules", F.lit(0)).cast("long").alias("n_rules"),
                    F.coalesce("n_predicted", F.lit(0)).cast("long").alias("n_predicted"),
                    F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"),
                    F.lit(overall["accuracy"]).alias("accuracy"), F.lit(overall["abstain_rate"]).alias("abstain_rate")))


# ---------------------------------------------------------------- guard plan

def guard_plan(reports: DataFrame, year: int = RULE_YEAR, min_count: int = 5) -> DataFrame:
    """Per district and retail location the watch whose thefts most rarely lead
    to arrest, if that is at least as rare as in the whole district.

    Reports are reduced to counts per district, location and watch first, so the
    windows run over that small table. Whether a watch qualifies is decided on
    whole numbers.
    """
    kept = reports.where((F.col("year") == year) & F.col("location").isin(*RETAIL_LOCATIONS))
    counts = (kept.groupBy("district", "location", hour_label(F.hour("occurred_at")).alias("watch"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("arrest")).alias("n_no_arrest")))
    district = Window.partitionBy("district")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    rated = (counts.withColumn("all_n", F.sum("n").over(district))
             .withColumn("all_no_arrest", F.sum("n_no_arrest").over(district))
             .where((F.col("n_no_arrest") >= min_count)
                    & (exact("n_no_arrest") * exact("all_n") >= exact("all_no_arrest") * exact("n")))
             .withColumn("confidence", F.col("n_no_arrest") / F.col("n"))
             .withColumn("lift", F.col("confidence") / (F.col("all_no_arrest") / F.col("all_n"))))
    best = F.min(F.struct((-F.col("confidence")).alias("order"), (-F.col("n")).alias("larger"), "watch",
                          "n", "n_no_arrest", "confidence", "lift")).alias("best")
    return (rated.groupBy("district", "location").agg(best)
            .select("district", "location", *[f"best.{c}" for c in ("watch", "n", "n_no_arrest", "confidence", "lift")]))


def theft_guard_plan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the watch to guard for every district and kind of store."""
    latest = latest_reports(read_table(spark, data_dir, "theft_reports"),
                            ["date", "year", "location_description", "district", "arrest"])
    reports = latest.select("year", "district", "arrest", clean_location(F.col("location_description")).alias("location"),
                            parse_local_timestamp(F.col("date")).alias("occurred_at"))
    path = f"{output_dir(spark, 'theft_guard_plan', out_dir)}/plan"
    guard_plan(reports).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
