"""Weekly continued-claims series: merge releases, monthly means, week-of-month
layout, correlations between weeks and principal components per month group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import month_start, week_of_month
from quarry.operators.pca import grouped_pca, project_first
from quarry.operators.relational import latest_per_key
from quarry.session import output_dir
from quarry.sources import read_table

TRAIN_LAST_YEAR = 2015
WEEKS = (1, 2, 3, 4, 5)
GROUP_COLUMNS = {"four": ["w1", "w2", "w3", "w4"], "five": ["w1", "w2", "w3", "w4", "w5"]}


def clean_claims(raw: DataFrame) -> DataFrame:
    """Latest release per series and week; ``n_releases`` counts releases."""
    latest = latest_per_key(raw, ["series_id", "observation_date"], "released_on", "n_releases")
    return latest.select("series_id", "observation_date", "value", "released_on", "n_releases")


def weekly_claims_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    path = f"{output_dir(spark, 'weekly_claims_ingest', out_dir)}/weekly"
    clean_claims(read_table(spark, data_dir, "weekly_claims")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_claims(read_table(spark, data_dir, "weekly_claims"))


def monthly_mean(weekly: DataFrame) -> DataFrame:
    return (weekly.groupBy("series_id", month_start(F.col("observation_date")).alias("month_start"))
            .agg(F.avg("value").alias("mean_value"), F.count("value").cast("int").alias("n_weeks"))
            .where(F.col("n_weeks") > 0))


def claims_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_mean(_clean(spark, data_dir))


def mean_history(releases: DataFrame) -> DataFrame:
    """Every value that a month's mean has had, from ``known_on`` until the next
    release of one of its weeks.

    A release changes the month's sum and count by what it adds to the week's release
    before it, so running totals give every state without joining states and releases.
    All steps work on one series and month at a time and share a single shuffle.
    """
    month = ["series_id", "month_start"]
    rows = releases.select("series_id", month_start(F.col("observation_date")).alias("month_start"), "observation_date", "released_on", "value")
    by_week = Window.partitionBy(*month, "observation_date").orderBy("released_on")
    rows = rows.repartition(*month).withColumn("copy_of", F.lag("released_on").over(by_week))
    rows = rows.where("copy_of is null or copy_of <> released_on").withColumn("before", F.lag("value").over(by_week))
    change = lambda of: F.sum(of("value") - of("before"))
    amount, present = lambda c: F.coalesce(c, F.lit(0)), lambda c: F.col(c).isNotNull().cast("int")
    changes = rows.groupBy(*month, F.col("released_on").alias("known_on")).agg(change(amount).alias("amount"), change(present).alias("weeks"))
    in_order = Window.partitionBy(*month).orderBy("known_on")
    total, n = (F.sum(c).over(in_order) for c in ("amount", "weeks"))
    return changes.select(*month, "known_on", F.lead("known_on").over(in_order).alias("known_until"), F.try_divide(total, n).alias("mean_value"), n.cast("int").alias("n_weeks"))


def claims_monthly_mean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each month's mean claims, and when: forecasts can be tested
    without figures published later."""
    return mean_history(read_table(spark, data_dir, "weekly_claims"))


def week_pivot(weekly: DataFrame, iso_cycle: bool = False) -> DataFrame:
    """Month rows with the mean value of each week of month side by side.

    Conditional averages in one grouped aggregation replace a pivot, so the
    week columns are fixed (w1..w5) and no extra pass finds pivot values.
    """
    wom = week_of_month(F.col("observation_date"), iso_cycle)
    d = F.col("observation_date")
    out = weekly.groupBy("series_id", F.year(d).alias("year"), F.month(d).alias("month")).agg(
        *[F.avg(F.when(wom == w, F.col("value"))).alias(f"w{w}") for w in WEEKS])
    return out.select(
        "series_id", "year", "month", *[f"w{w}" for w in WEEKS],
        F.when(F.col("w5").isNotNull(), "five").otherwise("four").alias("group"),
        (F.col("w1").isNotNull() & F.col("w2").isNotNull() & F.col("w3").isNotNull()
         & F.col("w4").isNotNull()).alias("complete"))


def claims_week_pivot(spark: SparkSession, data_dir: str, iso_cycle: bool = False) -> DataFrame:
    return week_pivot(_clean(spark, data_dir), iso_cycle)


def week_correlation(pivot: DataFrame) -> DataFrame:
    """Pearson r for every ordered pair of weeks, per series, pairwise complete.

    ``regr_sxx/syy/sxy`` skip rows where either side is null and are
    numerically stable; a zero variance gives null instead of an error.
    """
    aggs = []
    for a in WEEKS:
        for b in WEEKS:
            if b < a:
                continue
            y, x = F.col(f"w{a}"), F.col(f"w{b}")
            aggs += [F.regr_count(y, x).alias(f"n{a}{b}"), F.regr_sxy(y, x).alias(f"sxy{a}{b}"),
                     F.regr_sxx(y, x).alias(f"sxx{a}{b}"), F.regr_syy(y, x).alias(f"syy{a}{b}")]
    stats = pivot.groupBy("series_id").agg(*aggs)
    recs = []
    for a in WEEKS:
        for b in WEEKS:
            lo, hi = min(a, b), max(a, b)
            n = F.col(f"n{lo}{hi}")
            sxx, syy, sxy = F.col(f"sxx{lo}{hi}"), F.col(f"syy{lo}{hi}"), F.col(f"sxy{lo}{hi}")
            if a == b:
                r = F.when((n >= 2) & (sxx > 0), F.lit(1.0))
            else:
                r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
            recs.append(F.struct(F.lit(a).alias("week_a"), F.lit(b).alias("week_b"),
                                 n.cast("long").alias("n"), r.alias("r")))
    return stats.select("series_id", F.inline(F.array(*recs)))


def claims_week_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return week_correlation(week_pivot(_clean(spark, data_dir)))


def _group_rows(pivot: DataFrame, group: str) -> DataFrame:
    cols = GROUP_COLUMNS[group]
    cond = (F.col("group") == group) & F.col("complete")
    if group == "five":
        cond = F.col("w5").isNotNull() & F.col("complete")
    return pivot.where(cond).select("series_id", F.lit(group).alias("group"), "year", "month", *cols)


def pca_models(pivot: DataFrame, train_last_year: int = TRAIN_LAST_YEAR) -> DataFrame:
    models = []
    for g, cols in GROUP_COLUMNS.items():
        train = _group_rows(pivot, g).where(F.col("year") <= train_last_year)
        models.append(grouped_pca(train, ["series_id", "group"], cols))
    return models[0].unionByName(models[1])


def pca_variance(models: DataFrame) -> DataFrame:
    total = F.aggregate(F.col("eigenvalues"), F.lit(0.0), lambda acc, x: acc + x)
    return models.select("series_id", "group", F.posexplode("eigenvalues").alias("pos", "eigenvalue"),
                         total.alias("_t")) \
        .select("series_id", "group", (F.col("pos") + 1).cast("int").alias("component"), "eigenvalue",
                F.when(F.col("_t") > 0, F.col("eigenvalue") / F.col("_t")).alias("share"))


def claims_pca_variance(spark: SparkSession, data_dir: str, train_last_year: int = TRAIN_LAST_YEAR) -> DataFrame:
    return pca_variance(pca_models(week_pivot(_clean(spark, data_dir)), train_last_year))


def pca_test_scores(pivot: DataFrame, models: DataFrame, train_last_year: int = TRAIN_LAST_YEAR) -> DataFrame:
    """First-component scores of later months, with the series' score variance."""
    parts = []
    for g, cols in GROUP_COLUMNS.items():
        test = _group_rows(pivot, g).where(F.col("year") > train_last_year)
        m = models.where(F.col("group") == g).select("series_id", "group", "mean", "loading1")
        parts.append(test.join(m, ["series_id", "group"])
                     .select("series_id", "group", "year", "month",
                             project_first(cols, F.col("mean"), F.col("loading1")).alias("score")))
    scores = parts[0].unionByName(parts[1])
    var = scores.groupBy("series_id").agg(F.var_samp("score").alias("score_var"))
    return scores.join(var, "series_id")


def claims_pca_test_scores(spark: SparkSession, data_dir: str, train_last_year: int = TRAIN_LAST_YEAR) -> DataFrame:
    pivot = week_pivot(_clean(spark, data_dir)).cache()
    return pca_test_scores(pivot, pca_models(pivot, train_last_year).cache(), train_last_year)


def summary(weekly: DataFrame) -> DataFrame:
    return weekly.groupBy("series_id").agg(
        F.count("value").alias("n"), F.count_if(F.col("value").isNull()).alias("n_null"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.sum("value").alias("sum"),
        F.avg("value").alias("mean"), F.var_samp("value").alias("var"),
        F.min("observation_date").alias("first_date"), F.max("observation_date").alias("last_date"))


def claims_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary(_clean(spark, data_dir))


def claims_weekly_analysis(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           train_last_year: int = TRAIN_LAST_YEAR) -> DataFrame:
    """Whole job: clean releases, monthly means, week correlations, group-wise
    PCA and test scores, each written; returns one row per series and group."""
    out = output_dir(spark, "claims_weekly_analysis", out_dir)
    clean_claims(read_table(spark, data_dir, "weekly_claims")).write.mode("overwrite").parquet(f"{out}/weekly")
    weekly = spark.read.parquet(f"{out}/weekly")
    monthly_mean(weekly).write.mode("overwrite").parquet(f"{out}/monthly_mean")
    week_pivot(weekly).write.mode("overwrite").parquet(f"{out}/week_pivot")
    pivot = spark.read.parquet(f"{out}/week_pivot")
    week_correlation(pivot).write.mode("overwrite").parquet(f"{out}/week_correlation")
    pca_models(pivot, train_last_year).write.mode("overwrite").parquet(f"{out}/pca_models")
    models = spark.read.parquet(f"{out}/pca_models")
    pca_variance(models).write.mode("overwrite").parquet(f"{out}/pca_variance")
    pca_test_scores(pivot, models, train_last_year).write.mode("overwrite").parquet(f"{out}/pca_test_scores")
    scores = spark.read.parquet(f"{out}/pca_test_scores")
    test = scores.groupBy("series_id", "group").agg(F.count(F.lit(1)).alias("n_test"),
                                                     F.var_samp("score").alias("test_var"))
    return (models.select("series_id", "group", F.col("n").alias("n_train"),
                          F.try_divide(F.col("eigenvalues")[0],
                                       F.aggregate("eigenvalues", F.lit(0.0), lambda a, x: a + x)).alias("share1"))
            .join(test, ["series_id", "group"], "left")
            .select("series_id", "group", "n_train", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"),
                    "share1", "test_var"))
