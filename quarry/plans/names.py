"""Gender of given names from their characters: character counts, a
multinomial naive Bayes model and a share-threshold classifier."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import bayes
from quarry.operators.evaluation import confusion_table
from quarry.operators.profile import value_share
from quarry.session import output_dir
from quarry.sources import read_table

# The event class and the other class of the threshold rule.
EVENT, OTHER = "Female", "Male"
# Letters always in the vocabulary, whether or not the training names use them.
BASE_LETTERS = string.ascii_uppercase + string.ascii_lowercase


def counted_chars(text: Column) -> Column:
    """Array of (char, count) over the code points of a text.

    ``(?s).`` matches one code point (a surrogate pair counts once), blanks and
    hyphens included.
    """
    distinct = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    count = lambda char: F.length(text) - F.length(F.replace(text, char, F.lit("")))
    return F.transform(distinct, lambda char: F.struct(char.alias("char"), count(char).cast("long").alias("count")))


def char_counts(names: DataFrame, lower: bool = False) -> DataFrame:
    """(name_id, char, count) over the code points of each whole name.

    ``name_id`` is unique, so each row counts its own characters and nothing is
    shuffled.
    """
    text = F.lower(F.col("first_name")) if lower else F.col("first_name")
    return names.where(F.col("first_name").isNotNull()).select("name_id", F.inline(counted_chars(text)))


def training_rows(names: DataFrame) -> DataFrame:
    return names.where(F.col("first_name").isNotNull() & F.col("gender").isNotNull())


def vocabulary(train_counts: DataFrame) -> DataFrame:
    """The 52 ASCII letters plus every other character seen in training names."""
    spark = train_counts.sparkSession
    base = spark.createDataFrame([(c,) for c in BASE_LETTERS], "feature string")
    seen = train_counts.select(F.col("char").alias("feature")).distinct()
    return base.unionByName(seen).distinct()


def fit(names: DataFrame, alpha: float = 0.01) -> tuple[DataFrame, DataFrame]:
    """The model table (gender, char, n_cf, log_prob, log_prior) and the
    character counts of the training names."""
    train = training_rows(names)
    counts = char_counts(train).cache()
    vocab = vocabulary(counts).cache()
    model = bayes.multinomial_nb_fit(counts.withColumnRenamed("char", "feature"), train.select("name_id", "gender"),
                                     "name_id", "gender", vocab, alpha)
    return model.withColumnRenamed("feature", "char"), counts


def name_char_counts(spark: SparkSession, data_dir: str, lower: bool = False) -> DataFrame:
    return char_counts(read_table(spark, data_dir, "given_names"), lower)


def name_gender_nb_fit(spark: SparkSession, data_dir: str, alpha: float = 0.01) -> DataFrame:
    model, _ = fit(read_table(spark, data_dir, "given_names"), alpha)
    return model


def event_share(names: DataFrame) -> float:
    r = training_rows(names).agg(F.count(F.lit(1)).alias("n"),
                                 F.count_if(F.col("gender") == EVENT).alias("e")).first()
    return r["e"] / r["n"] if r["n"] else 0.0


def predict(names: DataFrame, model: DataFrame) -> DataFrame:
    """p_female per scored name and the share-threshold prediction."""
    scored = names.where(F.col("first_name").isNotNull())
    counts = F.transform(counted_chars(F.col("first_name")), lambda x: F.struct(x["char"].alias("feature"), x["count"].alias("count")))
    rows = model.withColumnRenamed("char", "feature").collect()  # vocabulary x labels
    post = bayes.multinomial_nb_posteriors(scored.select("name_id", "gender", "first_name"), counts, rows, "gender")
    # Without training names of this gender there is no evidence for it.
    p = F.col(f"p_{EVENT}") if f"p_{EVENT}" in post.columns else F.lit(0.0 if rows else None).cast("double")
    threshold = event_share(names)
    return post.select("name_id", p.alias("p_female"),
                       F.when(p > F.lit(threshold), EVENT).otherwise(OTHER).alias("predicted"),
                       F.col("gender").alias("actual"))


def name_gender_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    names = read_table(spark, data_dir, "given_names")
    model, _ = fit(names)
    return predict(names, model.cache())


def evaluate(pred: DataFrame) -> DataFrame:
    return confusion_table(pred.where(F.col("actual").isNotNull()), "actual", "predicted", [EVENT, OTHER])


def name_gender_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(name_gender_predict(spark, data_dir))


def name_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_share(read_table(spark, data_dir, "given_names"), "gender")


def name_feature_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary characters and their training totals; keep those above 0."""
    model, _ = fit(read_table(spark, data_dir, "given_names"))
    return (model.groupBy("char").agg(F.sum("n_cf").alias("total"))
            .select("char", F.col("total").cast("long"), (F.col("total") > 0).alias("keep")))


def name_gender_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: character counts, model, predictions (each written) and
    the evaluation table it returns."""
    out = output_dir(spark, "name_gender_classifier", out_dir)
    names = read_table(spark, data_dir, "given_names")
    char_counts(names).write.mode("overwrite").parquet(f"{out}/char_counts")
    model, _ = fit(names)
    model.write.mode("overwrite").parquet(f"{out}/model")
    model = spark.read.parquet(f"{out}/model")
    predict(names, model).write.mode("overwrite").parquet(f"{out}/predictions")
    ev = evaluate(spark.read.parquet(f"{out}/predictions"))
    ev.write.mode("overwrite").parquet(f"{out}/evaluation")
    return spark.read.parquet(f"{out}/evaluation")
