"""Naive Bayes: categorical (count tables per predictor level and label) and
multinomial (feature counts per label), with prediction as JVM expressions.

Fitting is a grouped count after an unpivot, so rows never leave their
tasks; the fitted tables are model-sized (levels x labels, vocabulary x
labels) and enter scoring as literal maps or a size-checked broadcast join.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import unpivot_columns


def level_label_counts(df: DataFrame, predictors: Sequence[str], label: str) -> DataFrame:
    """(predictor, level, label, n) over observed cells."""
    long = unpivot_columns(df, [label], predictors, "predictor", "level", "int")
    return long.groupBy("predictor", "level", label).agg(F.count(F.lit(1)).alias("n_cv"))


def categorical_nb_fit(df: DataFrame, predictors: Sequence[str], label: str, alpha: float = 0.0) -> DataFrame:
    """Priors and conditionals over the grid of observed levels x observed labels.

    cond = (n_cv + alpha) / (n_c + alpha * levels); prior = n_c / n.
    The grid is built by exploding the (model-sized) list of observed labels.
    """
    spark = df.sparkSession
    cells = level_label_counts(df, predictors, label).cache()
    priors = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    prior_rows = priors.collect()
    n = sum(r["n_c"] for r in prior_rows)
    labels = sorted(r[label] for r in prior_rows)
    levels = cells.select("predictor", "level").distinct()
    n_levels = levels.groupBy("predictor").agg(F.count(F.lit(1)).alias("n_levels"))
    grid = levels.select("predictor", "level", F.explode(F.array(*[F.lit(x) for x in labels])).alias(label))
    prior_df = spark.createDataFrame([(r[label], r["n_c"]) for r in prior_rows], f"{label} int, n_c long")
    full = (grid.join(cells, ["predictor", "level", label], "left").fillna(0, ["n_cv"])
            .join(F.broadcast(prior_df), label).join(F.broadcast(n_levels), "predictor"))
    return full.select(
        "predictor", "level", label, F.col("n_cv").cast("long").alias("n_cv"),
        (F.col("n_c") / F.lit(float(n))).alias("prior"),
        F.try_divide(F.col("n_cv") + F.lit(float(alpha)), F.col("n_c") + F.lit(float(alpha)) * F.col("n_levels")).alias("cond"),
    )


def categorical_nb_joint(df: DataFrame, model_rows: list, predictors: Sequence[str], label: str = "label") -> DataFrame:
    """``df`` with a column ``_joint_<label>`` per label of the model: prior times the
    product of conditionals, 0 for a level that the model doesn't know.

    Posteriors use each of these several times; as columns they are computed once a row.
    """
    return df.select("*", *(joint.alias(f"_joint_{c}") for c, joint in _joint(model_rows, predictors, label).items()))


def _joint(model_rows: list, predictors: Sequence[str], label: str) -> dict[int, Column]:
    prior = {r[label]: r["prior"] for r in model_rows}
    cond: dict = {}
    for r in model_rows:
        cond.setdefault((r["predictor"], r[label]), {})[r["level"]] = r["cond"]
    joint = {}
    for c in sorted(prior):
        term = F.lit(float(prior[c]))
        for p in predictors:
            chosen = F
            for level, v in sorted(cond.get((p, c), {}).items()):
                chosen = chosen.when(F.col(p) == level, F.lit(float(v)))
            term = term * (F.lit(0.0) if chosen is F else chosen.otherwise(F.lit(0.0)))
        joint[c] = term
    return joint


def categorical_nb_posteriors(df: DataFrame, model_rows: list, predictors: Sequence[str],
                              label: str = "label") -> tuple[list, Column, list[Column]]:
    """Posterior columns per label (normalised prior x product of conditionals)
    and the predicted label (lowest label on ties; null when all are 0, or when
    the model was fitted on no rows).

    The model rows are collected (levels x labels x predictors numbers) and
    become constants of the plan, so scoring is a projection with no join. It is
    cheaper if ``df`` comes from ``categorical_nb_joint`` with the same model.
    """
    joint = _joint(model_rows, predictors, label)
    labels = list(joint)
    if not labels:
        return [], F.lit(None).cast("int"), []
    if {f"_joint_{c}" for c in labels} <= set(df.columns):
        joint = {c: F.col(f"_joint_{c}") for c in labels}
    total = joint[labels[0]]
    for c in labels[1:]:
        total = total + joint[c]
    post = [F.when(total > 0, joint[c] / total) for c in labels]
    best = F.array_max(F.array(*[F.struct(joint[c].alias("p"), F.lit(-c).alias("neg")) for c in labels]))
    predicted = F.when(total > 0, -best["neg"])
    return labels, predicted, post


def multinomial_nb_fit(counts: DataFrame, docs: DataFrame, doc_key: str, label: str,
                       vocabulary: DataFrame, alpha: float = 0.01) -> DataFrame:
    """Multinomial naive Bayes over a vocabulary.

    ``counts`` has (doc_key, feature, count); ``docs`` (doc_key, label) are the
    training documents.  Returns one row per (label, feature) over the full
    label x vocabulary grid: n_cf, log_prob = ln((n_cf + a)/(N_c + a*V)) and
    log_prior = ln(share of documents with the label).
    """
    spark = counts.sparkSession
    prior_rows = docs.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()
    n_docs = sum(r["n"] for r in prior_rows)
    labels = sorted(r[label] for r in prior_rows)
    v = vocabulary.count()
    per = (counts.join(docs.select(doc_key, label), doc_key)
           .groupBy(label, "feature").agg(F.sum("count").alias("n_cf")))
    grid = vocabulary.select("feature", F.explode(F.array(*[F.lit(x) for x in labels])).alias(label))
    full = grid.join(per, [label, "feature"], "left").fillna(0, ["n_cf"])
    totals = full.groupBy(label).agg(F.sum("n_cf").alias("n_c"))
    priors = spark.createDataFrame([(r[label], math.log(r["n"] / n_docs)) for r in prior_rows],
                                   f"{label} string, log_prior double")
    return (full.join(F.broadcast(totals), label).join(F.broadcast(priors), label)
            .select(label, "feature", F.col("n_cf").cast("long").alias("n_cf"),
                    F.log((F.col("n_cf") + F.lit(alpha)) / (F.col("n_c") + F.lit(alpha * v))).alias("log_prob"),
                    "log_prior"))


def multinomial_nb_posteriors(docs: DataFrame, features: Column, model_rows: list, label: str) -> DataFrame:
    """``docs`` with one ``p_<label>`` column per label of the model.

    ``features`` is an array of (feature, count) in the document's own row. Score =
    log_prior + sum of count * log_prob, features outside the vocabulary ignored, so a
    document with none of them keeps the prior. Features are added in their order:
    equal counts give equal probabilities. The model (vocabulary x labels numbers) is a
    constant of the plan, so nothing is joined or shuffled.
    """
    priors = {r[label]: r["log_prior"] for r in model_rows}
    weights: dict = {c: {} for c in sorted(priors)}
    for r in model_rows:
        weights[r[label]][r["feature"]] = r["log_prob"]

    def score(c: str) -> Column:
        known = F.from_json(F.lit(json.dumps(weights[c])), "map<string,double>")
        add = lambda total, x: total + x["count"] * F.coalesce(F.try_element_at(known, x["feature"]), F.lit(0.0))
        return F.aggregate(F.array_sort(features), F.lit(float(priors[c])), add)

    if not weights:
        return docs
    scored = docs.withColumn("_scores", F.array(*map(score, weights)))
    chances = F.transform("_scores", lambda s: F.exp(s - F.array_max("_scores")))
    scored = scored.withColumn("_chances", chances)
    total = F.aggregate("_chances", F.lit(0.0), lambda a, x: a + x)
    return scored.select(*docs.columns, *((F.get("_chances", F.lit(i)) / total).alias(f"p_{c}") for i, c in enumerate(weights)))
