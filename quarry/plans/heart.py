"""Heart-attack follow-up: binned measures, categorical naive Bayes of the
follow-up length, a search over every predictor subset and its reports."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import bayes
from quarry.operators.evaluation import classification_report, per_label_report
from quarry.operators.profile import chi_square_by_predictor
from quarry.sources import read_table

# Right-closed bin edges of the measured predictors (codes 0-3).
MEASURE_CUTS = {
    "age": (67.5, 72.5, 85.5),
    "bmi": (23.2982, 24.2238, 28.5612),
    "diasbp": (60.5, 76.5, 97.5),
    "hr": (67.5, 83.5, 102.5),
    "sysbp": (106.5, 136.5, 185.0),
}
# Follow-up days: right-closed edges of labels 1-4.
LENFOL_CUTS = (30, 180, 540)
FLAGS = ("afb", "av3", "chf", "cvd", "gender", "miord", "mitype", "sho")
# Predictor order; bit i of a subset mask selects the i-th predictor.
PREDICTORS = ("age", "bmi", "diasbp", "hr", "sysbp", *FLAGS)
#: Follow-up labels; reports list them all, whether they occur or not.
LABELS = (1, 2, 3, 4)
# Largest number of distinct (predictors, label) patterns shipped to the
# subset-search tasks; the binning bounds it by 4^5 * 2^8 * 4.
MAX_PATTERNS = 1_100_000


def right_closed_code(x, cuts, first: int = 0):
    """Bin code of a positive value over right-closed edges; null otherwise."""
    expr = F.when(x.isNull() | (x <= 0), F.lit(None).cast("int"))
    for i, c in enumerate(cuts):
        expr = expr.when(x <= F.lit(c), F.lit(first + i))
    return expr.otherwise(F.lit(first + len(cuts)))


def binned_predictors() -> list:
    """The codes of all predictors, as columns of the raw table."""
    return [*[right_closed_code(F.col(m), cuts).alias(m) for m, cuts in MEASURE_CUTS.items()],
            *[F.col(f).cast("int").alias(f) for f in FLAGS]]


def bin_patients(raw: DataFrame) -> DataFrame:
    return raw.select(
        "patient_id",
        *binned_predictors(),
        right_closed_code(F.col("lenfol"), LENFOL_CUTS, first=1).alias("label"),
    )


def heart_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return bin_patients(read_table(spark, data_dir, "heart_followup"))


def complete_rows(binned: DataFrame) -> DataFrame:
    return binned.na.drop(subset=[*PREDICTORS, "label"])


def _complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_rows(heart_binned(spark, data_dir))


def smoothing(rows: DataFrame) -> DataFrame:
    """Empty predictor x label cells and the smoothing value they call for."""
    cells = bayes.level_label_counts(rows, PREDICTORS, "label")
    n_labels = rows.select("label").distinct().count()
    per = cells.groupBy("predictor").agg(F.count_distinct("level").alias("levels"),
                                         F.count(F.lit(1)).alias("cells"))
    out = per.select("predictor", F.col("levels").cast("int"),
                     (F.col("levels") * F.lit(n_labels) - F.col("cells")).cast("long").alias("n_empty"))
    any_empty = out.agg(F.max("n_empty")).first()[0] or 0
    return out.withColumn("alpha", F.lit(suggested_alpha(n_labels, any_empty > 0)))


def suggested_alpha(n_labels: int, any_empty: bool) -> float:
    """Smoothing that empty predictor x label cells call for."""
    return 1.0 / (2 * n_labels) if any_empty else 0.0


def heart_nb_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    return smoothing(_complete(spark, data_dir))


def heart_nb_fit(spark: SparkSession, data_dir: str, alpha: float = 0.0) -> DataFrame:
    return bayes.categorical_nb_fit(_complete(spark, data_dir), PREDICTORS, "label", alpha)


def predict(rows: DataFrame, model_rows: list, predictors=PREDICTORS) -> DataFrame:
    rows = bayes.categorical_nb_joint(rows, model_rows, predictors, "label")
    labels, predicted, post = bayes.categorical_nb_posteriors(rows, model_rows, predictors, "label")
    cols = {c: p for c, p in zip(labels, post)}
    return rows.select("patient_id", "label", *[(cols.get(c, F.lit(None).cast("double"))).alias(f"p{c}")
                                                for c in (1, 2, 3, 4)],
                       predicted.cast("int").alias("predicted"))


def heart_nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _complete(spark, data_dir).cache()
    model = bayes.categorical_nb_fit(rows, PREDICTORS, "label", 0.0).collect()
    return predict(rows, model)


def heart_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    pred = heart_nb_predict(spark, data_dir).where(F.col("predicted").isNotNull())
    return classification_report(pred, "label", "predicted", LABELS)


def heart_predictor_association(spark: SparkSession, data_dir: str) -> DataFrame:
    binned = heart_binned(spark, data_dir)
    return chi_square_by_predictor(binned, list(PREDICTORS), "label", "int") \
        .select("predictor", "n", "chi2", "v")


# ---------------------------------------------------------------- subset search

def _collapse(levels: np.ndarray, counts: np.ndarray, chosen: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (levels: predictors x patterns, counts: patterns x labels) that agree in
    the chosen predictors counted as one; their other levels then mean nothing."""
    code, size = np.zeros(len(counts), np.int64), 1
    for i in chosen:
        code, size = code * (int(levels[i].max()) + 1) + levels[i], size * (int(levels[i].max()) + 1)
        if size > 2 * len(counts):
            seen, code = np.unique(code, return_inverse=True)
            size = len(seen)
    one = np.full(size, -1)
    one[code] = np.arange(len(code))
    found = one >= 0
    return levels[:, one[found]], np.stack([np.bincount(code, n, size)[found] for n in counts.T], axis=1)


def _auc(scores: np.ndarray, pos: np.ndarray, neg: np.ndarray) -> float:
    """Area under the ROC curve of scores that stand for ``pos`` and ``neg`` rows."""
    every = pos.sum() * neg.sum()
    if every == 0:
        return float("nan")
    vals, inv = np.unique(scores, return_inverse=True)
    pos_v, neg_v = (np.bincount(inv, weights=n, minlength=len(vals)) for n in (pos, neg))
    below = np.cumsum(neg_v) - neg_v
    return float((pos_v * (below + 0.5 * neg_v)).sum() / every)


def _search_fn(levels: np.ndarray, counts: np.ndarray, log_cond: list[np.ndarray], log_prior: np.ndarray, names: list[str]):
    """Per mask: posteriors of every pattern of its predictors, then accuracy,
    one-vs-rest AUC (ties count half), RASE and the confusion counts."""
    total = counts.sum()
    chosen_by = lambda mask: [i for i in range(len(names)) if mask >> i & 1]

    def run(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            masks, out = pdf["mask"].tolist(), []
            # Masks that follow each other leave out mostly the same predictors.
            shared = _collapse(levels, counts, chosen_by(int(np.bitwise_or.reduce(masks))))
            for m in masks:
                chosen = chosen_by(m)
                own, n = _collapse(*shared, chosen)
                logj = log_prior + sum(log_cond[i][own[i]] for i in chosen)
                e = np.exp(logj - logj.max(axis=1, keepdims=True))
                e[logj < -1e5] = 0.0
                post = np.round(e / e.sum(axis=1, keepdims=True), 12)
                pred = post.argmax(axis=1)
                conf = np.stack([np.bincount(pred, c, len(log_prior)) for c in n.T])
                aucs = [_auc(p, c, n.sum(axis=1) - c) for p, c in zip(post.T, n.T)]
                aucs = [a for a in aucs if not np.isnan(a)]
                rase = float(np.sqrt((n * (1 - post) ** 2).sum() / total))
                out.append((m, len(chosen), sorted(names[i] for i in chosen), float(np.trace(conf) / total),
                            float(np.mean(aucs)) if aucs else None, rase, conf.astype(int).ravel().tolist()))
            yield pd.DataFrame(out, columns=["mask", "size", "predictors", "accuracy", "auc", "rase", "confusion"])

    return run


_SEARCH_SCHEMA = T.StructType([
    T.StructField("mask", T.IntegerType()), T.StructField("size", T.IntegerType()),
    T.StructField("predictors", T.ArrayType(T.StringType())), T.StructField("accuracy", T.DoubleType()),
    T.StructField("auc", T.DoubleType()), T.StructField("rase", T.DoubleType()),
    T.StructField("confusion", T.ArrayType(T.LongType())),
])


def subset_search(rows: DataFrame, predictors=PREDICTORS, partitions: int | None = None) -> tuple[DataFrame, list]:
    """Categorical naive Bayes (alpha 0) on every non-empty predictor subset,
    scored on its own rows.

    Rows are collapsed to distinct (predictors, label) patterns with counts --
    bounded by the binning, checked against ``MAX_PATTERNS`` -- and shipped
    once to the tasks as a broadcast; the 2^p - 1 masks are spread over tasks.
    For each mask, patterns that agree in its predictors are counted together
    and scored once, so a task holds little besides the patterns.  The
    conditionals of a subset model equal those of the full model, so one
    count table serves every mask.
    """
    spark = rows.sparkSession
    preds = list(predictors)
    patterns = rows.groupBy(*preds, "label").agg(F.count(F.lit(1)).alias("w"))
    n_pat = patterns.count()
    if n_pat > MAX_PATTERNS:
        raise ValueError(f"{n_pat} distinct patterns exceed the subset-search limit {MAX_PATTERNS}")
    if n_pat == 0:
        empty = [(m, m.bit_count(), sorted(p for i, p in enumerate(preds) if m >> i & 1)) for m in range(1, 1 << len(preds))]
        none = [F.lit(None).cast(f.dataType).alias(f.name) for f in _SEARCH_SCHEMA.fields[3:]]
        return spark.createDataFrame(empty, "mask int, size int, predictors array<string>").select("*", *none), []
    pat = patterns.toPandas()
    labels = sorted(pat["label"].unique().tolist())
    lab_idx = {v: i for i, v in enumerate(labels)}
    y = pat["label"].map(lab_idx).to_numpy(np.int64)
    w = pat["w"].to_numpy(float)
    n = w.sum()
    prior = np.array([w[y == j].sum() / n for j in range(len(labels))])
    levels_idx, log_cond = [], []
    for p in preds:
        lv = sorted(pat[p].unique().tolist())
        idx = pat[p].map({v: i for i, v in enumerate(lv)}).to_numpy(np.int64)
        cnt = np.zeros((len(lv), len(labels)))
        np.add.at(cnt, (idx, y), w)
        with np.errstate(divide="ignore", invalid="ignore"):
            cond = cnt / cnt.sum(axis=0, keepdims=True)
            lc = np.where(cond > 0, np.log(cond), -1e6)
        levels_idx.append(idx)
        log_cond.append(lc)
    counts = np.zeros((len(pat), len(labels)))
    counts[np.arange(len(pat)), y] = w
    every = _collapse(np.stack(levels_idx).astype(np.int32), counts, list(range(len(preds))))
    fn = _search_fn(*every, log_cond, np.log(prior), preds)
    n_masks = (1 << len(preds)) - 1
    parts = partitions or max(1, spark.sparkContext.defaultParallelism * 4)
    masks = spark.range(1, n_masks + 1, numPartitions=parts).select(F.col("id").cast("int").alias("mask"))
    return masks.mapInPandas(fn, _SEARCH_SCHEMA), labels


def heart_nb_subset_search(spark: SparkSession, data_dir: str) -> DataFrame:
    res, _ = subset_search(_complete(spark, data_dir))
    return res.drop("confusion")


def winners(search: DataFrame) -> dict:
    """Best subset per metric: accuracy and auc highest, rase lowest; ties to fewer
    predictors, then the lower mask. None where the metric is undefined."""
    best = {}
    for metric, higher in (("accuracy", True), ("auc", True), ("rase", False)):
        key = F.struct((F.col(metric) if higher else -F.col(metric)), -F.col("size"), -F.col("mask"))
        best[metric] = search.where(F.col(metric).isNotNull()).agg(F.max_by(F.struct("*"), key).alias("b")).first()["b"]
    return best


def best_subsets(search: DataFrame, labels: list) -> DataFrame:
    """Winner per metric with its per-label report; without any complete row the
    winners are null and the counts 0."""
    spark = search.sparkSession
    best = winners(search)
    chosen = [set(r["predictors"]) for r in best.values() if r]
    common = sorted(set.intersection(*chosen)) if chosen else []
    out = []
    J = len(labels)
    for metric, r in best.items():
        conf = np.array(r["confusion"], dtype=float).reshape(J, J) if r else None
        for lab in LABELS:
            prec, rec, f1, sup = per_label_report(conf, labels.index(lab)) if r and lab in labels else (0.0, 0.0, 0.0, 0)
            won = (r["mask"], list(r["predictors"]), float(r[metric])) if r else (None, None, None)
            out.append((metric, int(lab), *won, prec, rec, f1, int(sup), common))
    return spark.createDataFrame(out, "metric string, label int, mask int, predictors array<string>, value double, "
                                      "precision double, recall double, f1 double, support bigint, "
                                      "common array<string>")


def heart_nb_best_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    res, labels = subset_search(_complete(spark, data_dir))
    return best_subsets(res.cache(), labels)
