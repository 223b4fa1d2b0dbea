"""Judge naive Bayes predictor subsets on heart patients they were not fitted on."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import unpivot_columns
from quarry.operators.scorecard import scorecard
from quarry.plans.heart import LABELS, PREDICTORS, complete_rows, heart_binned, subset_search, suggested_alpha, winners
from quarry.session import output_dir

FOLDS = 5
#: Equal posteriors of different patterns may differ by rounding beyond these digits.
DIGITS = 12


class FoldCounts:
    """Counts behind the naive Bayes models that leave out one fold each.

    All rows are counted once, by fold. The model for a fold uses the total less that
    fold's own counts, so no model needs a pass of its own.
    """

    def __init__(self, rows: DataFrame):
        long = unpivot_columns(rows, ["fold", "label"], PREDICTORS, "predictor", "level", "int")
        self.cells, self.labels = Counter(), Counter()  # by (fold, predictor, level, label) and (fold, label)
        for r in long.groupBy("fold", "predictor", "level", "label").count().collect():
            self.cells[r["fold"], r["predictor"], r["level"], r["label"]] += r["count"]
            self.cells[None, r["predictor"], r["level"], r["label"]] += r["count"]
            if r["predictor"] == PREDICTORS[0]:
                self.labels[r["fold"], r["label"]] += r["count"]
                self.labels[None, r["label"]] += r["count"]
        self.seen = sorted({c for _, c in self.labels})
        self.levels = {p: sorted({v for _, q, v, _ in self.cells if q == p}) for p in PREDICTORS}

    def alpha(self) -> float:
        """Smoothing called for by the counts of all rows."""
        empty = any((None, p, v, c) not in self.cells for p, levels in self.levels.items() for v in levels for c in self.seen)
        return suggested_alpha(len(self.seen), empty)

    def prior(self, fold: int, label: int) -> float:
        n = sum(self.labels[None, c] - self.labels[fold, c] for c in self.seen)
        return (self.labels[None, label] - self.labels[fold, label]) / n if n else 0.0

    def cond(self, fold: int, predictor: str, level: int, label: int, alpha: float) -> float:
        n_cv = self.cells[None, predictor, level, label] - self.cells[fold, predictor, level, label]
        n_c = self.labels[None, label] - self.labels[fold, label]
        total = n_c + alpha * len(self.levels[predictor])
        return (n_cv + alpha) / total if total else 0.0

    def model(self, predictors: list[str], alpha: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """Priors by (fold, label) and, per predictor, conditionals by (fold, level,
        label), of the models without that fold; labels are those of ``LABELS``."""
        labels = [c if c in self.seen else None for c in LABELS]
        priors = [[self.prior(f, c) if c else 0.0 for c in labels] for f in range(FOLDS)]
        conds = [[[[self.cond(f, p, v, c, alpha) if c else 0.0 for c in labels] for v in self.levels[p]] for f in range(FOLDS)] for p in predictors]
        return np.array(priors), [np.array(c) for c in conds]


_POSTERIORS = ", ".join(["candidate string, smoothing string, alpha double, patient_id long, label int", *(f"p{c} double" for c in LABELS), "predicted int"])


def held_out_posteriors(rows: DataFrame, candidates: dict[str, list[str]]) -> DataFrame:
    """(candidate, smoothing, alpha, patient_id, label, p1..p4, predicted): every
    patient scored by the models fitted on the other folds. ``rows`` are binned and
    complete. Posteriors are all 0, and predicted null, if no label is possible."""
    rows = rows.withColumn("fold", F.pmod("patient_id", F.lit(FOLDS)).cast("int"))
    counts = FoldCounts(rows)
    levels, names = counts.levels, [c.split()[0] for c in _POSTERIORS.split(", ")]
    models = [(name, smoothing, alpha, predictors, *counts.model(predictors, alpha))
              for name, predictors in candidates.items() for smoothing, alpha in (("none", 0.0), ("auto", counts.alpha()))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, fold = batch.num_rows, batch.column("fold").to_numpy()
            place = {p: np.searchsorted(levels[p], batch.column(p).to_numpy()) for p in PREDICTORS} if n else {}
            for name, smoothing, alpha, predictors, priors, conds in models if n else ():
                joint = priors[fold]
                for p, cond in zip(predictors, conds):
                    joint = joint * cond[fold, place[p]]
                total = sum(joint.T)[:, None]
                chances = np.round(np.divide(joint, total, out=np.zeros_like(joint), where=total > 0), DIGITS)
                predicted = pa.array(chances.argmax(axis=1) + LABELS[0], pa.int32(), mask=chances.max(axis=1) <= 0)
                same = [pa.array([x] * n) for x in (name, smoothing, alpha)]
                yield pa.RecordBatch.from_arrays([*same, batch.column("patient_id"), batch.column("label"), *map(pa.array, chances.T.copy()), predicted], names=names)

    return rows.select(F.col("patient_id").cast("long"), "label", "fold", *PREDICTORS).mapInArrow(score, _POSTERIORS)


def cross_validate(rows: DataFrame, candidates: dict[str, list[str]], path: str) -> DataFrame:
    """Accuracy, AUC and RASE of each candidate and smoothing over the held-out
    posteriors of all patients, which are written to ``path``."""
    held_out_posteriors(rows, candidates).write.mode("overwrite").parquet(path)
    keys = ["candidate", "smoothing", "alpha"]
    chances = [f"p{c}" for c in LABELS]
    # Patients who are alike have equal posteriors, so few different rows are left.
    scored = rows.sparkSession.read.parquet(path).groupBy(*keys, "label", "predicted", *chances).agg(F.count("*").alias("rows")).cache()
    p = F.create_map(*(x for c in LABELS for x in (F.lit(c), F.col(f"p{c}"))))
    card = scorecard(scored.select(*keys, F.col("label").alias("actual"), "predicted", p.alias("p"), "rows"), keys)
    missed = scored.groupBy(*keys).agg(F.sum(F.when(F.col("predicted").isNull(), F.col("rows")).otherwise(0)).alias("n_unpredicted"))
    return card.join(missed, keys)


def heart_nb_cross_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: the subsets that win on the rows they were fitted on, and all
    predictors, judged on held-out patients without and with the suggested smoothing.
    Writes every patient's held-out posteriors; no complete patients, no rows."""
    rows = complete_rows(heart_binned(spark, data_dir)).cache()
    search, _ = subset_search(rows)
    chosen = {metric: list(r["predictors"]) for metric, r in winners(search.cache()).items() if r}
    chosen["all"] = sorted(PREDICTORS)
    out = output_dir(spark, "heart_nb_cross_validation", out_dir)
    card = cross_validate(rows, chosen, f"{out}/held_out_posteriors")
    mask = lambda names: sum(1 << PREDICTORS.index(p) for p in names)
    names = spark.createDataFrame([(c, mask(p), p) for c, p in chosen.items()], "candidate string, mask int, predictors array<string>")
    return card.join(F.broadcast(names), "candidate").select(
        "candidate", "smoothing", "mask", "predictors", "alpha", "n", "n_unpredicted", "accuracy", "auc", "rase")
