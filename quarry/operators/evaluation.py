"""Classifier evaluation: confusion grids, per-class accuracy, reports."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_label_report(conf: np.ndarray, j: int) -> tuple[float, float, float, float]:
    """Precision, recall, F1 (0 where undefined) and support of label ``j``
    from an actual x predicted count matrix."""
    tp = conf[j, j]
    pred = conf[:, j].sum()
    sup = conf[j, :].sum()
    prec = tp / pred if pred else 0.0
    rec = tp / sup if sup else 0.0
    f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
    return float(prec), float(rec), float(f1), float(sup)


def confusion_counts(df: DataFrame, actual: str, predicted: str, labels: Sequence | None = None) -> tuple[list, np.ndarray]:
    """Square count matrix over ``labels`` (observed labels when omitted);
    computed by one grouped count, so only the cells reach the driver."""
    cells = df.groupBy(actual, predicted).agg(F.count(F.lit(1)).alias("n")).collect()
    if labels is None:
        labels = sorted({r[actual] for r in cells} | {r[predicted] for r in cells} - {None})
    idx = {v: i for i, v in enumerate(labels)}
    conf = np.zeros((len(labels), len(labels)))
    for r in cells:
        if r[actual] in idx and r[predicted] in idx:
            conf[idx[r[actual]], idx[r[predicted]]] += r["n"]
    return list(labels), conf


def confusion_table(df: DataFrame, actual: str, predicted: str, labels: Sequence) -> DataFrame:
    """(actual, predicted, n, class_accuracy, accuracy) over the full grid."""
    labels, conf = confusion_counts(df, actual, predicted, labels)
    total = conf.sum()
    acc = float(np.trace(conf) / total) if total else 0.0
    rows = []
    for i, a in enumerate(labels):
        row_n = conf[i].sum()
        for j, p in enumerate(labels):
            rows.append((a, p, int(conf[i, j]), float(conf[i, i] / row_n) if row_n else 0.0, acc))
    return df.sparkSession.createDataFrame(
        rows, "actual string, predicted string, n bigint, class_accuracy double, accuracy double")


def classification_report(df: DataFrame, actual: str, predicted: str, labels: Sequence | None = None) -> DataFrame:
    """Per-label precision, recall, F1 and support with macro and weighted
    means and overall accuracy; ``counts`` holds each actual label's row of
    the confusion matrix. ``labels`` that do not occur get rows of zeros."""
    labels, conf = confusion_counts(df, actual, predicted, labels)
    rows = []
    stats = []
    for j, lab in enumerate(labels):
        p, r, f, s = per_label_report(conf, j)
        stats.append((p, r, f, s))
        rows.append((str(lab), p, r, f, int(s), [int(v) for v in conf[j]]))
    total = conf.sum()
    sup = np.array([s[3] for s in stats])
    for name, wts in (("macro", np.ones(len(stats))), ("weighted", sup)):
        denom = wts.sum()
        mean = [float((np.array([s[i] for s in stats]) * wts).sum() / denom) if denom else 0.0 for i in range(3)]
        rows.append((name, mean[0], mean[1], mean[2], int(total), None))
    rows.append(("accuracy", None, None, float(np.trace(conf) / total) if total else 0.0, int(total), None))
    return df.sparkSession.createDataFrame(
        rows, "row string, precision double, recall double, f1 double, support bigint, counts array<bigint>")
