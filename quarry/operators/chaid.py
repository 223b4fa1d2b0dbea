"""Depth-one CHAID level merging (Kass 1980).

Counts per (predictor, level, target) come from one grouped aggregation; the
merging itself works on those small count tables, one predictor per group of
``applyInPandas``, so no row-level data is ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.stats import chi2_logsf
from quarry.operators.relational import unpivot_columns


def pair_log_p(a: np.ndarray, b: np.ndarray) -> float:
    """Log p-value of Pearson's chi-square on the 2 x c table of two groups'
    target counts; all-zero target columns are dropped."""
    t = np.vstack([a, b]).astype(float)
    t = t[:, t.sum(axis=0) > 0]
    if t.shape[1] < 2 or (t.sum(axis=1) == 0).any():
        return 0.0
    e = t.sum(axis=1, keepdims=True) * t.sum(axis=0, keepdims=True) / t.sum()
    stat = float(((t - e) ** 2 / e).sum())
    return chi2_logsf(stat, t.shape[1] - 1)


def merge_levels(levels: Sequence, counts: np.ndarray, ordinal: bool, alpha: float = 0.05) -> list[list]:
    """Repeatedly merge the pair of groups with the largest p-value while it
    exceeds ``alpha``; only neighbours merge when ``ordinal``.  Ties go to the
    pair with the lowest smallest level."""
    groups = [[lv] for lv in levels]
    cnt = [counts[i].astype(float) for i in range(len(levels))]
    log_alpha = np.log(alpha)
    while len(groups) > 1:
        best = None
        pairs = ([(i, i + 1) for i in range(len(groups) - 1)] if ordinal
                 else [(i, j) for i in range(len(groups)) for j in range(i + 1, len(groups))])
        for i, j in pairs:
            lp = pair_log_p(cnt[i], cnt[j])
            key = (-lp, min(groups[i][0], groups[j][0]), max(groups[i][0], groups[j][0]))
            if best is None or key < best[0]:
                best = (key, i, j, lp)
        _, i, j, lp = best
        if not lp > log_alpha:
            break
        groups[i] = sorted(groups[i] + groups[j])
        cnt[i] = cnt[i] + cnt[j]
        del groups[j], cnt[j]
        order = sorted(range(len(groups)), key=lambda k: groups[k][0])
        groups, cnt = [groups[k] for k in order], [cnt[k] for k in order]
    return groups


def chaid_groups(df: DataFrame, nominal: Sequence[str], ordinal: Sequence[str], target: str,
                 alpha: float = 0.05) -> DataFrame:
    """(predictor, level, node): nodes numbered 1.. by their smallest level."""
    preds = list(nominal) + list(ordinal)
    ords = set(ordinal)
    long = unpivot_columns(df, [target], preds, "predictor", "level", "int")
    cells = long.groupBy("predictor", "level", target).agg(F.count(F.lit(1)).alias("n"))
    targets = sorted(r[0] for r in df.select(target).distinct().collect())

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        pred = pdf["predictor"].iloc[0]
        tab = pdf.pivot_table(index="level", columns=target, values="n", aggfunc="sum", fill_value=0)
        tab = tab.reindex(columns=targets, fill_value=0).sort_index()
        groups = merge_levels(list(tab.index), tab.to_numpy(), pred in ords, alpha)
        rows = [(pred, int(lv), node) for node, g in enumerate(groups, start=1) for lv in g]
        return pd.DataFrame(rows, columns=["predictor", "level", "node"])

    schema = T.StructType([T.StructField("predictor", T.StringType()), T.StructField("level", T.IntegerType()),
                           T.StructField("node", T.IntegerType())])
    return cells.groupBy("predictor").applyInPandas(merge, schema)
