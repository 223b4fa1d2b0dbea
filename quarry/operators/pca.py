"""Principal components per group, from grouped covariance aggregates.

Each group's p x p sample covariance is built by one grouped aggregation
(``covar_samp`` per column pair, partial aggregation before the shuffle); the
eigen-decomposition runs per group on those few numbers inside
``mapInPandas``, so no group's rows are ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fixed_sign(v: np.ndarray) -> np.ndarray:
    """Flip each row so that its largest-magnitude entry (first on ties) is positive."""
    largest = np.take_along_axis(v, np.abs(v).argmax(axis=1)[:, None], axis=1)
    return np.where(largest < 0, -v, v)


def grouped_pca(df: DataFrame, keys: Sequence[str], columns: Sequence[str], min_rows: int = 2) -> DataFrame:
    """Centred, unscaled PCA of ``columns`` per group of ``keys``.

    Returns one row per group: n, mean (array), eigenvalues (descending
    sample variances along the components) and loading1 (first component's
    unit loading, sign-fixed).  Groups with fewer than ``min_rows`` rows are
    left out.
    """
    cols = list(columns)
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.covar_samp(cols[i], cols[j]).alias(f"_c{i}_{j}"))
    stats = df.groupBy(*keys).agg(*aggs).where(F.col("n") >= min_rows)
    key_fields = [f for f in stats.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + [
        T.StructField("n", T.LongType()),
        T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("eigenvalues", T.ArrayType(T.DoubleType())),
        T.StructField("loading1", T.ArrayType(T.DoubleType())),
    ])

    def eig(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            cov = np.zeros((len(pdf), p, p))
            for i in range(p):
                for j in range(i, p):
                    cov[:, i, j] = cov[:, j, i] = pdf[f"_c{i}_{j}"]
            vals, vecs = np.linalg.eigh(cov)
            order = np.argsort(-vals, axis=1, kind="stable")
            first = np.take_along_axis(vecs, order[:, None, :1], axis=2)[:, :, 0]
            yield pdf[[f.name for f in key_fields]].assign(
                n=pdf["n"], mean=pdf[[f"_m{i}" for i in range(p)]].to_numpy(float).tolist(),
                eigenvalues=np.maximum(np.take_along_axis(vals, order, axis=1), 0.0).tolist(),
                loading1=fixed_sign(first).tolist())

    return stats.mapInPandas(eig, schema)


def project_first(columns: Sequence[str], mean: Column, loading: Column) -> Column:
    """Score on the first component: sum of (x - training mean) * loading."""
    terms = [(F.col(c) - mean[i]) * loading[i] for i, c in enumerate(columns)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out
