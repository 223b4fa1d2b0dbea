"""Profiling: describe tables, column profiles, shares, contingency statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import unpivot_columns


def describe_long(df: DataFrame, columns: Sequence[str], percentiles: Sequence[float],
                  group_cols: Sequence[str] = (), name_col: str = "column",
                  pct_names: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, max and interpolated percentiles of each
    column (per group), one row per (group, column).

    The columns are unpivoted and summarised by one grouped aggregation, so
    every column is profiled in a single pass.  ``percentile`` is exact and
    interpolates linearly at ``q*(n-1)``; it keeps a value->count map per
    group, so memory follows distinct values, not rows.
    """
    names = list(pct_names or [f"p{int(round(q * 100))}" for q in percentiles])
    long = unpivot_columns(df, list(group_cols), columns, name_col, "_v", "double")
    aggs = [
        F.count("_v").alias("count"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("std"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
        F.percentile(F.col("_v"), F.array(*[F.lit(float(q)) for q in percentiles])).alias("_pct"),
    ]
    out = long.groupBy(*group_cols, name_col).agg(*aggs)
    return out.select(*group_cols, name_col, "count", "mean", "std", "min",
                      *[F.col("_pct")[i].alias(n) for i, n in enumerate(names)], "max")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: position, name, type, rows, nulls and
    distinct non-null values -- all from one aggregation pass."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_null{i}"))
        aggs.append(F.count_distinct(F.col(f.name)).alias(f"_dist{i}"))
    row = df.agg(*aggs)
    recs = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("type"),
                 F.col("_n").alias("n_rows"), F.col(f"_null{i}").alias("n_null"),
                 F.col(f"_dist{i}").alias("n_distinct"))
        for i, f in enumerate(fields)
    ])
    return row.select(F.inline(recs))


def value_share(df: DataFrame, col: str, n_col: str = "n", share_col: str = "share") -> DataFrame:
    """Frequency and share of each value (null included) of ``col``; the
    total is one number computed first, so no window spans the table."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(n_col)).cache()
    total = counts.agg(F.sum(n_col)).first()[0] or 0
    return counts.select(col, n_col, (F.col(n_col) / F.lit(float(total)) if total else F.lit(None)).alias(share_col))


def chi_square_by_predictor(df: DataFrame, predictors: Sequence[str], label: str,
                            value_type: str = "string") -> DataFrame:
    """Pearson chi-square and Cramer's V of each predictor against ``label``.

    Counts come from one unpivot plus a grouped count (partial aggregation),
    so the work after the shuffle is per (predictor, level, label) cell.
    Zero cells contribute their expected count: over the full r x c grid the
    expected counts sum to n, so ``chi2 = sum_obs (O-E)^2/E + (n - sum_obs E)``.
    Rows where the predictor or the label is null are left out.
    """
    long = unpivot_columns(df.where(F.col(label).isNotNull()), [label], predictors,
                           "predictor", "level", value_type).where(F.col("level").isNotNull())
    cells = long.groupBy("predictor", "level", label).agg(F.count(F.lit(1)).alias("o"))
    rows = cells.groupBy("predictor", "level").agg(F.sum("o").alias("row_n"))
    cols = cells.groupBy("predictor", label).agg(F.sum("o").alias("col_n"))
    tot = cells.groupBy("predictor").agg(
        F.sum("o").alias("n"),
        F.count_distinct("level").alias("r"),
        F.count_distinct(label).alias("c"),
    )
    joined = (cells.join(rows, ["predictor", "level"]).join(cols, ["predictor", label])
              .join(tot, "predictor")
              .withColumn("e", F.col("row_n") * F.col("col_n") / F.col("n")))
    stat = joined.groupBy("predictor", "n", "r", "c").agg(
        (F.sum(F.pow(F.col("o") - F.col("e"), 2) / F.col("e"))
         + (F.first("n") - F.sum("e"))).alias("chi2"))
    denom = F.least(F.col("r"), F.col("c")) - 1
    return stat.select(
        "predictor", "n", F.col("r").cast("int").alias("levels"), "c", "chi2",
        F.when(denom > 0, F.sqrt(F.col("chi2") / (F.col("n") * denom))).alias("v"),
    )
