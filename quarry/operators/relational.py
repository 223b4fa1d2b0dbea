"""Keyed de-duplication, size-checked broadcast and unpivot helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that the operators broadcast after counting it.
BROADCAST_ROW_LIMIT = 2_000_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   count_col: str | None = None) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col``.

    One aggregation with map-side partial ``max_by``: copies of a hot key
    collapse inside each task before the shuffle, so a key holding a large
    share of the rows never lands whole in one task.  Rows equal in the key
    and ``order_col`` must be copies.  ``count_col`` adds the number of
    distinct ``order_col`` values seen for the key.
    """
    payload = [c for c in df.columns if c not in keys]
    aggs = [F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(order_col)).alias("_latest")]
    if count_col:
        aggs.append(F.size(F.collect_set(order_col)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_latest.{c}").alias(c) for c in payload]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after counting it below ``limit`` rows; otherwise
    leave the join strategy to the planner (shuffle join)."""
    return F.broadcast(df) if df.count() <= limit else df


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                    name_col: str = "column", value_col: str = "value",
                    value_type: str | None = None) -> DataFrame:
    """Long form of ``columns`` (one row per id and column), keeping ``ids``."""
    vals = [F.col(c).cast(value_type) if value_type else F.col(c) for c in columns]
    pairs = F.array(*[F.struct(F.lit(c).alias(name_col), v.alias(value_col))
                      for c, v in zip(columns, vals)])
    return df.select(*ids, F.inline(pairs))


def first_true(conditions: Sequence[tuple[Column, str]]) -> Column:
    """Label of the first condition that holds, else null."""
    expr = None
    for cond, label in conditions:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
