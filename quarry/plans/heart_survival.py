"""How long heart patients survive, by the levels of each binned predictor."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.stats import chi2_sf
from quarry.operators.relational import unpivot_columns
from quarry.plans.heart import PREDICTORS, binned_predictors
from quarry.sources import read_table

#: Days after which the surviving share is reported.
HORIZONS = (30, 180, 540)


def surviving_share(deaths: np.ndarray, at_risk: np.ndarray, days: np.ndarray, last: int, horizon: int) -> float | None:
    """Kaplan-Meier estimate of the share alive after ``horizon`` days; null if nobody
    was followed that long while some were still alive."""
    before = (days <= horizon) & (deaths > 0)
    share = float(np.prod(1 - deaths[before] / at_risk[before]))
    return None if last < horizon and share > 0 else share


def log_rank(deaths: np.ndarray, at_risk: np.ndarray) -> tuple[float | None, int]:
    """Statistic and degrees of freedom of the test that all levels survive alike.

    Both arrays have a row per level and a column per day. Given a day's deaths, those
    of each level are hypergeometric; the degrees of freedom are the rank of the summed
    covariance.
    """
    d, n = deaths.sum(axis=0), at_risk.sum(axis=0)
    deaths, at_risk, d, n = deaths[:, d > 0], at_risk[:, d > 0], d[d > 0], n[d > 0]
    share = at_risk / n
    spread = d * (n - d) / np.maximum(n - 1, 1)
    covariance = np.diag(share @ spread) - (share * spread) @ share.T
    df = int(np.linalg.matrix_rank(covariance, tol=1e-9 * max(1.0, covariance.max(initial=0.0)), hermitian=True))
    if df == 0:
        return None, 0
    excess = (deaths - share * d).sum(axis=1)
    return float(excess @ np.linalg.pinv(covariance, rcond=1e-9, hermitian=True) @ excess), df


def compare_survival(patients: DataFrame) -> DataFrame:
    """One row per predictor and level of ``patients`` (predictors, day, died): n,
    deaths, surviving shares, and the predictor's log-rank test.

    Patients are first counted by level and day. A predictor's counts, at most levels x
    days of follow-up whatever the number of patients, are then compared in one task.
    """
    long = unpivot_columns(patients, ["day", "died"], PREDICTORS, "predictor", "level", "int").where("level is not null")
    counts = long.groupBy("predictor", "level", "day").agg(F.count("*").alias("n"), F.count_if("died").alias("deaths"))

    def compare(own: pd.DataFrame) -> pd.DataFrame:
        table = own.pivot(index="level", columns="day", values=["n", "deaths"]).fillna(0).sort_index()
        n, deaths = (table[c].sort_index(axis=1) for c in ("n", "deaths"))
        days, left, died = n.columns.to_numpy(), n.to_numpy(float), deaths.to_numpy(float)
        at_risk = left[:, ::-1].cumsum(axis=1)[:, ::-1]
        chi2, df = log_rank(died, at_risk)
        rows = []
        for i, level in enumerate(n.index):
            shares = [surviving_share(died[i], at_risk[i], days, days[left[i] > 0].max(), t) for t in HORIZONS]
            rows.append((own["predictor"].iloc[0], level, int(left[i].sum()), int(died[i].sum()), *shares, chi2, df, chi2_sf(chi2, df) if df else None))
        return pd.DataFrame(rows, columns=columns)

    shares = ", ".join(f"s{t} double" for t in HORIZONS)
    schema = f"predictor string, level int, n bigint, deaths bigint, {shares}, chi2 double, df int, p_value double"
    columns = [c.split()[0] for c in schema.split(", ")]
    return counts.groupBy("predictor").applyInPandas(compare, schema)


def heart_survival_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival by the levels of each predictor. Patients alive at their last contact
    count as at risk until then."""
    raw = read_table(spark, data_dir, "heart_followup").where("lenfol > 0")
    return compare_survival(raw.select(*binned_predictors(), F.col("lenfol").alias("day"), (F.col("fstat") == 1).alias("died")))
