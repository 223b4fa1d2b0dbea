"""How far customer segments can be trusted: other distances, held-out customers and
later periods."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import kmeans as km
from quarry.operators.cluster_quality import centre_measures, silhouettes
from quarry.plans.segmentation import ANCHOR, FEATURES, clean_transactions, complete_points, feature_limits, rfm_from_transactions, rfm_scaled_features, scale_features
from quarry.session import output_dir
from quarry.sources import read_table

# ---------------------------------------------------------------- distances


def pair_agreement(counts: np.ndarray) -> float | None:
    """Share of unordered pairs that two clusterings both join or both part, from
    their contingency table; null below two rows."""
    pairs = lambda n: float((n * (n - 1) / 2).sum())
    every = pairs(counts.sum())
    both = pairs(counts)
    return (every + 2 * both - pairs(counts.sum(axis=0)) - pairs(counts.sum(axis=1))) / every if every else None


def compare_distances(points: DataFrame, k: int, trials: int, seed: int, max_iter: int = 500) -> list[tuple]:
    """k-means by each distance: its name, centres, sizes, squared distances to the own
    centre, whether the centres are their customers' means, and how far it agrees with
    the Euclidean clustering."""
    def fit(metric: str) -> np.ndarray:
        models = km.fit_kmeans(points, "customer_id", FEATURES, [k], trials, seed, max_iter, metric=metric)
        # Trials that came to rest go before others.
        best = min(models, key=lambda m: (not m.converged, m.wcss, m.trial), default=None)
        return best.centroids if best else np.zeros((0, len(FEATURES)))

    points.count()  # fills the cache once for all distances, whose passes run side by side
    with ThreadPoolExecutor(len(km.METRICS)) as pool:
        centres = dict(zip(km.METRICS, pool.map(fit, km.METRICS)))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            X = np.column_stack([batch.column(f).to_numpy() for f in FEATURES])
            columns = {f: pa.array(X[:, j]) for j, f in enumerate(FEATURES)}
            for metric, C in centres.items():
                each = km.distances(X, C, metric)
                columns |= {metric: pa.array(each.argmin(axis=1), pa.int32()), f"{metric}_d2": pa.array(each.min(axis=1) ** 2)}
            yield pa.RecordBatch.from_pydict(columns)

    if not len(centres["euclidean"]):
        return [(m, [], [], 0.0, True, None) for m in km.METRICS]
    schema = ", ".join([f"{f} double" for f in FEATURES] + [f"{m} int, {m}_d2 double" for m in km.METRICS])
    sums = [F.sum(c).alias(c) for c in (*FEATURES, *(f"{m}_d2" for m in km.METRICS))]
    cells = points.select(*FEATURES).mapInArrow(label, schema).groupBy(*km.METRICS).agg(F.count("*").alias("n"), *sums).collect()
    rows = []
    for metric, C in centres.items():
        sizes, totals, table = np.zeros(len(C)), np.zeros(C.shape), np.zeros((len(centres["euclidean"]), len(C)))
        for r in cells:
            sizes[r[metric]] += r["n"]
            totals[r[metric]] += [r[f] for f in FEATURES]
            table[r["euclidean"], r[metric]] += r["n"]
        settled = bool((sizes > 0).all() and np.abs(totals / np.maximum(sizes, 1)[:, None] - C).max() <= 1e-6)
        wcss = float(sum(r[f"{metric}_d2"] for r in cells))
        rows.append((metric, C.tolist(), [int(n) for n in sizes], wcss, settled, pair_agreement(table)))
    return rows


def cluster_distance_comparison(spark: SparkSession, data_dir: str, k: int = 4, trials: int = 10, seed: int = 20240101) -> DataFrame:
    """Customers clustered under four distances, and how far the segments depend on them."""
    points = complete_points(rfm_scaled_features(spark, data_dir)).cache()
    return spark.createDataFrame(
        compare_distances(points, k, trials, seed),
        "distance string, centres array<array<double>>, sizes array<bigint>, wcss double, converged boolean, agreement double")


# ---------------------------------------------------------------- held-out customers


def part_quality(points: DataFrame, labels: dict[int, np.ndarray]) -> dict[int, dict]:
    """Quality values of customers labelled by the nearest centre, for each k of
    ``labels`` (its centres): n, elbow (mean squared distance to the centre, summed over
    clusters), and silhouette, calinski_harabasz and davies_bouldin by the customers'
    own means."""
    # Clusters are numbered anew, as some may have no customers here.
    own = {k: km.assign_expr(FEATURES, C) for k, C in labels.items()}
    assigned = points.select(*FEATURES, *(e["cluster"].alias(f"k{k}") for k, e in own.items()), *(e["d2"].alias(f"d{k}") for k, e in own.items())).cache()
    each = lambda *more: F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.col(f"k{k}").alias("cluster"), *(x(k) for x in more)) for k in labels))).alias("e")
    means = assigned.select(*FEATURES, each(lambda k: F.col(f"d{k}").alias("d2"))).groupBy("e.k", "e.cluster")
    means = means.agg(F.count("*").alias("n"), F.avg("e.d2").alias("d2"), *(F.avg(f).alias(f) for f in FEATURES)).collect()
    stats = {k: sorted((r for r in means if r["k"] == k), key=lambda r: r["cluster"]) for k in labels}
    number = {k: {r["cluster"]: i for i, r in enumerate(rows)} for k, rows in stats.items()}
    none = {"n": 0, "elbow": None, "silhouette": None, "calinski_harabasz": None, "davies_bouldin": None}
    if not means:
        assigned.unpersist()
        return dict.fromkeys(labels, none)

    def to_mean(k: int):
        centre = F.create_map(*(x for r in stats[k] for x in (F.lit(r["cluster"]), F.array(*(F.lit(r[f]) for f in FEATURES)))))[F.col(f"k{k}")]
        return sum(F.pow(F.col(f) - centre[j], 2) for j, f in enumerate(FEATURES)).alias("d2")

    around = assigned.select(each(to_mean)).groupBy("e.k", "e.cluster").agg(F.sum("e.d2").alias("sse"), F.avg(F.sqrt("e.d2")).alias("s")).collect()
    around = {(r["k"], r["cluster"]): r for r in around}
    renumbered = assigned.select(*FEATURES, *(F.create_map(*(F.lit(x) for pair in number[k].items() for x in pair))[F.col(f"k{k}")].alias(f"k{k}") for k in labels))
    found = {}
    for k, s in zip(labels, silhouettes(renumbered, FEATURES, [f"k{k}" for k in labels])):
        own = [around[k, r["cluster"]] for r in stats[k]]
        measures = centre_measures(np.array([r["n"] for r in stats[k]], float), np.array([[r[f] for f in FEATURES] for r in stats[k]]),
                                   np.array([r["sse"] for r in own]), np.array([r["s"] for r in own]))
        found[k] = measures | {"elbow": float(sum(r["d2"] for r in stats[k])), "silhouette": s}
    assigned.unpersist()
    return found


def sweep_with_holdout(points: DataFrame, held: DataFrame, ks: list[int], trials: int, seed: int) -> tuple[list[tuple], dict[int, np.ndarray]]:
    """Per k the quality of the clusters of ``points`` on these and on ``held``."""
    centres = {k: m.centroids for k, m in km.best_per_k(km.fit_kmeans(points, "customer_id", FEATURES, ks, trials, seed)).items()}
    parts = [part_quality(part, centres) for part in (points, held)] if centres else []
    measures = ("elbow", "silhouette", "calinski_harabasz", "davies_bouldin")
    return [(k, *(p[k]["n"] for p in parts), *(p[k][m] for p in parts for m in measures), C.tolist()) for k, C in centres.items()], centres


def cluster_sweep_holdout(spark: SparkSession, data_dir: str, k_min: int = 2, k_max: int = 10, trials: int = 10, seed: int = 20240101, out_dir: str | None = None) -> DataFrame:
    """Clusters of four fifths of the customers judged on the rest, for each k. Writes
    the cluster of every held-out customer for each k."""
    points = complete_points(rfm_scaled_features(spark, data_dir)).cache()
    held_out = F.pmod("customer_id", F.lit(5)) == 0
    held = points.where(held_out).cache()
    rows, centres = sweep_with_holdout(points.where(~held_out).cache(), held, list(range(k_min, k_max + 1)), trials, seed)
    path = f"{output_dir(spark, 'cluster_sweep_holdout', out_dir)}/test_clusters"
    clusters = [F.struct(F.lit(k).alias("k"), km.assign_expr(FEATURES, C)["cluster"].alias("cluster")) for k, C in centres.items()]
    each = F.array(*clusters) if clusters else F.array().cast("array<struct<k:int,cluster:int>>")
    held.select("customer_id", F.inline(each)).write.mode("overwrite").parquet(path)
    parts = ", ".join(f"{m}_{part} double" for part in ("train", "test") for m in ("elbow", "silhouette", "ch", "db"))
    return spark.createDataFrame(rows, f"k int, n_train bigint, n_test bigint, {parts}, centres array<array<double>>")


# ---------------------------------------------------------------- later periods


def save_segments(spark: SparkSession, path: str, limits: dict, model: km.KMeansModel | None) -> None:
    """Write scaling limits, centres and their sum of squared distances as one row."""
    row = (list(FEATURES), [list(limits[f]) for f in FEATURES], model.centroids.tolist() if model else [], model.wcss if model else None)
    spark.createDataFrame([row], "features array<string>, limits array<array<double>>, centres array<array<double>>, wcss double").coalesce(1).write.mode("overwrite").parquet(path)


def into_segments(metrics: DataFrame, path: str) -> DataFrame:
    """Customers sorted into the segments saved at ``path``, without fitting again:
    customer_id, the scaled values, cluster, distance and centre."""
    saved = metrics.sparkSession.read.parquet(path).first()
    limits = {f: tuple(pair) for f, pair in zip(saved["features"], saved["limits"])}
    points = complete_points(scale_features(metrics, limits))
    if not saved["centres"]:
        return points.select("*", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"), F.array().cast("array<double>").alias("centre")).limit(0)
    nearest = km.assign_expr(FEATURES, np.array(saved["centres"]))
    centres = F.array(*(F.array(*map(F.lit, c)) for c in saved["centres"]))
    return points.withColumn("nearest", nearest).select(
        "customer_id", *FEATURES, F.col("nearest.cluster").alias("cluster"), F.sqrt("nearest.d2").alias("distance"), F.get(centres, F.col("nearest.cluster")).alias("centre"))


def customer_segment_refresh(spark: SparkSession, data_dir: str, split: str = "2025-07-01 00:00:00", later_anchor: str = "2025-06-30 00:00:00",
                             k: int = 4, trials: int = 10, seed: int = 20240101, out_dir: str | None = None) -> DataFrame:
    """Whole job: segments of the customers before ``split``, saved, and the customers
    from then on sorted into them. Each period's values are of its own transactions."""
    raw = read_table(spark, data_dir, "grocery_runs")
    before = F.col("transaction_date") < F.lit(split).cast("timestamp_ntz")
    earlier = rfm_from_transactions(clean_transactions(raw, ANCHOR).where(before)).cache()
    later = rfm_from_transactions(clean_transactions(raw, later_anchor).where(~before))
    limits = feature_limits(earlier)
    points = complete_points(scale_features(earlier, limits)).cache()
    model = km.best_per_k(km.fit_kmeans(points, "customer_id", FEATURES, [k], trials, seed)).get(k)
    path = f"{output_dir(spark, 'customer_segment_refresh', out_dir)}/segments"
    save_segments(spark, path, limits, model)
    periods = [into_segments(metrics, path).select(F.lit(period).alias("period"), "*") for period, metrics in (("earlier", earlier), ("later", later))]
    return periods[0].unionByName(periods[1])
