"""Customer segmentation from grocery transactions.

Recency, frequency and monetary (RFM) values per customer, quintile scores,
min-max scaled features, k-means with restarts and a sweep over k, cluster
quality, a neighbour-preserving embedding and the profile tables that tie
clusters back to RFM scores.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import days_since, month_start
from quarry.operators import kmeans as km
from quarry.operators.cluster_quality import centre_measures, cluster_quality, silhouettes
from quarry.operators.quantiles import exact_percentiles_many
from quarry.operators.sampling import sample_keys
from quarry.session import output_dir
from quarry.sources import read_table

# Recency is measured in days after this instant (so larger means more recent).
ANCHOR = "2024-12-31 00:00:00"
METRICS = (("Recency", "recency", "r"), ("Frequency", "frequency", "f"), ("Monetary", "monetary", "m"))
QUINTILES = (0.2, 0.4, 0.6, 0.8)
FEATURES = ["recency", "frequency", "monetary"]


# ---------------------------------------------------------------- ingest

def clean_transactions(raw: DataFrame, anchor: str = ANCHOR) -> DataFrame:
    """One row per transaction_id plus ``days`` after the anchor.

    Repeated rows are copies, so a keyed ``dropDuplicates`` (hash aggregation
    with map-side combine) removes them; returns and zero counts stay.
    """
    return (raw.dropDuplicates(["transaction_id"])
            .select("transaction_id", "customer_id", "transaction_date", "number_items",
                    "transaction_amount", days_since(F.col("transaction_date"), anchor).alias("days")))


def grocery_runs_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the transactions and write them; returns the written table."""
    path = f"{output_dir(spark, 'grocery_runs_ingest', out_dir)}/transactions"
    clean_transactions(read_table(spark, data_dir, "grocery_runs")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- RFM

def rfm_from_transactions(tx: DataFrame) -> DataFrame:
    """Recency (max days), frequency (median items), monetary (sum of amounts).

    ``median`` is exact with linear interpolation and merges partial
    value->count maps, so a hot customer is pre-aggregated in every task.
    """
    return tx.groupBy("customer_id").agg(
        F.max("days").alias("recency"),
        F.median(F.col("number_items").cast("double")).alias("frequency"),
        F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("monetary"),
        F.count(F.lit(1)).alias("n_transactions"),
    )


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_from_transactions(clean_transactions(read_table(spark, data_dir, "grocery_runs")))


def quintile_cuts(metrics: DataFrame) -> DataFrame:
    """Describe each metric over customers with exact 20/40/60/80% cuts.

    Moments come from one aggregation; the cuts from a distributed exact
    selection (``exact_percentiles``), so no task holds every customer's value.
    """
    spark = metrics.sparkSession
    metrics = metrics.cache()
    mom = metrics.agg(*[x for _, c, _ in METRICS for x in (
        F.count(c).alias(f"{c}_n"), F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std"),
        F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max"))]).first()
    rows = []
    all_cuts = exact_percentiles_many(metrics, FEATURES, QUINTILES, counts={c: mom[f"{c}_n"] for c in FEATURES})
    for label, c, _ in METRICS:
        cuts = all_cuts[c]
        rows.append((label, mom[f"{c}_n"], mom[f"{c}_mean"], mom[f"{c}_std"], mom[f"{c}_min"], *cuts,
                     mom[f"{c}_max"]))
    return spark.createDataFrame(rows, "metric string, count bigint, mean double, std double, min double, "
                                       "p20 double, p40 double, p60 double, p80 double, max double")


def rfm_quintile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quintile_cuts(rfm_metrics(spark, data_dir))


def rfm_quintile_cuts_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate cuts for very large customer sets (rank error about 1/accuracy).

    ``percentile_approx`` keeps a bounded sketch per task instead of the exact
    distinct-value map; the count stays exact.
    """
    metrics = rfm_metrics(spark, data_dir)
    aggs = []
    for _, col, _ in METRICS:
        aggs.append(F.count(col).alias(f"{col}_n"))
        aggs.append(F.percentile_approx(col, list(QUINTILES), accuracy).alias(f"{col}_q"))
    row = metrics.agg(*aggs)
    recs = F.array(*[
        F.struct(F.lit(label).alias("metric"), F.col(f"{col}_n").alias("count"),
                 *[F.col(f"{col}_q")[i].cast("double").alias(f"p{int(q * 100)}") for i, q in enumerate(QUINTILES)])
        for label, col, _ in METRICS
    ])
    return row.select(F.inline(recs))


def score_customers(metrics: DataFrame, cuts: DataFrame) -> DataFrame:
    """1 + number of cuts strictly below the value (0 when missing), per metric.

    The cuts are one row of 12 numbers; they enter the plan as literals.
    """
    by_metric = {r["metric"]: r for r in cuts.collect()}
    cols = []
    for label, col, short in METRICS:
        r = by_metric[label]
        below = sum((F.col(col) > F.lit(r[f"p{int(q * 100)}"])).cast("int") for q in QUINTILES)
        cols.append(F.when(F.col(col).isNull(), 0).otherwise(1 + below).cast("int").alias(f"{short}_score"))
    scored = metrics.select("customer_id", *cols)
    return scored.withColumn("segment", F.concat_ws("-", "r_score", "f_score", "m_score"))


def with_group_sizes(scored: DataFrame) -> DataFrame:
    """Attach the size of each customer's score groups.

    One aggregation reduces the customers to their (r, f, m) score
    combinations -- at most 216 rows by construction (scores 0-5) -- and the
    per-score and per-segment sizes are sums over that tiny table, which is
    broadcast and joined back without a shuffle of the customers.
    """
    keys = ["r_score", "f_score", "m_score"]
    combos = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("segment_size"))
    sizes = combos.select(*keys, "segment_size", *[
        F.sum("segment_size").over(Window.partitionBy(f"{short}_score")).alias(f"{short}_size")
        for short in ("r", "f", "m")])
    out = scored.join(F.broadcast(sizes), keys)
    return out.select("customer_id", "r_score", "f_score", "m_score", "segment",
                      "r_size", "f_size", "m_size", "segment_size")


def segments_from_metrics(metrics: DataFrame) -> DataFrame:
    return with_group_sizes(score_customers(metrics, quintile_cuts(metrics)))


def rfm_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every customer and write the customer score table."""
    metrics = rfm_metrics(spark, data_dir).cache()
    path = f"{output_dir(spark, 'rfm_segments', out_dir)}/customer_scores"
    segments_from_metrics(metrics).write.mode("overwrite").parquet(path)
    metrics.unpersist()
    return spark.read.parquet(path)


def segment_crosstab(segments: DataFrame) -> DataFrame:
    """Row percentages of one score against another, over the full grid of
    observed scores (zeros included), for all six ordered metric pairs.

    Customers are reduced to the at most 216 (r, f, m) combinations first;
    the grid is built by exploding the observed score lists (model-sized).
    """
    combos = segments.groupBy("r_score", "f_score", "m_score").agg(F.count(F.lit(1)).alias("n")).cache()
    shorts = ["r", "f", "m"]
    levels = {s: sorted(r[0] for r in combos.select(f"{s}_score").distinct().collect()) for s in shorts}
    parts = []
    for a in shorts:
        for b in shorts:
            if a == b:
                continue
            cnt = combos.groupBy(F.col(f"{a}_score").alias("row_score"),
                                 F.col(f"{b}_score").alias("col_score")).agg(F.sum("n").alias("n"))
            grid = (combos.sparkSession.createDataFrame([(x,) for x in levels[a]], "row_score int")
                    .select("row_score", F.explode(F.array(*[F.lit(y) for y in levels[b]])).alias("col_score")))
            full = grid.join(cnt, ["row_score", "col_score"], "left").fillna(0, ["n"])
            parts.append(full.select(F.lit(a.upper()).alias("row_metric"), F.lit(b.upper()).alias("col_metric"),
                                     "row_score", "col_score", F.col("n").cast("long").alias("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    from pyspark.sql import Window
    w = Window.partitionBy("row_metric", "col_metric", "row_score")
    return out.withColumn("pct", 100.0 * F.col("n") / F.sum("n").over(w))


def rfm_segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_crosstab(segments_from_metrics(rfm_metrics(spark, data_dir).cache()))


# ---------------------------------------------------------------- features and clustering

def feature_limits(metrics: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Least and greatest value of each metric."""
    row = metrics.agg(*[x for c in FEATURES for x in (F.min(c).alias(f"{c}_lo"), F.max(c).alias(f"{c}_hi"))]).first()
    return {c: (row[f"{c}_lo"], row[f"{c}_hi"]) for c in FEATURES}


def scale_features(metrics: DataFrame, limits: dict | None = None) -> DataFrame:
    """Scale each metric so that its limits (by default its own least and greatest
    value) become 0 and 100; null when they are equal or the value is null."""
    cols = []
    for c, (lo, hi) in (limits or feature_limits(metrics)).items():
        if lo is None or hi is None or hi == lo:
            cols.append(F.lit(None).cast("double").alias(c))
        else:
            cols.append(((F.col(c) - F.lit(lo)) / F.lit(hi - lo) * 100.0).alias(c))
    return metrics.select("customer_id", *cols)


def rfm_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return scale_features(rfm_metrics(spark, data_dir).cache())


def complete_points(scaled: DataFrame) -> DataFrame:
    return scaled.na.drop(subset=FEATURES)


def customer_sample(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 20240101) -> DataFrame:
    """k distinct customers drawn reproducibly by seed (k-means starting points)."""
    return sample_keys(read_table(spark, data_dir, "grocery_runs"), "customer_id", k, seed)


def kmeans_customers(points: DataFrame, k: int = 4, trials: int = 10, seed: int = 20240101,
                     max_iter: int | None = None) -> tuple[DataFrame, km.KMeansModel | None]:
    models = km.fit_kmeans(points, "customer_id", FEATURES, [k], trials, seed, max_iter)
    best = km.best_per_k(models).get(k)
    if best is None:  # no complete rows: a label table without rows
        return km.assign_clusters(points, "customer_id", FEATURES, np.zeros((1, len(FEATURES)))), None
    return km.assign_clusters(points, "customer_id", FEATURES, best.centroids), best


def rfm_kmeans(spark: SparkSession, data_dir: str, k: int = 4, trials: int = 10,
               seed: int = 20240101) -> DataFrame:
    """Best-of-trials k-means clustering of the scaled RFM features."""
    points = complete_points(rfm_scaled_features(spark, data_dir)).cache()
    labels, _ = kmeans_customers(points, k, trials, seed)
    return labels


QUALITY_SCHEMA = ("k int, n bigint, wcss double, wcss_mean double, elbow double, silhouette double, "
                  "calinski_harabasz double, davies_bouldin double")


def cluster_quality_table(spark: SparkSession, points: DataFrame, clustering: DataFrame) -> DataFrame:
    q = cluster_quality(points, "customer_id", FEATURES, clustering)
    return spark.createDataFrame(
        [(q["k"], q["n"], q["wcss"], q["wcss_mean"], q["elbow"], q["silhouette"],
          q["calinski_harabasz"], q["davies_bouldin"])],
        QUALITY_SCHEMA)


def rfm_cluster_quality(spark: SparkSession, data_dir: str, k: int = 4, trials: int = 10,
                        seed: int = 20240101) -> DataFrame:
    """Quality values of the default k-means clustering of scaled RFM features."""
    points = complete_points(rfm_scaled_features(spark, data_dir)).cache()
    labels, model = kmeans_customers(points, k, trials, seed)
    if model is None:
        return spark.createDataFrame([], QUALITY_SCHEMA)
    return cluster_quality_table(spark, points, labels)


def sweep_k(spark: SparkSession, points: DataFrame, ks=range(2, 11), trials: int = 10,
            seed: int = 20240101, max_iter: int | None = None, test_points: DataFrame | None = None) -> DataFrame:
    """k-means for every k (all trials advanced together) and its quality values.

    One pass per Lloyd step serves every (k, trial) model; the centre-based
    measures come from one more grouped pass and the silhouettes of every k
    from a single pass over the points.  With ``test_points`` (held-out rows
    with the same features) each k's best model also labels those rows by
    its nearest centre, and their quality values are added as ``test_*``
    columns (cluster means of the held-out rows as centres).  Without points
    the table has no rows.
    """
    ks = list(ks)
    schema = ("k int, effective_k int, n bigint, best_trial int, iterations int, "
              "converged boolean, wcss double, wcss_mean double, elbow double, "
              "silhouette double, calinski_harabasz double, davies_bouldin double")
    if test_points is not None:
        schema += ", " + ", ".join(f"test_{c} {t}" for c, t in _HELD_OUT_COLS)
    models = km.fit_kmeans(points, "customer_id", FEATURES, ks, trials, seed, max_iter)
    best = km.best_per_k(models)
    if not best:  # no complete rows
        return spark.createDataFrame([], f"{schema}, suggested boolean")
    label_cols = [f"_k{k}" for k in ks]
    assigned = points.withColumns({col: _cluster_expr(best[k].centroids) for k, col in zip(ks, label_cols)})
    sil = silhouettes(assigned, FEATURES, label_cols)
    # Centre-based sums of every k in one pass: each point contributes one
    # (k, cluster, squared distance) entry per k, reduced map-side.
    per_k = F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), F.col(col).alias("cluster"), _d2_expr(best[k].centroids, col).alias("d2"))
        for k, col in zip(ks, label_cols)])).alias("e")
    stats_rows = (assigned.select(per_k)
                  .groupBy(F.col("e.k").alias("k"), F.col("e.cluster").alias("cluster"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("e.d2").alias("sse"), F.avg(F.sqrt("e.d2")).alias("s"))
                  .collect())
    rows = []
    for i, k in enumerate(ks):
        m = best[k]
        C = m.centroids
        stats = sorted((r for r in stats_rows if r["k"] == k), key=lambda r: r["cluster"])
        q = centre_measures(np.array([r["n"] for r in stats], float), C,
                            np.array([r["sse"] for r in stats]), np.array([r["s"] for r in stats]))
        rows.append((k, len(C), q["n"], m.trial, m.iterations, m.converged, q["wcss"], q["wcss_mean"],
                     q["elbow"], sil[i], q["calinski_harabasz"], q["davies_bouldin"]))
    best_k = max((r for r in rows if r[9] is not None), key=lambda r: (r[9], -r[0]), default=None)
    if test_points is not None:
        held = test_points.select("customer_id", *FEATURES).cache()
        rows = [r + _held_out_quality(held, best[r[0]].centroids) for r in rows]
    out = spark.createDataFrame(rows, schema)
    return out.withColumn("suggested", F.col("k") == F.lit(best_k[0] if best_k else -1))


_HELD_OUT_COLS = (("n", "bigint"), ("wcss", "double"), ("wcss_mean", "double"), ("elbow", "double"),
                  ("silhouette", "double"), ("calinski_harabasz", "double"), ("davies_bouldin", "double"))


def _held_out_quality(held: DataFrame, centroids: np.ndarray) -> tuple:
    """Quality values of held-out rows labelled by their nearest centre."""
    labels = km.assign_clusters(held, "customer_id", FEATURES, centroids)
    q = cluster_quality(held, "customer_id", FEATURES, labels)
    return tuple(q[c] for c, _ in _HELD_OUT_COLS)


def _cluster_expr(C: np.ndarray):
    cands = []
    for i, c in enumerate(C):
        d2 = sum(F.pow(F.col(f) - F.lit(float(v)), 2) for f, v in zip(FEATURES, c))
        cands.append(F.struct(d2.alias("d2"), F.lit(i).alias("cluster")))
    return F.array_min(F.array(*cands))["cluster"]


def _d2_expr(C: np.ndarray, label_col: str):
    cent = F.create_map(*[x for i, c in enumerate(C) for x in (F.lit(i), F.array(*[F.lit(float(v)) for v in c]))])
    vec = cent[F.col(label_col)]
    return sum(F.pow(F.col(f) - vec[j], 2) for j, f in enumerate(FEATURES))


def cluster_sweep(spark: SparkSession, data_dir: str, k_min: int = 2, k_max: int = 10,
                  trials: int = 10, seed: int = 20240101) -> DataFrame:
    """Quality values per k (2..10 by default) for choosing the number of segments."""
    points = complete_points(rfm_scaled_features(spark, data_dir)).cache()
    return sweep_k(spark, points, range(k_min, k_max + 1), trials, seed)


# ---------------------------------------------------------------- monthly reach

def distinct_customers_approx(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month, exact row count."""
    raw = read_table(spark, data_dir, "grocery_runs")
    return (raw.groupBy(month_start(F.col("transaction_date")).alias("month_start"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"),
                 F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------- embedding and profiles

PERPLEXITIES = tuple(range(5, 55, 5))


def _embedding(spark: SparkSession, data_dir: str, perplexities, seed: int = 0):
    from quarry.operators import tsne
    points = complete_points(rfm_scaled_features(spark, data_dir)).cache()
    step, cells = tsne.landmark_cells(points, FEATURES)
    lm, res = tsne.embed_landmarks(cells, FEATURES, perplexities, seed)
    return points, step, lm, res


def rfm_tsne_embed(spark: SparkSession, data_dir: str, perplexity: float = 50.0, seed: int = 0) -> DataFrame:
    """2-D t-SNE position of every customer (via weighted landmarks)."""
    from quarry.operators import tsne
    points, _, lm, res = _embedding(spark, data_dir, [perplexity], seed)
    r = res[0]
    placed = tsne.place_points(points, "customer_id", FEATURES, lm, r["x"], r["y"], float(r["perplexity"]))
    return placed.withColumn("perplexity", F.lit(float(r["perplexity"]))).withColumn("kl", F.lit(float(r["kl"])))


def rfm_tsne_perplexity_sweep(spark: SparkSession, data_dir: str, perplexities=PERPLEXITIES,
                              seed: int = 0) -> DataFrame:
    """KL divergence per perplexity (5..50); the least is marked chosen."""
    _, _, lm, res = _embedding(spark, data_dir, perplexities, seed)
    best = min(res, key=lambda r: (r["kl"], r["perplexity"]))["perplexity"]
    rows = [(float(r["perplexity"]), float(r["kl"]), r["perplexity"] == best, len(lm)) for r in res]
    return spark.createDataFrame(rows, "perplexity double, kl double, chosen boolean, n_landmarks int")


def cluster_score_profile(clusters: DataFrame, segments: DataFrame) -> DataFrame:
    """Row percentages of each cluster against each RFM score (full grid)."""
    joined = clusters.join(segments, "customer_id")
    combos = joined.groupBy("cluster", "r_score", "f_score", "m_score").agg(F.count(F.lit(1)).alias("n")).cache()
    clusters_seen = sorted(r[0] for r in combos.select("cluster").distinct().collect())
    parts = []
    for label, _, short in METRICS:
        col = f"{short}_score"
        scores = sorted(r[0] for r in combos.select(col).distinct().collect())
        cnt = combos.groupBy("cluster", F.col(col).alias("score")).agg(F.sum("n").alias("n"))
        grid = (combos.sparkSession.createDataFrame([(c,) for c in clusters_seen], "cluster int")
                .select("cluster", F.explode(F.array(*[F.lit(s) for s in scores])).alias("score")))
        parts.append(grid.join(cnt, ["cluster", "score"], "left").fillna(0, ["n"])
                     .select(F.lit(label).alias("metric"), "cluster", "score", F.col("n").cast("long")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    from pyspark.sql import Window
    return out.withColumn("pct", 100.0 * F.col("n") / F.sum("n").over(Window.partitionBy("metric", "cluster")))


def embedding_clusters(placed: DataFrame, k: int = 4, trials: int = 10, seed: int = 20240101) -> DataFrame:
    pts = placed.select("customer_id", "x", "y").cache()
    models = km.fit_kmeans(pts, "customer_id", ["x", "y"], [k], trials, seed)
    best = km.best_per_k(models).get(k)  # none without customers: a table without rows
    return km.assign_clusters(pts, "customer_id", ["x", "y"], best.centroids if best else np.zeros((1, 2)))


def rfm_cluster_profile(spark: SparkSession, data_dir: str, k: int = 4, perplexity: float = 50.0) -> DataFrame:
    """Cluster the customer embedding and profile clusters against RFM scores."""
    placed = rfm_tsne_embed(spark, data_dir, perplexity)
    clusters = embedding_clusters(placed, k)
    metrics = rfm_metrics(spark, data_dir).cache()
    return cluster_score_profile(clusters, score_customers(metrics, quintile_cuts(metrics)))


def customer_segmentation(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 4,
                          perplexity: float | None = None) -> DataFrame:
    """Whole job: clean transactions, RFM scores, scaled features, k sweep,
    perplexity sweep and embedding, clusters and the profile table, each
    written; returns the profile table."""
    from quarry.operators import tsne
    out = output_dir(spark, "customer_segmentation", out_dir)
    clean_transactions(read_table(spark, data_dir, "grocery_runs")).write.mode("overwrite").parquet(f"{out}/transactions")
    tx = spark.read.parquet(f"{out}/transactions")
    rfm_from_transactions(tx).write.mode("overwrite").parquet(f"{out}/rfm_metrics")
    metrics = spark.read.parquet(f"{out}/rfm_metrics")
    segments_from_metrics(metrics).write.mode("overwrite").parquet(f"{out}/customer_scores")
    scale_features(metrics).write.mode("overwrite").parquet(f"{out}/scaled_features")
    points = complete_points(spark.read.parquet(f"{out}/scaled_features")).cache()
    sweep_k(spark, points).write.mode("overwrite").parquet(f"{out}/cluster_sweep")
    _, cells = tsne.landmark_cells(points, FEATURES)
    perps = [perplexity] if perplexity else list(PERPLEXITIES)
    lm, res = tsne.embed_landmarks(cells, FEATURES, perps)
    spark.createDataFrame([(float(r["perplexity"]), float(r["kl"])) for r in res], "perplexity double, kl double") \
        .write.mode("overwrite").parquet(f"{out}/perplexity_sweep")
    best = min(res, key=lambda r: (r["kl"], r["perplexity"]))
    tsne.place_points(points, "customer_id", FEATURES, lm, best["x"], best["y"], float(best["perplexity"])) \
        .write.mode("overwrite").parquet(f"{out}/embedding")
    embedding_clusters(spark.read.parquet(f"{out}/embedding"), k).write.mode("overwrite").parquet(f"{out}/clusters")
    cluster_score_profile(spark.read.parquet(f"{out}/clusters"), spark.read.parquet(f"{out}/customer_scores")) \
        .write.mode("overwrite").parquet(f"{out}/cluster_profile")
    return spark.read.parquet(f"{out}/cluster_profile")


# ---------------------------------------------------------------- migration between periods

def period_scores(tx: DataFrame, split: str) -> DataFrame:
    """Each customer's scores before ``split`` and from then on, by the cuts of
    each period; 0 in a period without transactions."""
    names = [f"{short}_score" for _, _, short in METRICS]
    parts = []
    for period, inside in (("from", F.col("transaction_date") < F.lit(split).cast("timestamp_ntz")),
                           ("to", F.col("transaction_date") >= F.lit(split).cast("timestamp_ntz"))):
        metrics = rfm_from_transactions(tx.where(inside))
        scored = score_customers(metrics, quintile_cuts(metrics))
        parts.append(scored.select("customer_id", *[(F.col(c) if period == p else F.lit(0)).alias(f"{p}_{c}")
                                                    for p in ("from", "to") for c in names]))
    return parts[0].unionByName(parts[1]).groupBy("customer_id").agg(
        *[F.max(c).alias(c) for c in parts[0].columns if c != "customer_id"])


def score_migration(scores: DataFrame) -> DataFrame:
    """Customers per metric, earlier and later score, with their share of the
    earlier score's customers."""
    moves = F.array(*[F.struct(F.lit(short.upper()).alias("metric"), F.col(f"from_{short}_score").alias("from_score"),
                               F.col(f"to_{short}_score").alias("to_score")) for _, _, short in METRICS])
    counts = scores.select(F.inline(moves)).groupBy("metric", "from_score", "to_score").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("pct", 100.0 * F.col("n") / F.sum("n").over(Window.partitionBy("metric", "from_score")))


def rfm_score_migration(spark: SparkSession, data_dir: str, split: str = "2025-07-01 00:00:00",
                        out_dir: str | None = None) -> DataFrame:
    """Write every customer's scores in both periods; return how customers moved."""
    path = f"{output_dir(spark, 'rfm_score_migration', out_dir)}/customer_scores"
    tx = clean_transactions(read_table(spark, data_dir, "grocery_runs"))
    period_scores(tx, split).write.mode("overwrite").parquet(path)
    return score_migration(spark.read.parquet(path))
