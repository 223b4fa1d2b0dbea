"""Laws and brute-force checks for the queries without reference SQL."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from quarry.operators.sampling import sample_keys
from quarry.plans import claims, heart, names, segmentation, students, theft


def test_kmeans_laws(spark, sf001):
    points = segmentation.complete_points(segmentation.rfm_scaled_features(spark, sf001)).cache()
    labels, model = segmentation.kmeans_customers(points, k=4, trials=3)
    pdf = points.join(labels, "customer_id").toPandas()
    X = pdf[segmentation.FEATURES].to_numpy()
    C = model.centroids
    d = np.sqrt(((X[:, None, :] - C[None]) ** 2).sum(axis=2))
    best = d.min(axis=1)
    own = d[np.arange(len(X)), pdf["cluster"].to_numpy()]
    assert np.all(own <= best * (1 + 1e-9) + 1e-12)
    assert np.allclose(pdf["distance"], own)
    for c in range(len(C)):
        assert np.allclose(X[pdf["cluster"] == c].mean(axis=0), C[c])
    assert len(C) <= 4


def test_sample_is_exact_and_partition_free(spark, sf001):
    df = spark.read.parquet(f"{sf001}/grocery_runs.parquet")
    a = {r[0] for r in sample_keys(df, "customer_id", 7, 11).collect()}
    b = {r[0] for r in sample_keys(df.repartition(13), "customer_id", 7, 11).collect()}
    assert a == b and len(a) == 7
    allc = {r[0] for r in df.select("customer_id").distinct().collect()}
    assert a <= allc
    assert len(sample_keys(df, "customer_id", 10 ** 6, 1).collect()) == len(allc)


def test_approximate_distinct_and_cuts(spark, sf001):
    approx = {r["month_start"]: r for r in segmentation.distinct_customers_approx(spark, sf001).collect()}
    raw = spark.read.parquet(f"{sf001}/grocery_runs.parquet")
    exact = raw.groupBy(F.trunc("transaction_date", "month").alias("m")).agg(
        F.count_distinct("customer_id").alias("c"), F.count(F.lit(1)).alias("n")).collect()
    for r in exact:
        a = approx[r["m"]]
        assert abs(a["customers"] - r["c"]) <= 0.02 * r["c"] and a["rows"] == r["n"]
    m = segmentation.rfm_metrics(spark, sf001).toPandas()
    cuts = segmentation.rfm_quintile_cuts_approx(spark, sf001).collect()
    for r in cuts:
        col = r["metric"].lower()
        v = m[col].dropna().to_numpy()
        assert r["count"] == len(v)
        for q in (20, 40, 60, 80):
            assert r[f"p{q}"] in set(v)
            # With ties a value covers a range of ranks: [share below, share at or below].
            lo, hi = (v < r[f"p{q}"]).mean(), (v <= r[f"p{q}"]).mean()
            assert lo - 0.01 <= q / 100 <= hi + 0.01


def _brute_rules(tx, min_count):
    counts = {}
    for t in tx:
        for k in range(1, len(t) + 1):
            for s in itertools.combinations(sorted(t), k):
                counts[s] = counts.get(s, 0) + 1
    freq = {s: n for s, n in counts.items() if n >= min_count}
    n = len(tx)
    rules = {}
    for s, nab in freq.items():
        for k in range(1, len(s)):
            for a in itertools.combinations(s, k):
                b = tuple(x for x in s if x not in a)
                if nab * n >= freq[a] * freq[b]:
                    rules[(a, b)] = (nab / freq[a], nab / n)
    return freq, rules


def test_rules_against_brute_force(spark, sf001):
    items = theft._items(spark, sf001).cache()
    train = [tuple(r["items"]) for r in items.where("split = 'train'").collect()]
    freq, rules = _brute_rules(train, 5)
    got = {tuple(r["itemset"]): r["n"] for r in theft.theft_frequent_itemsets(spark, sf001).collect()}
    assert got == freq
    got_rules = {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["confidence"], r["support"])
                 for r in theft.theft_association_rules(spark, sf001).collect()}
    assert set(got_rules) == set(rules)
    # Pruning and prediction by their definitions.
    ranked = {}
    for (a, b), (conf, _) in rules.items():
        for cls, it in (("T", "Arrest=True"), ("F", "Arrest=False")):
            if it in b:
                ranked.setdefault(cls, []).append((a, b, conf))
    survivors = {}
    for cls, rs in ranked.items():
        rs.sort(key=lambda r: (-r[2], -len(r[0]), "|".join(r[0]), "|".join(r[1])))
        kept = [r for i, r in enumerate(rs) if not any(set(r[0]) <= set(h[0]) for h in rs[:i])]
        survivors[cls] = kept
    got_arrest = theft.theft_arrest_rules(spark, sf001).collect()
    for cls, kept in survivors.items():
        mine = sorted((int(r["rule_id"][1:]), tuple(r["antecedent"]), tuple(r["consequent"]))
                      for r in got_arrest if r["class"] == cls)
        assert [(a, b) for _, a, b in mine] == [(a, b) for a, b, _ in kept]
    test = {r["report_id"]: set(r["items"]) for r in items.where("split = 'test'").collect()}
    pred = {r["report_id"]: r for r in theft.theft_rule_predict(spark, sf001).collect()}
    assert set(pred) == set(test)
    for rid, its in test.items():
        cands = [(conf, 1 if cls == "T" else 0, -(i + 1), cls) for cls, kept in survivors.items()
                 for i, (a, b, conf) in enumerate(kept) if set(a) <= its]
        want = None if not cands else max(cands)[3] == "T"
        assert pred[rid]["predicted"] == want


def test_subset_search_full_mask_matches_prediction(spark, sf001):
    rows = heart.complete_rows(heart.heart_binned(spark, sf001)).cache()
    res, _ = heart.subset_search(rows)
    full = res.where(F.col("mask") == 8191).first()
    pred = heart.heart_nb_predict(spark, sf001).toPandas()
    acc = (pred["predicted"] == pred["label"]).mean()
    assert full["accuracy"] == pytest.approx(acc, abs=1e-12)
    assert res.count() == 8191


def test_pca_matches_numpy(spark, sf001):
    pivot = claims.week_pivot(claims.clean_claims(spark.read.parquet(f"{sf001}/weekly_claims.parquet"))).toPandas()
    var = {(r["series_id"], r["group"], r["component"]): r["share"]
           for r in claims.claims_pca_variance(spark, sf001).collect()}
    for sid, (grp, cols) in ((s, g) for s in pivot["series_id"].unique() for g in claims.GROUP_COLUMNS.items()):
        sel = pivot[(pivot.series_id == sid) & (pivot.year <= 2015) & pivot[list(cols)].notna().all(axis=1)
                    & (pivot.complete)]
        if grp == "four":
            sel = sel[sel.w5.isna()]
        ev = np.sort(np.linalg.eigvalsh(np.cov(sel[list(cols)].to_numpy().T)))[::-1]
        for i, e in enumerate(ev):
            assert var[(sid, grp, i + 1)] == pytest.approx(e / ev.sum(), abs=1e-9)


def test_name_probabilities_by_hand(spark, sf001):
    names_df = spark.read.parquet(f"{sf001}/given_names.parquet")
    model, _ = names.fit(names_df)
    m = model.toPandas()
    pred = names.predict(names_df, model).toPandas().set_index("name_id")
    rows = names_df.where("first_name is not null").limit(50).toPandas()
    lp = {(r.gender, r.char): r.log_prob for r in m.itertuples()}
    prior = dict(zip(m.gender, m.log_prior))
    for r in rows.itertuples():
        s = {g: prior[g] + sum(lp.get((g, ch), 0.0) for ch in r.first_name) for g in prior}
        p = 1.0 / (1.0 + math.exp(s["Male"] - s["Female"]))
        assert pred.loc[r.name_id, "p_female"] == pytest.approx(p, rel=1e-9)


def test_multinomial_logit_gradient_vanishes(spark, sf001):
    sm = students._modelling(spark, sf001)
    fit = sm.fit({"m": ["debtor", "course"]})["m"]
    pats = sm.patterns.toPandas()
    X = fit.design.matrix(pats)
    B = np.concatenate([np.zeros((X.shape[1], 1)), fit.coef], axis=1)
    eta = X @ B
    P = np.exp(eta - eta.max(axis=1, keepdims=True))
    P /= P.sum(axis=1, keepdims=True)
    Y = np.stack([(pats["target"] == t).to_numpy(float) for t in sm.labels], axis=1)
    g = X.T @ ((Y - P) * pats["w"].to_numpy()[:, None])
    assert np.abs(g[~fit.aliased, 1:]).max() < 1e-6
    ll = float((pats["w"].to_numpy() * np.log((P * Y).sum(axis=1))).sum())
    assert ll == pytest.approx(fit.loglik, rel=1e-9)


def test_chaid_groups_cover_levels(spark, sf001):
    g = students.student_chaid_groups(spark, sf001).toPandas()
    df = students.capped(spark.read.parquet(f"{sf001}/student_records.parquet")).toPandas()
    for p in students.GROUPED:
        sub = g[g.predictor == p].sort_values("level")
        assert set(sub["level"]) == set(df[p].unique())
        if p in dict(students.ORDINAL_CAPS):
            assert list(sub["node"]) == sorted(sub["node"])   # ordinal groups are runs
        firsts = sub.groupby("node")["level"].min().sort_values()
        assert list(firsts.index) == list(range(1, len(firsts) + 1))


def test_read_delimited_round_trip(spark):
    import tempfile

    from quarry.sources import read_delimited
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Semicolon-separated text as the student files use it, with an empty
    # field, a quoted separator and a repeated row.
    text = 'id;course;grade\n1;9254;13.5\n2;"a;b";\n3;171;12.0\n3;171;12.0\n'
    with open(f"{folder}/records.csv", "w") as fh:
        fh.write(text)
    typed = read_delimited(spark, f"{folder}/records.csv", ";", "id int, course string, grade double")
    rows = [tuple(r) for r in typed.orderBy("id").collect()]
    assert rows == [(1, "9254", 13.5), (2, "a;b", None), (3, "171", 12.0), (3, "171", 12.0)]
    inferred = read_delimited(spark, f"{folder}/records.csv", ";")
    assert dict(inferred.dtypes) == {"id": "int", "course": "string", "grade": "double"}


def test_embedding_places_every_customer_apart(spark, sf001):
    placed = segmentation.rfm_tsne_embed(spark, sf001, perplexity=30.0).toPandas()
    points = segmentation.complete_points(segmentation.rfm_scaled_features(spark, sf001)).toPandas()
    assert sorted(placed["customer_id"]) == sorted(points["customer_id"])
    assert np.isfinite(placed[["x", "y"]].to_numpy()).all()
    # Customers sharing a landmark are not collapsed onto one position.
    n_landmarks = placed["landmark"].nunique()
    assert placed[["x", "y"]].round(9).drop_duplicates().shape[0] > n_landmarks
    # Nearby customers land nearby: the position follows the features.
    feats = points.set_index("customer_id").loc[placed["customer_id"], segmentation.FEATURES].to_numpy()
    xy = placed[["x", "y"]].to_numpy()
    i = np.arange(len(xy))
    j = np.argsort(((feats[:, None, :] - feats[None, :, :]) ** 2).sum(axis=2) + np.diag(np.full(len(xy), np.inf)),
                   axis=1)[:, 0]
    near = np.sqrt(((xy[i] - xy[j]) ** 2).sum(axis=1)).mean()
    spread = np.sqrt(((xy - xy.mean(axis=0)) ** 2).sum(axis=1)).mean()
    assert near < 0.25 * spread


def test_predicted_probabilities_sum_to_one(spark, sf001):
    heart_p = heart.heart_nb_predict(spark, sf001).toPandas()
    assert np.allclose(heart_p[["p1", "p2", "p3", "p4"]].sum(axis=1), 1.0)
    assert (heart_p[["p1", "p2", "p3", "p4"]].to_numpy().argmax(axis=1) + 1 == heart_p["predicted"]).all()
    stud = students.student_logit_predict(spark, sf001).toPandas()
    probs = stud[["p_dropout", "p_enrolled", "p_graduate"]]
    assert np.allclose(probs.sum(axis=1), 1.0)
    names_ = np.array(["Dropout", "Enrolled", "Graduate"])
    assert (names_[probs.to_numpy().argmax(axis=1)] == stud["predicted"]).all()


def test_sweep_on_held_out_rows(spark, sf001):
    points = segmentation.complete_points(segmentation.rfm_scaled_features(spark, sf001)).cache()
    train, test = (part.cache() for part in points.randomSplit([0.75, 0.25], seed=3))
    plain = segmentation.sweep_k(spark, train, [2, 3], trials=2, seed=3)
    assert not any(c.startswith("test_") for c in plain.columns)
    # The training rows as held-out rows: at convergence their cluster means
    # are the centres, so every value repeats the training one.
    same = {r["k"]: r for r in segmentation.sweep_k(spark, train, [2, 3], trials=2, seed=3, test_points=train).collect()}
    for r in same.values():
        assert r["converged"]
        for c in ("n", "wcss", "elbow", "silhouette", "calinski_harabasz", "davies_bouldin"):
            assert r[f"test_{c}"] == pytest.approx(r[c], rel=1e-9)
    held = segmentation.sweep_k(spark, train, [2, 3], trials=2, seed=3, test_points=test).collect()
    n_test = test.count()
    assert all(r["test_n"] == n_test and r["test_wcss"] > 0 for r in held)
