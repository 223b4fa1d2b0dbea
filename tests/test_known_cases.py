"""Small inputs built here whose answers follow from the definitions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.functions.dates import hour_label, week_of_month
from quarry.operators import rules as R
from quarry.operators.pca import grouped_pca, project_first
from quarry.operators.profile import chi_square_by_predictor
from quarry.plans import claims, heart, segmentation, students


def test_quintile_cuts_and_scores(spark):
    m = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 4.0), (4, 10.0), (5, None)], "customer_id long, recency double")
    m = m.select("customer_id", "recency", F.col("recency").alias("frequency"), F.col("recency").alias("monetary"))
    cuts = segmentation.quintile_cuts(m)
    r = {x["metric"]: x for x in cuts.collect()}["Recency"]
    assert [round(r[c], 9) for c in ("p20", "p40", "p60", "p80")] == [1.6, 2.4, 3.6, 6.4]
    scores = {x["customer_id"]: x["r_score"] for x in segmentation.score_customers(m, cuts).collect()}
    assert scores == {1: 1, 2: 2, 3: 4, 4: 5, 5: 0}


def test_pairwise_correlation(spark):
    rows = [(1, 2000, 1, 1.0, 1.0), (1, 2000, 2, 2.0, 3.0), (1, 2000, 3, 3.0, 2.0), (1, 2000, 4, 9.0, None)]
    piv = spark.createDataFrame(rows, "series_id long, year int, month int, w1 double, w2 double") \
        .withColumn("w3", F.lit(None).cast("double")).withColumn("w4", F.lit(None).cast("double")) \
        .withColumn("w5", F.lit(None).cast("double"))
    r = {(x["week_a"], x["week_b"]): x for x in claims.week_correlation(piv).collect()}
    assert r[(1, 2)]["r"] == pytest.approx(0.5) and r[(2, 1)]["r"] == pytest.approx(0.5)
    assert r[(1, 2)]["n"] == 3 and r[(1, 1)]["r"] == 1.0 and r[(3, 3)]["r"] is None


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(0.0,), (30.0,), (31.0,), (None,)], "x double")
    got = [r[0] for r in df.select(heart.right_closed_code(F.col("x"), (30, 180))).collect()]
    assert got == [None, 0, 1, None]


def test_week_of_month_and_watch(spark):
    df = spark.createDataFrame([("2000-01-01",)], "d string").select(F.to_date("d").alias("d"))
    r = df.select(week_of_month(F.col("d")), week_of_month(F.col("d"), iso_cycle=True)).first()
    assert tuple(r) == (1, 2)
    hours = spark.range(24).select(hour_label(F.col("id").cast("int")).alias("w")).collect()
    w = [x["w"] for x in hours]
    assert w[4] == "Third->First" and w[12] == "First->Second" and w[20] == "Second->Third"
    assert w[0] == w[3] == w[21] == "Third" and w[5] == w[11] == "First" and w[13] == "Second"


def test_pca_scores(spark):
    df = spark.createDataFrame([(1, 10.0, 10.0), (1, 11.0, 12.0), (1, 12.0, 14.0)], "g int, a double, b double")
    m = grouped_pca(df, ["g"], ["a", "b"]).first()
    ev = np.array(m["eigenvalues"])
    assert ev[0] / ev.sum() == pytest.approx(1.0) and ev[1] / ev.sum() == pytest.approx(0.0, abs=1e-12)
    scores = df.select(project_first(["a", "b"], F.array(*[F.lit(v) for v in m["mean"]]),
                                     F.array(*[F.lit(v) for v in m["loading1"]])).alias("s")).collect()
    assert [round(r["s"], 6) for r in scores] == [-2.236068, 0.0, 2.236068]


def test_itemset_seen_exactly_min_count_is_kept(spark):
    rows = [(["a", "b"],)] * 5 + [(["c"],)] * 142
    tx = spark.createDataFrame(rows, "items array<string>")
    sets = {tuple(r["itemset"]): r["n"] for r in R.frequent_itemsets(tx, "items", 5).collect()}
    assert sets[("a",)] == 5 and sets[("a", "b")] == 5 and sets[("c",)] == 142


def test_both_ways_of_mining_find_the_same_itemsets(spark, monkeypatch):
    rows = [(["a", "b", "c"],)] * 4 + [(["a", "c"],)] * 3 + [(["b"],)] * 2 + [(["d", "d"],)]
    tx = spark.createDataFrame(rows, "items array<string>")
    mined = []
    for width in (12, 1):
        monkeypatch.setattr(R, "MAX_EXPLODE_WIDTH", width)
        mined.append({tuple(r["itemset"]): (r["n"], r["support"]) for r in R.frequent_itemsets(tx, "items", 4).collect()})
    assert mined[0] == mined[1] and mined[0]["a", "c"] == (7, 0.7) and len(mined[0]) == 7


def test_each_row_gets_the_surest_rule_that_it_meets(spark):
    rules = spark.createDataFrame([(["a"], "T1", "T", 0.8, 1), (["a", "b"], "F1", "F", 0.9, 1), (["b"], "T2", "T", 0.9, 2)],
                                  "antecedent array<string>, rule_id string, class string, confidence double, rule_no int")
    rows = spark.createDataFrame([(1, ["a"]), (2, ["a", "b"]), (3, ["a", "b"]), (4, ["c"]), (5, None)], "id int, items array<string>")
    got = R.predict_by_rules(rows, rules, ["T", "F"])
    assert got.columns == ["id", "items", "rule_id", "pred_class"]
    assert {r["id"]: r["rule_id"] for r in got.collect()} == {1: "T1", 2: "T2", 3: "T2", 4: None, 5: None}
    hits = R.match_rules(rows, rules).groupBy("rule_id").agg(F.sum("n_rows")).collect()
    assert dict(hits) == {"T1": 3, "F1": 2, "T2": 2}


def test_pruning_drops_the_more_general_rule(spark):
    rules = spark.createDataFrame(
        [(["a", "b"], ["T"], 0.9), (["a"], ["T"], 0.8), (["a", "c"], ["T"], 0.7)],
        "antecedent array<string>, consequent array<string>, confidence double")
    kept = R.prune_rules(R.class_rules(rules, {"T": "T"}))
    assert sorted(tuple(r["antecedent"]) for r in kept.collect()) == [("a", "b"), ("a", "c")]


def _table_a(spark):
    # Made-up table: x = 0 has 10 events in 40 rows, x = 1 has 30 in 40.
    return spark.createDataFrame([(0, 1, 10), (0, 0, 30), (1, 1, 30), (1, 0, 10)], "x int, y int, w long")


def test_cramers_v_table_a(spark):
    rows = _table_a(spark).select("x", "y", F.explode(F.sequence(F.lit(1), F.col("w").cast("int"))).alias("_"))
    r = chi_square_by_predictor(rows, ["x"], "y", "int").first()
    assert r["chi2"] == pytest.approx(20.0) and r["v"] == pytest.approx(0.5)


def test_null_logit_from_counts():
    counts = [("I", 6606), ("II", 11324), ("III", 7280), ("IV", 2080), ("V", 223)]
    base, rows, ll, df = students.null_logit(counts, "II")
    assert dict(rows)["V"] == pytest.approx(-3.927508, abs=1e-6)
    assert ll == pytest.approx(-35601.278482, abs=1e-5) and df == 4


def test_categorical_nb_table_a(spark):
    rows = _table_a(spark).select(F.col("x").alias("p"), (F.col("y") + 1).alias("label"),
                                  F.explode(F.sequence(F.lit(1), F.col("w").cast("int"))).alias("_")) \
        .withColumn("patient_id", F.monotonically_increasing_id())
    res, labels = heart.subset_search(rows, ["p"], partitions=1)
    r = res.first()
    assert r["accuracy"] == pytest.approx(0.75) and r["auc"] == pytest.approx(0.75)
    assert r["rase"] == pytest.approx(0.433013, abs=1e-6)


def test_patterns_that_agree_in_the_chosen_predictors_are_scored_once():
    rng = np.random.default_rng(8)
    levels, counts = rng.integers(0, 4, (5, 900)), rng.integers(1, 9, (900, 3)).astype(float)
    for chosen in ([1], [0, 3], [0, 1, 2, 3, 4]):
        own, n = heart._collapse(levels, counts, chosen)
        want = pd.DataFrame(counts).groupby([levels[i] for i in chosen]).sum()
        found = {tuple(k): tuple(v) for k, v in zip(own[chosen].T.tolist(), n.tolist())}
        assert len(n) == len(want)
        assert found == {k if isinstance(k, tuple) else (k,): tuple(v) for k, v in zip(want.index, want.to_numpy().tolist())}
