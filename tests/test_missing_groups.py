"""Inputs in which a measure is constant or an expected label does not occur."""

import datetime as dt

import pytest

from quarry.operators.evaluation import classification_report
from quarry.plans import claims, heart, segmentation


@pytest.fixture()
def constant_dir(spark, tmp_path):
    """Customers who all buy one item at a time."""
    day = dt.datetime(2025, 1, 1)
    runs = [(i, i % 9, day + dt.timedelta(days=i), 1, 2.0 + i) for i in range(40)]
    spark.createDataFrame(
        runs, "transaction_id long, customer_id long, transaction_date timestamp, number_items long, transaction_amount double"
    ).write.parquet(f"{tmp_path}/grocery_runs.parquet")
    return str(tmp_path)


def test_no_clusters_when_a_metric_is_constant(spark, constant_dir):
    assert segmentation.rfm_kmeans(spark, constant_dir, trials=1).count() == 0
    assert segmentation.rfm_cluster_quality(spark, constant_dir, trials=1).count() == 0
    assert segmentation.cluster_sweep(spark, constant_dir, k_max=3, trials=1).count() == 0


def test_constant_series_has_no_share_and_stops_nothing(spark, tmp_path):
    weeks = [dt.date(2014, 1, 4) + dt.timedelta(weeks=i) for i in range(150)]
    rows = [(s, day, 100 if s == 1 else 100 + i * i % 37, day) for s in (1, 2) for i, day in enumerate(weeks)]
    spark.createDataFrame(rows, "series_id long, observation_date date, value long, released_on date").write.parquet(
        f"{tmp_path}/weekly_claims.parquet")
    found = {(r.series_id, r.group): r for r in claims.claims_weekly_analysis(spark, str(tmp_path)).collect()}
    assert found[1, "four"].share1 is None and found[1, "four"].test_var == 0
    assert 0.25 <= found[2, "four"].share1 <= 1 and found[1, "four"].n_train == found[2, "four"].n_train > 0


def test_best_subsets_list_labels_that_do_not_occur(spark):
    rows = spark.createDataFrame([(0, 1), (0, 1), (1, 3), (1, 3), (1, 1)], "p int, label int")
    search, labels = heart.subset_search(rows, ["p"], partitions=1)
    best = {(r.metric, r.label): r for r in heart.best_subsets(search, labels).collect()}
    assert len(best) == 12 and best["auc", 2].support == 0 and best["auc", 4].f1 == 0
    # Label 1 is found in two of three rows and never wrongly.
    assert best["accuracy", 1].recall == pytest.approx(2 / 3) and best["accuracy", 1].precision == 1
    assert best["accuracy", 3].precision == pytest.approx(2 / 3) and best["accuracy", 3].common == ["p"]


def test_report_lists_labels_that_do_not_occur(spark):
    rows = spark.createDataFrame([(1, 1), (1, 2), (2, 2)], "label int, predicted int")
    report = {r.row: r for r in classification_report(rows, "label", "predicted", heart.LABELS).collect()}
    assert report["1"].counts == [1, 1, 0, 0] and report["4"].counts == [0, 0, 0, 0]
    assert report["4"].support == 0 and report["2"].precision == 0.5

