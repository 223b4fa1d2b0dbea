"""Held-out scores equal models fitted on the other folds, one by one."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import bayes
from quarry.plans import heart
from quarry.plans.heart_validation import FOLDS, cross_validate, held_out_posteriors


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(8)
    patients = []
    for i in range(150):
        label = int(rng.integers(1, 4)) if i else 4  # label 4 has a single patient
        levels = [int(rng.integers(0, 3) if rng.random() < 0.5 else label % 3) if p in heart.MEASURE_CUTS else int(rng.integers(0, 2)) for p in heart.PREDICTORS]
        patients.append((i, *levels, label))
    return spark.createDataFrame(patients, ["patient_id", *heart.PREDICTORS, "label"]).selectExpr("patient_id", *(f"cast({c} as int) {c}" for c in [*heart.PREDICTORS, "label"])).cache()


CANDIDATES = {"few": ["age", "chf"], "all": list(heart.PREDICTORS)}


def test_posteriors_equal_a_fit_on_the_other_folds(rows):
    found = {(r.candidate, r.smoothing, r.patient_id): r for r in held_out_posteriors(rows, CANDIDATES).collect()}
    assert len(found) == 4 * 150
    for fold in range(FOLDS):
        train, test = rows.where(f"patient_id % {FOLDS} <> {fold}"), rows.where(f"patient_id % {FOLDS} = {fold}")
        for name, predictors in CANDIDATES.items():
            model = bayes.categorical_nb_fit(train, predictors, "label", 0.0).collect()
            labels, predicted, post = bayes.categorical_nb_posteriors(test, model, predictors)
            for r in test.select("patient_id", predicted.alias("best"), *(p.alias(f"p{c}") for c, p in zip(labels, post))).collect():
                own = found[name, "none", r.patient_id]
                assert own.predicted == r.best
                assert [own[f"p{c}"] for c in labels] == pytest.approx([r[f"p{c}"] or 0.0 for c in labels], abs=1e-11)
                if 4 not in labels:
                    assert own.p4 == 0


def test_scores_count_all_patients_together(rows, tmp_path):
    card = {(r.candidate, r.smoothing): r for r in cross_validate(rows, CANDIDATES, f"{tmp_path}/posteriors").collect()}
    scored = held_out_posteriors(rows, CANDIDATES).toPandas()
    assert len(card) == 4
    for key, own in scored.groupby(["candidate", "smoothing"]):
        r = card[key]
        true = np.array([row[f"p{int(row.label)}"] for _, row in own.iterrows()])
        assert (r.n, r.n_unpredicted) == (150, int(own.predicted.isna().sum()))
        assert r.accuracy == pytest.approx((own.predicted == own.label).mean())
        assert r.rase == pytest.approx(np.sqrt(((1 - true) ** 2).mean()))
    assert card["all", "auto"].alpha == 1 / 8 and card["all", "auto"].n_unpredicted <= card["all", "none"].n_unpredicted


def test_no_complete_patient(rows, tmp_path):
    none = rows.limit(0)
    search, labels = heart.subset_search(none)
    assert search.count() == 2 ** len(heart.PREDICTORS) - 1 and search.where("accuracy is not null").count() == 0
    best = heart.best_subsets(search, labels).collect()
    assert [(r.metric, r.label, r.mask, r.support) for r in best] == [(m, c, None, 0) for m in ("accuracy", "auc", "rase") for c in heart.LABELS]
    assert heart.predict(none, []).count() == 0


def test_each_joint_probability_is_computed_once(rows):
    model = bayes.categorical_nb_fit(rows, heart.PREDICTORS, "label", 0.0).collect()
    labels, predicted, post = bayes.categorical_nb_posteriors(rows, model, heart.PREDICTORS)
    plain = rows.select("patient_id", "label", *(p.alias(f"p{c}") for c, p in zip(labels, post)), predicted.alias("predicted"))
    found = heart.predict(rows, model)
    assert sorted(tuple(r) for r in found.select(plain.columns).collect()) == sorted(tuple(r) for r in plain.collect())
    assert found._jdf.queryExecution().optimizedPlan().toString().count("CASE WHEN (age") == len(labels)


def test_unknown_levels_have_no_posteriors(rows):
    model = bayes.categorical_nb_fit(rows, heart.PREDICTORS, "label", 0.0).collect()
    for level in (None, 99):
        scored = heart.predict(rows.withColumn("chf", F.lit(level).cast("int")), model).collect()
        assert len(scored) == 150 and {tuple(r)[2:] for r in scored} == {(None,) * 5}
