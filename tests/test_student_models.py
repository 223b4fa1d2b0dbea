"""Student models on small tables whose results follow from their counts."""

import math

import numpy as np
import pytest

from quarry.functions.stats import chi2_sf
from quarry.operators.evaluation import confusion_table
from quarry.plans import heart, students

#: Students per course and outcome (Dropout, Enrolled, Graduate); courses 1 and 4 are alike.
COURSES = {1: (60, 20, 20), 2: (20, 60, 20), 3: (20, 20, 60), 4: (60, 20, 20)}
N = 400


def write_students(spark, folder, rows):
    """``rows``: (course, debtor, gender, target); all else is equal."""
    columns = ["student_id", *students.PREDICTORS, "target"]
    fixed = {"marital_status": 1, "age_at_enrollment": 20, "curricular_units_1st_sem_approved": 5}
    table = []
    for i, (course, debtor, gender, target) in enumerate(rows):
        own = {**fixed, "student_id": i, "course": course, "debtor": debtor, "gender": gender, "target": target}
        table.append(tuple(own.get(c, 0) for c in columns))
    kinds = ", ".join(f"{c} {'bigint' if c == 'student_id' else 'string' if c == 'target' else 'int'}" for c in columns)
    spark.createDataFrame(table, kinds).write.parquet(f"{folder}/student_records.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def by_course(spark, tmp_path_factory):
    rows = [(c, 0, i % 2, t) for c, counts in COURSES.items() for t, n in zip(students.TARGETS, counts) for i in range(n)]
    return write_students(spark, tmp_path_factory.mktemp("course"), rows)


def test_alike_levels_merge(spark, by_course):
    nodes = {(r.predictor, r.level): r.node for r in students.student_chaid_groups(spark, by_course).collect()}
    assert [nodes["course", c] for c in COURSES] == [1, 2, 3, 1]
    leaves = {(r.node, r.target): (r.levels, r.n, r.node_n) for r in students.student_chaid_leaves(spark, by_course).where("predictor = 'course'").collect()}
    assert leaves[1, "Dropout"] == ([1, 4], 120, 200) and leaves[3, "Graduate"] == ([3], 60, 100)


def test_ordinal_levels_merge_with_neighbours_only():
    from quarry.operators.chaid import merge_levels

    counts = np.array([[50, 50], [90, 10], [50, 50], [52, 48]])
    assert merge_levels([1, 2, 3, 4], counts, ordinal=True) == [[1], [2], [3, 4]]
    assert merge_levels([1, 2, 3, 4], counts, ordinal=False) == [[1, 3, 4], [2]]


def test_selection_takes_what_explains_the_outcome(spark, by_course):
    steps = students.student_forward_selection(spark, by_course).orderBy("step").collect()
    assert [s.predictor for s in steps] == ["Intercept", "course"]
    null = sum(n * math.log(n / N) for n in (160, 120, 120))
    full = sum(n * math.log(n / 100) for counts in COURSES.values() for n in counts)
    assert [s.loglik for s in steps] == pytest.approx([null, full])
    assert steps[1].test_df == 4 and steps[1].chi2 == pytest.approx(2 * (full - null))


def test_predictions_and_profiles_follow_the_shares(spark, by_course):
    found = {(r.actual, r.predicted): r for r in students.student_logit_confusion(spark, by_course).collect()}
    assert found["Dropout", "Dropout"].n == 120 and found["Enrolled", "Dropout"].n == 40 and found["Graduate", "Enrolled"].n == 20
    assert found["Dropout", "Dropout"].class_accuracy == pytest.approx(0.75)
    assert found["Dropout", "Dropout"].accuracy == pytest.approx(0.6)
    best = {r.target: (r.profile["course"], r.probability, r.n) for r in students.student_top_profiles(spark, by_course).collect()}
    assert {t: (c, n) for t, (c, _, n) in best.items()} == {"Dropout": ("1", 200), "Enrolled": ("2", 100), "Graduate": ("3", 100)}
    assert [p for _, p, _ in best.values()] == pytest.approx([0.6] * 3)


@pytest.fixture(scope="module")
def by_debt(spark, tmp_path_factory):
    rows = [(1, debtor, 0, t) for debtor, counts in ((0, (30, 70)), (1, (45, 5))) for t, n in zip(("Dropout", "Graduate"), counts) for _ in range(n)]
    return write_students(spark, tmp_path_factory.mktemp("debt"), rows)


def test_dropout_reports(spark, by_debt):
    ll = sum(n * math.log(p) for n, p in ((30, 0.3), (70, 0.7), (45, 0.9), (5, 0.1)))
    null = 150 * math.log(0.5)
    m = students.dropout_logit_fit_measures(spark, by_debt).first()
    cox = 1 - math.exp(2 * (null - ll) / 150)
    assert (m.mcfadden, m.cox_snell, m.nagelkerke) == pytest.approx((1 - ll / null, cox, cox / (1 - math.exp(2 * null / 150))))
    assert m.tjur == pytest.approx((30 * 0.3 + 45 * 0.9) / 75 - (70 * 0.3 + 5 * 0.9) / 75)
    probs = {r.debtor: (r.n_event, r.n, r.p_event) for r in students.dropout_pattern_probs(spark, by_debt).collect()}
    assert probs[0] == pytest.approx((30, 100, 0.3)) and probs[1] == pytest.approx((45, 50, 0.9))
    # The intercept is the log-odds of debtors, debtor=0 the difference to them.
    cov = {(r.term_a, r.term_b): r.covariance for r in students.dropout_logit_covariance(spark, by_debt).collect()}
    others, debtors = 1 / (100 * 0.3 * 0.7), 1 / (50 * 0.9 * 0.1)
    assert [cov["Intercept", "Intercept"], cov["debtor=0", "debtor=0"], cov["Intercept", "debtor=0"]] == pytest.approx([debtors, debtors + others, -debtors])
    history = students.dropout_logit_history(spark, by_debt).orderBy("iteration").collect()
    assert history[0].loglik == pytest.approx(null) and history[-1].loglik == pytest.approx(ll)
    assert [h.loglik for h in history] == sorted(h.loglik for h in history)


def test_one_outcome_explains_nothing(spark, tmp_path):
    folder = write_students(spark, tmp_path, [(1, i % 2, 0, "Graduate") for i in range(10)])
    m = students.dropout_logit_fit_measures(spark, folder).first()
    assert (m.mcfadden, m.nagelkerke) == (None, None) and m.cox_snell == pytest.approx(0, abs=1e-6)


@pytest.mark.parametrize("x, df", [(0.5, 2), (3.0, 4), (25.0, 6), (90.0, 10), (700.0, 12)])
def test_chi_square_tail(x, df):
    """For even degrees of freedom the tail is a finite sum."""
    assert chi2_sf(x, df) == pytest.approx(math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(df // 2)))
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05)


def test_confusion_table(spark):
    rows = [("a", "a")] * 3 + [("a", "b")] + [("b", "a")] * 2 + [("b", None)]
    found = {(r.actual, r.predicted): (r.n, r.class_accuracy, r.accuracy) for r in confusion_table(spark.createDataFrame(rows, "actual string, predicted string"), "actual", "predicted", ["a", "b"]).collect()}
    assert found == {("a", "a"): (3, 0.75, 0.5), ("a", "b"): (1, 0.75, 0.5), ("b", "a"): (2, 0.0, 0.5), ("b", "b"): (0, 0.0, 0.5)}


def test_common_predictors_of_the_winners(spark):
    search = [(1, 2, ["age", "hr"], 0.9, 0.5, 0.4), (2, 1, ["age"], 0.9, 0.4, 0.5), (3, 3, ["age", "cvd", "hr"], 0.1, 0.8, 0.4), (4, 2, ["age", "cvd"], 0.2, 0.8, 0.1)]
    table = spark.createDataFrame([(*r, [1, 0, 0, 1]) for r in search], "mask int, size int, predictors array<string>, accuracy double, auc double, rase double, confusion array<bigint>")
    best = {r.metric: (r["mask"], r.common) for r in heart.best_subsets(table, [1, 2]).collect()}
    assert best == {"accuracy": (2, ["age"]), "auc": (4, ["age"]), "rase": (4, ["age"])}
