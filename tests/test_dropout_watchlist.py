"""The watchlist on a table whose probabilities are the shares of its finished students."""

import pytest

from quarry.plans.dropout_watchlist import watchlist

#: Debt -> finished students who dropped out, and who graduated. All with debt 1 dropped out.
FINISHED = {0: (30, 70), 1: (20, 0)}


def table(spark, finished, enrolled):
    """``enrolled``: (course, debtor, fees paid) of each student still enrolled."""
    rows = [(9, debtor, 1, t) for debtor, counts in finished.items() for t, n in zip(("Dropout", "Graduate"), counts) for _ in range(n)]
    rows += [(*own, "Enrolled") for own in enrolled]
    return spark.createDataFrame([(i, c, d, fees, 0, 5, t) for i, (c, d, fees, t) in enumerate(rows)],
                                 "student_id long, course int, debtor int, tuition_fees_up_to_date int, scholarship_holder int, curricular_units_1st_sem_approved int, target string")


def test_ranks_and_limits(spark):
    enrolled = [(1, 0, 1), (1, 1, 1), (1, 1, 1), (1, 0, 0), (2, 0, 1), (2, 0, 1)]
    found = [tuple(r)[1:] for r in watchlist(table(spark, FINISHED, enrolled)).orderBy("student_id").collect()]
    assert [r[0] for r in found] == [c for c, _, _ in enrolled]
    assert [r[1] for r in found] == [pytest.approx(0.3, abs=1e-5), *[pytest.approx(1, abs=1e-5)] * 2, None, *[pytest.approx(0.3, abs=1e-5)] * 2]
    assert [r[2] for r in found] == [3, 1, 1, None, 1, 1]
    assert [r[3:] for r in found] == [(100, 30), (20, 20), (20, 20), (0, 0), (100, 30), (100, 30)]


def test_nobody_finished(spark):
    assert [tuple(r)[1:] for r in watchlist(table(spark, {}, [(1, 0, 1)])).collect()] == [(1, None, None, 0, 0)]
