"""Likelihood ratio tests of interactions against cell counts worked out directly."""

import math

import pytest

from quarry.functions.stats import chi2_sf
from quarry.plans.dropout_interactions import interaction_tests


def table(spark, cells):
    """``cells``: (a, b, units) -> (dropouts, others)."""
    rows = [(*key, target) for key, counts in cells.items() for n, target in zip(counts, ("Dropout", "Graduate")) for _ in range(n)]
    return spark.createDataFrame(rows, "a int, b int, units int, target string")


def saturated(cells):
    """Log-likelihood of the model with a probability of its own for each cell."""
    return sum(n * math.log(n / sum(counts)) for counts in cells.values() for n in counts if n)


def test_two_flags(spark):
    cells = {(0, 0, 1): (30, 10), (0, 1, 1): (20, 20), (1, 0, 1): (10, 30), (1, 1, 1): (25, 15)}
    (row,) = interaction_tests(table(spark, cells), ["a", "b"], [])
    assert row[:2] == ("a", "b") and row[3] == 1
    assert row[2] == pytest.approx(saturated(cells), abs=1e-5)
    assert row[5] == pytest.approx(chi2_sf(row[4], 1))


def test_infinite_estimates_reach_the_limit(spark):
    # Nobody with both flags drops out, and everybody with neither does.
    cells = {(0, 0, 1): (40, 0), (0, 1, 1): (20, 20), (1, 0, 1): (10, 30), (1, 1, 1): (0, 50)}
    (row,) = interaction_tests(table(spark, cells), ["a", "b"], [])
    assert row[2] == pytest.approx(saturated(cells), abs=1e-5)


def test_degrees_of_freedom_count_new_columns_only(spark):
    # Flag b is set only together with a, and a single student is different.
    cells = {(0, 0, 2): (3000, 4000), (1, 0, 2): (500, 900), (1, 1, 2): (700, 300), (0, 0, 3): (10, 40), (1, 0, 3): (20, 25)}
    found = {r[:2]: r[3:] for r in interaction_tests(table(spark, cells), ["a", "b"], ["units"])}
    assert found["a", "b"] == (0, None, None)
    assert found["b", "units"][0] == 0 and found["a", "units"][0] == 1
    found = {r[:2]: r[3] for r in interaction_tests(table(spark, cells | {(0, 1, 2): (1, 0)}), ["a", "b"], ["units"])}
    assert found["a", "b"] == 1


def test_no_students(spark):
    none = table(spark, {(0, 0, 0): (1, 1)}).limit(0)
    assert interaction_tests(none, ["a", "b"], []) == [("a", "b", 0.0, 0, None, None)]
