"""Scorecards against plain counts of pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import scorecard as card
from quarry.operators.scorecard import scorecard


def pairs_won(scores, positive):
    won = [(a > b) + (a == b) / 2 for a, p in zip(scores, positive) if p for b, q in zip(scores, positive) if not q]
    return sum(won) / len(won)


def test_three_models(spark):
    rng = np.random.default_rng(5)
    rows, want = [], {}
    for model, labels, size in (("a", "xyz", 90), ("b", "xy", 40), ("one", "x", 5)):
        actual = [str(rng.choice(list(labels))) for _ in range(size)]
        p = rng.integers(0, 5, (size, len(labels))) / 8  # many ties
        predicted = [None if i % 7 == 0 else labels[int(np.argmax(p[i]))] for i in range(size)]
        rows += [(model, a, b, dict(zip(labels, map(float, q)))) for a, b, q in zip(actual, predicted, p)]
        own = [p[i][labels.index(a)] for i, a in enumerate(actual)]
        areas = [pairs_won(p[:, k], [a == x for a in actual]) for k, x in enumerate(labels)] if len(set(actual)) > 1 else []
        want[model] = (
            size, len(set(actual)), np.mean([a == b for a, b in zip(actual, predicted)]), max(map(actual.count, labels)) / size,
            np.mean(areas) if areas else None, np.sqrt(np.mean((1 - np.array(own)) ** 2)),
        )
    scored = spark.createDataFrame(rows, "model string, actual string, predicted string, p map<string,double>").repartition(6)
    found = {r.model: tuple(r)[1:] for r in scorecard(scored, ["model"]).collect()}
    assert found.keys() == want.keys()
    for model, values in want.items():
        assert found[model] == pytest.approx(values), model
    assert scorecard(scored.where(F.lit(False)), ["model"]).count() == 0


def test_equal_rows_are_counted_before_they_are_compared(spark, monkeypatch):
    seen, areas = [], card.areas_under_roc
    monkeypatch.setattr(card, "areas_under_roc", lambda scores, keys: seen.append(scores.count()) or areas(scores, keys))
    actual = F.when(F.col("id") % 4 == 0, "x").otherwise("y")
    scored = spark.range(400).select(F.lit("m").alias("model"), actual.alias("actual"), F.lit("y").alias("predicted"),
                                     F.create_map(F.lit("x"), F.lit(0.25), F.lit("y"), F.lit(0.75)).alias("p"))
    row = scorecard(scored, ["model"]).first()
    assert (row.n, row.labels, row.accuracy, row.auc) == (400, 2, 0.75, 0.5)
    assert seen == [4]  # two kinds of rows, each against two labels


def test_counted_rows_stand_for_equal_ones(spark):
    each = spark.createDataFrame([("a", 1, 1, {1: 0.9, 2: 0.1}, 3), ("a", 2, 1, {1: 0.6, 2: 0.4}, 2), ("a", 2, 2, {1: 0.2, 2: 0.8}, 5)],
                                 "model string, actual int, predicted int, p map<int,double>, rows long")
    repeated = each.withColumn("one", F.explode(F.sequence(F.lit(1), "rows"))).drop("one", "rows")
    assert scorecard(each, ["model"]).first() == scorecard(repeated, ["model"]).first()
