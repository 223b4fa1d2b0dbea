"""Survival shares and log-rank tests against patient-by-patient counts."""

import numpy as np
import pytest

from quarry.functions.stats import chi2_sf
from quarry.plans.heart import PREDICTORS
from quarry.plans.heart_survival import HORIZONS, compare_survival


def test_two_levels(spark):
    rng = np.random.default_rng(6)
    rows = [(int(i % 3 == 0), int(rng.integers(1, 700 if i % 3 else 300)), bool(rng.random() < 0.6)) for i in range(200)]
    patients = spark.createDataFrame([(*([a] + [0] * (len(PREDICTORS) - 2) + [None]), day, died) for a, day, died in rows],
                                     ", ".join(f"{p} int" for p in PREDICTORS) + ", day int, died boolean")
    found = {(r.predictor, r.level): r for r in compare_survival(patients).collect()}
    assert len(found) == len(PREDICTORS)  # two levels of the first, none of the last
    excess = spread = 0.0
    for day in sorted({d for _, d, died in rows if died}):
        risk = [a for a, d, _ in rows if d >= day]
        dead = [a for a, d, died in rows if d == day and died]
        n, n1, d = len(risk), sum(risk), len(dead)
        excess += sum(dead) - d * n1 / n
        spread += d * (n1 / n) * (1 - n1 / n) * (n - d) / (n - 1) if n > 1 else 0
    for level in (0, 1):
        own = [(d, died) for a, d, died in rows if a == level]
        r = found[PREDICTORS[0], level]
        assert (r.n, r.deaths, r.df) == (len(own), sum(died for _, died in own), 1)
        assert r.chi2 == pytest.approx(excess**2 / spread) and r.p_value == pytest.approx(chi2_sf(r.chi2, 1))
        for t in HORIZONS:
            share = 1.0
            for day in sorted({d for d, died in own if died and d <= t}):
                share *= 1 - sum(d == day and died for d, died in own) / sum(d >= day for d, _ in own)
            want = None if max(d for d, _ in own) < t and share > 0 else share
            assert r[f"s{t}"] == (want if want is None else pytest.approx(want))
    only = found[PREDICTORS[1], 0]
    assert (only.df, only.chi2, only.p_value) == (0, None, None)
    assert compare_survival(patients.limit(0)).count() == 0
