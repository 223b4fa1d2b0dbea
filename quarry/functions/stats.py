"""Small numeric helpers for test statistics (no SciPy needed).

They run on model-sized inputs: a handful of statistics per fitted model.
"""

from __future__ import annotations

import math


def _gamma_series(a: float, x: float) -> float:
    # log of the regularised lower incomplete gamma P(a, x) by its power series.
    term = 1.0 / a
    total = term
    n = a
    for _ in range(10_000):
        n += 1.0
        term *= x / n
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return math.log(total) - x + a * math.log(x) - math.lgamma(a)


def _gamma_cont_fraction(a: float, x: float) -> float:
    # log of the regularised upper incomplete gamma Q(a, x) by Lentz's continued fraction.
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < tiny:
            d = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.log(h) - x + a * math.log(x) - math.lgamma(a)


def chi2_logsf(stat: float, df: float) -> float:
    """Natural log of the upper tail probability of a chi-square statistic."""
    if df <= 0:
        return 0.0
    if stat <= 0:
        return 0.0
    a, x = df / 2.0, stat / 2.0
    if x < a + 1.0:
        p = math.exp(_gamma_series(a, x))
        return math.log1p(-p) if p < 1.0 else -math.inf
    return _gamma_cont_fraction(a, x)


def chi2_sf(stat: float, df: float) -> float:
    """Upper tail probability of a chi-square statistic with ``df`` degrees of freedom."""
    return math.exp(chi2_logsf(stat, df))


# Two-sided 95% normal quantile used for Wald limits.
Z_975 = 1.959963984540054
