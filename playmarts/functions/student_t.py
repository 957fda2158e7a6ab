"""Student-t tail probabilities and quantiles as vectorised pandas UDFs.

Spark SQL has no t distribution and no log-gamma, so these run in Python, but
only on already-aggregated rows (one per fitted model), never on plays.

The two-sided p-value is the regularised incomplete beta ``I_x(nu/2, 1/2)`` with
``x = nu / (nu + t^2)``, summed as its hypergeometric series, whose terms are all
positive. For t of 3 and more it is summed itself, so very small p-values stay
positive; for smaller t its complement is, which needs few terms.
"""

from __future__ import annotations

import sys
import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark import cloudpickle

# Ship this module's code with the UDFs, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SERIES_FROM_T = 3.0


def incomplete_beta(a: float, b: float, x: float, rest: float) -> float:
    """I_x(a, b) for 0 < x < 1, given ``rest`` = 1 - x:

    x^a (1-x)^b / (a B(a, b)) times the sum over n of (a+b)_n / (a+1)_n x^n.
    """
    term = total = 1.0
    n = 0
    while term > 1e-17 * total:
        term *= x * (a + b + n) / (a + 1 + n)
        total += term
        n += 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return total / a * math.exp(a * math.log(x) + b * math.log(rest) - log_beta)


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student t with ``df`` degrees of freedom."""
    if t is None or df is None or not (df > 0) or math.isnan(t):
        return float("nan")
    if t == 0:
        return 1.0
    if math.isinf(t) or math.isinf(t * t):
        return 0.0
    x, rest = df / (df + t * t), t * t / (df + t * t)
    if abs(t) >= SERIES_FROM_T:
        return incomplete_beta(df / 2, 0.5, x, rest)
    return 1.0 - incomplete_beta(0.5, df / 2, rest, x)


def t_quantile(prob: float, df: float) -> float:
    """The t value with P(T <= t) = prob, for 0.5 <= prob < 1, by bisection."""
    if df is None or not (df > 0) or not (0.5 <= prob < 1.0):
        return float("nan")
    tail = 2.0 * (1.0 - prob)
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > tail:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided_p(mid, df) > tail:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def _none_if_nan(v: float):
    return None if v is None or math.isnan(v) else v


@F.pandas_udf(DoubleType())
def t_p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student-t p-value per row; NULL where t or df is NULL."""
    return pd.Series([
        None if pd.isna(ti) or pd.isna(di) else _none_if_nan(t_two_sided_p(float(ti), float(di)))
        for ti, di in zip(t, df)
    ], dtype="float64")


@F.pandas_udf(DoubleType())
def t_critical_975(df: pd.Series) -> pd.Series:
    """The 97.5% Student-t quantile per row (the 95% interval half-width in s.e.)."""
    return pd.Series([
        None if pd.isna(di) else _none_if_nan(t_quantile(0.975, float(di))) for di in df
    ], dtype="float64")
