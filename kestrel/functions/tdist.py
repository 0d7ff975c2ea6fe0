"""Student's t tail probability.

The p value of a t test is a function of two numbers (t, degrees of
freedom); it is evaluated by a vectorised pandas UDF on the rows that carry
them, using the regularised incomplete beta function
``P(|T| > t) = I_{dof/(dof+t^2)}(dof/2, 1/2)``, computed by Lentz's continued
fraction.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.types import DoubleType

_TINY = 1e-300
_EPS = 1e-15


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > _TINY else _TINY)
    h = d
    # The fraction converges within about the square root of the larger argument.
    for m in range(1, 1000 + 10 * math.isqrt(int(max(a, b)))):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > _TINY else _TINY)
        c = 1.0 + aa / c
        c = c if abs(c) > _TINY else _TINY
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            return h
    raise ArithmeticError(f"the incomplete beta function did not converge at {a}, {b}, {x}")


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _beta_continued_fraction(a, b, x) / a
    return 1.0 - math.exp(log_front) * _beta_continued_fraction(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """Two-sided tail probability of Student's t at |t| with ``dof`` degrees."""
    if t is None or dof is None or not np.isfinite(t) or not dof > 0:
        return float("nan") if t is not None and np.isnan(t) else None
    x = dof / (dof + t * t)
    return min(1.0, max(0.0, regularized_beta(dof / 2.0, 0.5, x)))


@F.pandas_udf(DoubleType())
def _t_p_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    out = [None if (pd.isna(a) or pd.isna(b)) else t_two_sided_p(float(a), float(b))
           for a, b in zip(t, dof)]
    return pd.Series(out, dtype="float64")


def t_p_value(t, dof) -> Column:
    """Column with the two-sided p value for columns ``t`` and ``dof``."""
    t = F.col(t) if isinstance(t, str) else t
    dof = F.col(dof) if isinstance(dof, str) else dof
    return _t_p_udf(t.cast("double"), dof.cast("double"))
