"""Taxi fare study against reference SQL; p values against numeric integration."""

from __future__ import annotations

import math

import numpy as np
import pytest

from kestrel.functions.tdist import t_two_sided_p


def _integrated_p(t: float, dof: float) -> float:
    x = np.linspace(abs(t), abs(t) + 400.0, 2_000_001)
    logc = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - 0.5 * math.log(dof * math.pi)
    pdf = np.exp(logc - (dof + 1) / 2 * np.log1p(x * x / dof))
    return 2.0 * float(np.sum((pdf[1:] + pdf[:-1]) / 2 * np.diff(x)))


@pytest.mark.parametrize("t,dof", [(2.0, 10.0), (1.0, 8.0), (0.3, 3.5), (3.0, 5.0), (1.7, 250.0)])
def test_p_value_against_integration(t, dof):
    assert math.isclose(t_two_sided_p(t, dof), _integrated_p(t, dof), rel_tol=1e-5)


def test_cauchy_case_exact():
    assert math.isclose(t_two_sided_p(1.0, 1.0), 0.5, rel_tol=1e-12)
