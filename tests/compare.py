"""Comparing a Spark result with an expected table as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalise(rows, digits: int = 6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, digits: int = 6, rel: float = 1e-9):
    """Equal multisets after rounding doubles to ``digits`` places; rows that
    differ only by float noise beyond the rounding are matched with ``rel``."""
    a, e = normalise(actual, digits), normalise(expected, digits)
    if a == e:
        return
    missing, extra = e - a, a - e
    # Second chance for values that straddle a rounding boundary.
    left = list(extra.elements())
    unmatched = []
    for row in missing.elements():
        for i, cand in enumerate(left):
            if len(cand) == len(row) and all(_close(x, y, rel) for x, y in zip(cand, row)):
                left.pop(i)
                break
        else:
            unmatched.append(row)
    assert not unmatched and not left, (
        f"rows differ: {len(unmatched)} expected rows not found, e.g. {unmatched[:5]}; "
        f"{len(left)} unexpected rows, e.g. {left[:5]}")


def _close(x, y, rel):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-6)
    return x == y
