"""Column helpers for whole-text work inside one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def present(values: Column, pick: Callable[[Column, Column], Column]) -> Column:
    """What ``pick(value, index)`` gives for the elements of an array, without nulls."""
    return F.filter(F.transform(values, pick), lambda x: x.isNotNull())
