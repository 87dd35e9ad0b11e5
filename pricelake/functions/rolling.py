"""Full-window rolling statistics over a per-symbol row order.

An n-row statistic uses the current row and the n-1 before it and is NULL
unless all n inputs are present; a bare Spark window aggregate would instead
use a partial window at the start of a series or across gaps.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The frame of the current row and the n-1 rows before it."""
    return w.rowsBetween(1 - n, 0)


def roll(agg: Callable[[Column], Column], x: Column, w: WindowSpec, n: int) -> Column:
    """agg(x) over the last n rows, only when all n values are non-null."""
    frame = trailing(w, n)
    return F.when(F.count(x).over(frame) == F.lit(n), agg(x).over(frame))


def roll_mean(x: Column, w: WindowSpec, n: int) -> Column:
    return roll(F.avg, x, w, n)


def roll_stddev(x: Column, w: WindowSpec, n: int) -> Column:
    """Sample standard deviation over a full n-row window."""
    return roll(F.stddev_samp, x, w, n)
