"""Null-safe ratio expressions for measures.

A ratio with a missing or zero denominator is NULL, never an error and never
infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator, NULL when the denominator is NULL or 0."""
    den = _col(denominator)
    return F.when(den != 0, _col(numerator).cast("double") / den.cast("double"))


def relative_change(current: Column | str, reference: Column | str) -> Column:
    """(current - reference) / reference as a fraction; NULL when either side is
    NULL or the reference is 0."""
    return safe_ratio(_col(current) - _col(reference), reference)


def share(part: Column | str, whole: Column | str) -> Column:
    """part / whole, NULL (blank, not 0) when the part is 0 or the whole is 0."""
    p = _col(part)
    return F.when(p != 0, safe_ratio(p, whole))
