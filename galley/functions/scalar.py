"""Scalar column helpers, all JVM-side expressions (no Python per row)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,4)"


def money(value) -> Column:
    """A decimal(38,4) literal from a number or numeric text, without passing through float."""
    if value is None:
        return F.lit(None).cast(MONEY)
    return F.lit(Decimal(str(value))).cast(MONEY)


def round_half_away(col: Column, places: int = 0) -> Column:
    """Round halves away from zero (2.5 -> 3, -2.5 -> -3); Spark's ``round`` does this."""
    return F.round(col, places)


def winsorize(value: Column, up_bound: Column, low_bound: Column) -> Column:
    """Clamp ``value`` to fixed bounds, testing the upper bound first.

    A null value stays null and a null bound is ignored.  With inverted bounds
    a value above ``up_bound`` becomes ``up_bound`` because that test runs
    first.  ``greatest(least(...))`` is avoided: it would turn a null value
    into a bound.
    """
    return (
        F.when(value.isNull(), value)
        .when(up_bound.isNotNull() & (value > up_bound), up_bound)
        .when(low_bound.isNotNull() & (value < low_bound), low_bound)
        .otherwise(value)
    )


def add_days(ts: Column, days: int) -> Column:
    """Shift a timestamp by whole days of 24 hours, keeping the time of day."""
    return F.timestamp_add("DAY", F.lit(int(days)), ts)



def ntz(value) -> Column:
    """A zone-less timestamp literal from a Python ``datetime``.

    The literal is built from text, so neither the Python process's time
    zone nor the session's shifts it (a ``datetime`` passed to ``lit`` is
    read as a zoned timestamp).
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
