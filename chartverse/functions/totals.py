"""Overflow-safe sums of 64-bit counts."""

from __future__ import annotations


def exact_sum_sql(value: str) -> str:
    """Return SQL that sums ``value``, treating null as zero.

    The sum uses decimals, because whether a partial sum of 64-bit integers overflows depends on row order.
    """
    return f"sum(CAST(zeroifnull({value}) AS decimal(28)))"


def try_cast_long_sql(total: str) -> str:
    """Return SQL that casts an exact ``total`` to a 64-bit integer, or to null on overflow."""
    return f"try_cast({total} AS bigint)"
