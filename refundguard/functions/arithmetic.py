"""Guarded ratios and elapsed-day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` with a zero denominator replaced by 1.

    A vendor paid nothing therefore gets its refunded amount as its rate; the
    ratio is unbounded on purpose.
    """
    num = numerator.cast("double")
    den = denominator.cast("double")
    return num / F.when(den == 0, F.lit(1.0)).otherwise(den)


def elapsed_days(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, floored (23 hours is 0, -1 hour is -1)."""
    micros = F.timestamp_diff("MICROSECOND", earlier, later)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def money(col: Column) -> Column:
    """Exact cent sums reported as doubles."""
    return col.cast("double")


_MILLION = 1_000_000


def with_amount_parts(rows: DataFrame, *amounts: str) -> DataFrame:
    """``rows`` ready for ``amount_sum``: each DECIMAL(18,2) amount also in whole
    millions and the rest. Both add up as machine integers, which takes a fraction
    of the time of sums too wide for them. Amounts of other types stay as they are."""
    split = {}
    for name in amounts:
        if rows.schema[name].dataType == T.DecimalType(18, 2):
            millions = F.expr(f"CAST({name} AS BIGINT) DIV {_MILLION}L")
            split[f"_{name}_millions"] = millions
            split[f"_{name}_rest"] = (F.col(name) - (millions * _MILLION).cast("decimal(18,2)")).cast("decimal(8,2)")
    return rows.withColumns(split) if split else rows


def amount_sum(rows: DataFrame, amount: str, flag: str | None = None) -> Column:
    """The exact sum of ``amount`` over ``rows``, made by ``with_amount_parts``, or
    over those with ``flag``; null if it has no value there."""
    inside = f" FILTER (WHERE {flag})" if flag else ""
    if f"_{amount}_millions" not in rows.columns:
        return F.expr(f"sum({amount}){inside}")
    millions, rest = (F.expr(f"sum(_{amount}_{part}){inside}") for part in ("millions", "rest"))
    return (millions.cast("decimal(20,0)") * _MILLION + rest).cast("decimal(28,2)")
