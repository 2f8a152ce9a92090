"""Reusable column expressions; all are built-in Spark expressions (JVM side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# How invoice times are written in the raw lines: month and day without
# leading zeros, two-digit year (20yy), 24-hour clock.
INVOICE_TIME_FORMAT = "M/d/yy H:mm"


def parse_invoice_ts(col: Column | str, fmt: str = INVOICE_TIME_FORMAT) -> Column:
    """Text to timestamp; text that does not fit or names an impossible time is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(fmt))


def round_half_up(col: Column, places: int = 2) -> Column:
    """Round half away from zero on the decimal value of ``col``."""
    return F.round(col, places)


def safe_ratio_percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as a double, NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)


def distinct_count_with_null(col: str) -> Column:
    """Distinct values of ``col`` counting NULL as one more value when present."""
    return F.count_distinct(F.col(col)) + F.max(F.col(col).isNull().cast("int"))


def first_by_earliest(ts: str, tie_cols: list[str], value_cols: list[str]) -> Column:
    """Aggregate picking ``value_cols`` from the row with the earliest ``ts``.

    NULL times sort last; ties go to the smallest ``tie_cols`` in order.  The
    minimum of one struct is a plain, mergeable aggregate, so it combines
    map-side like ``min`` and needs no ordering of the group.
    """
    fields = [F.col(ts).isNull().alias("_ts_null"), F.col(ts).alias("_ts")]
    fields += [F.col(c).alias(f"_tie_{i}") for i, c in enumerate(tie_cols)]
    fields += [F.col(c) for c in value_cols]
    return F.min(F.struct(*fields))


def exact_sum(col: Column | str) -> Column:
    """Sum of money amounts that does not depend on row order or partitioning.

    Amounts are summed as decimals (six places, enough for prices in pence
    times quantities) and the total is returned as a double, so the same
    lines give the same total however they are split over tasks, and ties
    in rankings by revenue stay ties.  The width leaves room for totals that
    are summed again.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(28,6)")).cast("double")


def exact_mean(col: Column | str) -> Column:
    """Mean over the non-null values that does not depend on row order either."""
    return F.try_divide(exact_sum(col), F.count(col))
