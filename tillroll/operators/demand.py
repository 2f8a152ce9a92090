"""How many units of each product will sell next month.

The history of a product is a row with its units per month.  Months are first
freed of the season, which all products share: how far a calendar month stands out
from the year around it, as far as the years agree.  Several simple forecasts
are then read off each history, means and medians of the latest months.  All are
tried on months already known, and the one with the smallest errors over all
products makes the forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored

# Latest months that a forecast looks at, and whether it takes their median or their mean.
FORECASTS = [(1, False), (3, False), (6, False), (12, False), (3, True), (6, True), (12, True), (24, True)]
TESTED_MONTHS = 6
LEAST_SEASON = 0.05  # keeps months without sales from making a season of their own


def product_demand_forecast(gold: DataFrame, year: int | None = None, month: int | None = None) -> DataFrame:
    """Per stock code with a sale before the month: ``forecast_units`` for it, and ``actual_units`` sold in it.

    The month is by default the latest with a sale.  Only earlier lines are learned
    from.  Months without sales count as 0 from a product's first sale on, so a new
    product is judged by the months it has been on sale.
    """
    sales = gold.where("NOT is_return AND invoice_ts IS NOT NULL AND stock_code IS NOT NULL")
    monthly = stored(sales.groupBy("stock_code", (F.col("year") * 12 + F.col("month") - 1).alias("m")).agg(
        F.sum("quantity").cast("bigint").alias("units")), "monthly_units")
    target = monthly.agg(F.max("m")).first()[0] if year is None or month is None else year * 12 + month - 1
    target = target or 0

    past = monthly.where(F.col("m") < target)
    totals = past.groupBy("m").agg(F.sum("units").alias("units")).collect()  # one row a month
    season = F.create_map(*[F.lit(x) for pair in seasons({r["m"]: float(r["units"]) for r in totals}).items() for x in pair])
    history = stored(past.withColumn("units", F.col("units") / F.element_at(season, F.col("m") % 12)).groupBy("stock_code").agg(
        F.map_from_entries(F.collect_list(F.struct("m", "units"))).alias("sold"), F.min("m").alias("first")), "histories")

    tests = history.withColumn("at", F.explode(F.array(*[F.lit(target - k) for k in range(1, TESTED_MONTHS + 1)]))).where("at > first")
    errors = tests.agg(*[F.sum(F.abs(_level(F.col("at"), *f) - _sold(F.col("at")))) for f in FORECASTS]).first()
    best = min(range(len(FORECASTS)), key=lambda i: errors[i] or 0.0)
    sold = monthly.where(F.col("m") == target).select("stock_code", F.col("units").alias("actual_units"))
    return history.join(sold, "stock_code", "left").select(
        "stock_code", (_level(F.lit(target), *FORECASTS[best]) * F.element_at(season, F.lit(target % 12))).alias("forecast_units"),
        F.coalesce("actual_units", F.lit(0)).alias("actual_units"))


def seasons(totals: dict[int, float]) -> dict[int, float]:
    """For each calendar month (0 to 11), its units as a multiple of a usual month's.

    Every month is compared with the mean of the year around it.  Of several years the
    ratio nearest to 1 counts, and 1 if they disagree on the direction or if there is only one.
    """
    ratios: dict[int, list[float]] = {k: [] for k in range(12)}
    if totals and max(totals) - min(totals) >= 11:
        for m, units in totals.items():
            start = min(max(m - 6, min(totals)), max(totals) - 11)
            mean = sum(totals.get(k, 0.0) for k in range(start, start + 12)) / 12
            ratios[m % 12].append(units / mean)
    return {k: (min(r) if min(r) > 1 else max(min(max(r), 1.0), LEAST_SEASON)) if len(r) > 1 else 1.0 for k, r in ratios.items()}


def _sold(month: Column) -> Column:
    return F.coalesce(F.try_element_at("sold", month.cast("int")), F.lit(0.0))


def _level(at: Column, span: int, median: bool) -> Column:
    """Units of a usual month, from up to ``span`` months before ``at``."""
    months = F.sequence(F.greatest(at - span, F.col("first")), at - 1)
    units = F.array_sort(F.transform(months, _sold))
    size = F.size(units)
    if median:
        return (F.element_at(units, ((size + 1) / 2).cast("int")) + F.element_at(units, (size / 2 + 1).cast("int"))) / 2
    return F.aggregate(units, F.lit(0.0), lambda total, x: total + x) / size
