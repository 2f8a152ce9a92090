"""Invoices worth far more than what their customer usually buys.

A customer's invoices are summed per minute before they are put in order, so
one task orders at most the minutes that the data spans, however many invoices
its largest customer has.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import exact_sum, first_by_earliest

AMOUNT = "decimal(26,8)"  # room to multiply by a number of invoices without rounding


def unusual_invoices(gold: DataFrame, factor: float = 5, min_earlier: int = 5) -> DataFrame:
    """Invoices over ``factor`` times the mean of the customer's earlier ones, if there are ``min_earlier`` or more.

    Earlier means a smaller invoice time; invoices of the same minute don't count for
    each other.  Prices are compared by their decimal values, up to eight places.
    Invoices without a time take no part, nor do customers whose mean is not above 0.
    """
    amount = F.col("price").cast("decimal(20,8)") * F.col("quantity")
    invoices = gold.groupBy("invoice_id").agg(
        first_by_earliest("invoice_ts", ["customer_id", "country"], ["customer_id", "invoice_ts"]).alias("first"),
        exact_sum("revenue").alias("total_revenue"), F.sum(amount).cast(AMOUNT).alias("amount"),
    ).select("invoice_id", "first.customer_id", F.col("first.invoice_ts").alias("invoice_date"), "total_revenue", "amount"
             ).where("invoice_date IS NOT NULL AND customer_id IS NOT NULL")

    before = Window.partitionBy("customer_id").orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (invoices.groupBy("customer_id", "invoice_date").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
               .select("customer_id", "invoice_date", F.sum("n").over(before).alias("earlier_invoices"),
                       F.sum("amount").over(before).cast(AMOUNT).alias("earlier_amount"))
               .where((F.col("earlier_invoices") >= max(min_earlier, 1)) & (F.col("earlier_amount") > 0)))

    times = Fraction(str(factor))
    value = F.col("amount") * (F.col("earlier_invoices") * times.denominator).cast("decimal(11,0)")
    limit = F.col("earlier_amount") * F.lit(times.numerator).cast("decimal(11,0)")
    return (invoices.join(earlier, ["customer_id", "invoice_date"]).where(value > limit)
            .select("invoice_id", "customer_id", "invoice_date", "total_revenue", "earlier_invoices",
                    (F.col("earlier_amount").cast("double") / F.col("earlier_invoices")).alias("usual_revenue")))
