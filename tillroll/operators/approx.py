"""Approximate distinct counts with mergeable HyperLogLog sketches.

``hll_sketch_agg`` keeps exact hash lists while a group is small and
switches to a fixed-size sketch as it grows, so small groups are counted
exactly and large ones within about 1% (log2 of 2^14 buckets).  Sketches
merge map-side and across groups, so the shuffle carries one small sketch per
group per task instead of every distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import exact_sum

SKETCH_LG_K = 14


def approx_distinct(col: str, lg_k: int = SKETCH_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_distinct_customers_by_month(silver: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per month of sale lines: exact line count, approximate customers and orders."""
    return (silver.where(~F.col("is_return") & F.col("invoice_ts").isNotNull())
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 approx_distinct("customer_id", lg_k).alias("approx_customers"),
                 approx_distinct("invoice_id", lg_k).alias("approx_orders"))
            .orderBy("year", "month"))


def approx_distinct_by_country(gold: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per country of sale lines: exact revenue, approximate customers and orders."""
    return (gold.where(~F.col("is_return"))
            .groupBy("country")
            .agg(exact_sum("revenue").alias("revenue"),
                 approx_distinct("customer_id", lg_k).alias("approx_customers"),
                 approx_distinct("invoice_id", lg_k).alias("approx_orders"))
            .orderBy(F.col("revenue").desc(), "country"))
