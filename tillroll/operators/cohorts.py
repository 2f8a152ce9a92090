"""Customer behaviour over time: first-purchase cohorts and month-end RFM snapshots.

Both are built on one small row per (customer, month) with activity, so a
customer with many lines costs no more than one with few, and every window
is partitioned by customer over at most one row per calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import exact_sum

from tillroll.operators.marts import segment_of
from tillroll.operators.ranking import global_tiles
from tillroll.session import stored


def _month_index(year: str = "year", month: str = "month"):
    return F.col(year) * 12 + F.col(month) - 1


def _dated_sales(gold: DataFrame) -> DataFrame:
    return (gold.where(~F.col("is_return") & F.col("invoice_ts").isNotNull())
                .withColumn("_m", _month_index()))


def repeat_purchase_cohorts(gold: DataFrame) -> DataFrame:
    """Per first-purchase month and months since: cohort size, active customers, retention percent."""
    active = _dated_sales(gold).select("customer_id", "_m").distinct()
    first = active.groupBy("customer_id").agg(F.min("_m").alias("_c"))
    per_cell = (active.join(first, "customer_id")
                      .groupBy("_c", (F.col("_m") - F.col("_c")).alias("months_since"))
                      .agg(F.count(F.lit(1)).alias("active_customers")))
    sizes = first.groupBy("_c").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (per_cell.join(sizes, "_c")
            .select((F.floor(F.col("_c") / 12)).cast("int").alias("cohort_year"),
                    (F.col("_c") % 12 + 1).cast("int").alias("cohort_month"),
                    F.col("months_since").cast("int").alias("months_since"),
                    F.col("cohort_size"), F.col("active_customers"),
                    (F.col("active_customers") * 100.0 / F.col("cohort_size")).alias("retention_percent"))
            .orderBy("cohort_year", "cohort_month", "months_since"))


def monthly_rfm_snapshots(gold: DataFrame, tiles: int = 5, best_is_high: bool = True) -> DataFrame:
    """RFM scores and segments as of each month end, for every customer who had bought by then.

    The snapshot for month S uses only sale lines dated before the first
    instant of S + 1: frequency counts invoices first seen by then, monetary
    sums revenue by then, recency runs from the customer's last purchase by
    then to the latest purchase by then.  Running totals are windows over
    each customer's months; tiles are ranked within each snapshot month.
    """
    sales = _dated_sales(gold)
    invoice_first = (sales.groupBy("customer_id", "invoice_id").agg(F.min("_m").alias("_m"))
                          .groupBy("customer_id", "_m").agg(F.count(F.lit(1)).alias("_new_invoices")))
    per_month = (sales.groupBy("customer_id", "_m")
                      .agg(exact_sum("revenue").alias("_revenue"), F.max("invoice_ts").alias("_last")))
    activity = per_month.join(invoice_first, ["customer_id", "_m"], "full")
    months = sales.groupBy("_m").agg(F.max("invoice_ts").alias("_month_latest"))
    month_w = Window.partitionBy().orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
    # One row per calendar month present: bounded by the span of the data in months.
    months = F.broadcast(months.withColumn("_ref", F.max("_month_latest").over(month_w))
                               .select(F.col("_m").alias("_s"), "_ref"))
    last_month = months.agg(F.max("_s")).scalar()
    starts = activity.groupBy("customer_id").agg(F.min("_m").alias("_first"))
    grid = (starts.select("customer_id", F.explode(F.sequence(F.col("_first"), last_month)).alias("_s"))
                  .join(months, "_s"))
    cust_w = Window.partitionBy("customer_id").orderBy("_s").rowsBetween(Window.unboundedPreceding, 0)
    filled = (grid.join(activity.withColumnRenamed("_m", "_s"), ["customer_id", "_s"], "left")
                  .withColumn("frequency", F.sum(F.coalesce("_new_invoices", F.lit(0))).over(cust_w).cast("bigint"))
                  .withColumn("monetary", F.sum(F.col("_revenue").cast("decimal(28,6)")).over(cust_w).cast("double"))
                  .withColumn("_last_by_then", F.max("_last").over(cust_w))
                  .withColumn("recency_days", F.datediff(F.to_date("_ref"), F.to_date("_last_by_then")))
                  .select("_s", "customer_id", "frequency", "monetary", "recency_days"))
    base = stored(filled, "customer_months")
    cid = F.col("customer_id").asc()
    r = global_tiles(base, [F.col("recency_days").asc_nulls_last(), cid], tiles, "_r", partition_by=["_s"])
    f = global_tiles(base.select("_s", "customer_id", "frequency"),
                     [F.col("frequency").desc_nulls_last(), cid], tiles, "_f", partition_by=["_s"])
    m = global_tiles(base.select("_s", "customer_id", "monetary"),
                     [F.col("monetary").desc_nulls_last(), cid], tiles, "_mt", partition_by=["_s"])
    scored = (r.join(f.select("_s", "customer_id", "_f"), ["_s", "customer_id"])
               .join(m.select("_s", "customer_id", "_mt"), ["_s", "customer_id"]))
    score = (lambda t: F.lit(tiles + 1) - F.col(t)) if best_is_high else (lambda t: F.col(t))
    scored = scored.withColumn("rfm_score", F.floor((score("_r") + score("_f") + score("_mt")) / 3).cast("int"))
    return scored.select(
        F.floor(F.col("_s") / 12).cast("int").alias("snapshot_year"),
        (F.col("_s") % 12 + 1).cast("int").alias("snapshot_month"),
        "customer_id", "frequency", "monetary", F.col("recency_days").cast("int").alias("recency_days"),
        "rfm_score", segment_of().alias("customer_segment"))


def segment_migration(snapshots: DataFrame) -> DataFrame:
    """Customers moving between value segments from one month-end snapshot to the next.

    ``snapshots`` is the output of :func:`monthly_rfm_snapshots`.  For each
    snapshot month and each customer in it, ``from_segment`` is the
    customer's segment in the previous snapshot month (NULL in the
    customer's first snapshot); one row per (month, from, to) with the
    number of customers.  The window runs per customer over at most one row
    per month.
    """
    w = Window.partitionBy("customer_id").orderBy("snapshot_year", "snapshot_month")
    moved = snapshots.withColumn("from_segment", F.lag("customer_segment").over(w))
    return (moved.groupBy("snapshot_year", "snapshot_month", "from_segment",
                          F.col("customer_segment").alias("to_segment"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("snapshot_year", "snapshot_month", F.col("from_segment").asc_nulls_first(), "to_segment"))
