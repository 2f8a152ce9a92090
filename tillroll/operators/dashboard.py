"""Dashboard figures and mart reports over invoice headers and the two dimensions.

Revenue from invoice headers is net of returns; from the customer and
product dimensions it is gross.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import exact_sum, round_half_up


def basket_by_country(invoices: DataFrame, n: int = 10) -> DataFrame:
    """Per country: mean lines and mean net value per invoice, invoice count; top ``n`` by value."""
    return (invoices.groupBy("country")
            .agg(F.avg("total_items").alias("avg_items"),
                 F.avg("total_revenue").alias("avg_value"),
                 F.count(F.lit(1)).alias("orders"))
            .orderBy(F.col("avg_value").desc(), F.col("country").asc())
            .limit(n))


def segment_summary(customers: DataFrame) -> DataFrame:
    """Per value segment: customers, mean revenue, mean frequency, revenue."""
    return (customers.groupBy("customer_segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg("total_revenue").alias("avg_revenue"),
                 F.avg("frequency").alias("avg_frequency"),
                 exact_sum("total_revenue").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc(), F.col("customer_segment")))


def product_revenue_leaders(products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue in the product dimension."""
    return (products.orderBy(F.col("total_revenue").desc(), F.col("stock_code"), F.col("description"))
            .limit(n)
            .select("stock_code", "description", "total_revenue", "total_quantity_sold", "popularity_rank"))


def peak_hours(invoices: DataFrame) -> DataFrame:
    """Per hour of day: invoices, net revenue, mean invoice value; NULL hour last."""
    return (invoices.groupBy("hour")
            .agg(F.count(F.lit(1)).alias("orders"),
                 exact_sum("total_revenue").alias("revenue"),
                 F.avg("total_revenue").alias("avg_invoice_value"))
            .orderBy(F.col("hour").asc_nulls_last()))


def retention_metrics(customers: DataFrame) -> DataFrame:
    """One row: customers, one-time and repeat buyers, repeat percent, mean orders and revenue."""
    return (customers.agg(
                F.count(F.lit(1)).alias("total_customers"),
                F.count_if(F.col("frequency") == 1).alias("one_time"),
                F.count_if(F.col("frequency") > 1).alias("repeat"),
                F.avg("frequency").alias("avg_orders"),
                F.avg("total_revenue").alias("avg_revenue"))
            .select("total_customers", "one_time", "repeat",
                    round_half_up(F.try_divide(F.col("repeat").cast("double"),
                                               F.col("total_customers").cast("double")) * 100.0, 2)
                    .alias("repeat_percent"),
                    "avg_orders", "avg_revenue"))


def kpis(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Headline figures: orders, active customers, net revenue, mean invoice value (0 when empty).

    Both inputs reduce to one row each; the customer count rides along as a
    scalar subquery, so no join is planned.
    """
    active = customers.agg(F.count(F.lit(1)).alias("n")).scalar()
    return invoices.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.lit(active).cast("bigint").alias("active_customers"),
        F.coalesce(round_half_up(exact_sum("total_revenue"), 2), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(round_half_up(F.avg("total_revenue"), 2), F.lit(0.0)).alias("avg_invoice_value"),
    )


def country_invoice_share(invoices: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` countries by invoices, each with its percent of those ``n`` countries' invoices.

    The window runs over the ``n`` rows left after the top-k only.
    """
    top = (invoices.groupBy("country").agg(F.count(F.lit(1)).alias("invoices"))
           .orderBy(F.col("invoices").desc(), F.col("country").asc()).limit(n))
    total = F.sum("invoices").over(Window.partitionBy())
    return (top.withColumn("percent", round_half_up(F.col("invoices") * 100.0 / total, 2))
               .orderBy(F.col("invoices").desc(), F.col("country").asc()))


def best_sellers(products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most units sold, ranked 1 to ``n``."""
    top = (products.orderBy(F.col("total_quantity_sold").desc(), F.col("stock_code"), F.col("description"))
           .limit(n))
    w = Window.partitionBy().orderBy(F.col("total_quantity_sold").desc(), F.col("stock_code"), F.col("description"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "stock_code", "description", "total_quantity_sold")


def monthly_invoice_revenue(invoices: DataFrame) -> DataFrame:
    """Per month: invoices and net revenue; invoices without a time are left out."""
    return (invoices.where(F.col("year").isNotNull())
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("invoices"), exact_sum("total_revenue").alias("revenue"))
            .orderBy("year", "month"))


def monthly_country_revenue(invoices: DataFrame) -> DataFrame:
    """Per month and country: invoices, distinct customers, net revenue."""
    return (invoices.where(F.col("year").isNotNull())
            .groupBy("year", "month", "country")
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.count_distinct("customer_id").alias("customers"),
                 exact_sum("total_revenue").alias("revenue"))
            .orderBy("year", "month", F.col("revenue").desc(), "country"))


def segment_by_country(customers: DataFrame) -> DataFrame:
    """Per (country, segment): customers, revenue, mean frequency."""
    return (customers.groupBy("country", "customer_segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 exact_sum("total_revenue").alias("revenue"),
                 F.avg("frequency").alias("avg_frequency"))
            .orderBy("country", "customer_segment"))
