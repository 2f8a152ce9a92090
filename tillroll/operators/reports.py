"""Reports over gold lines: grouped aggregates, sorts and top-k.

Sale-only reports exclude return lines, so their revenue is gross.  The
"average line revenue" columns are means per line.  Every top-k sorts by a
total order (the group key breaks ties) right before the limit, which Spark
runs as a distributed per-task top-k followed by a small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import exact_sum, round_half_up
from tillroll.session import stored


def _sales(gold: DataFrame) -> DataFrame:
    return gold.where(~F.col("is_return"))


def monthly_revenue_trend(gold: DataFrame) -> DataFrame:
    """Per month: distinct orders, gross revenue, mean line revenue, units; by time."""
    return (_sales(gold).where(F.col("invoice_ts").isNotNull())
            .groupBy("year", "month", "month_name")
            .agg(F.count_distinct("invoice_id").alias("orders"),
                 exact_sum("revenue").alias("revenue"),
                 F.avg("revenue").alias("avg_line_revenue"),
                 F.sum("quantity").cast("bigint").alias("units"))
            .orderBy("year", "month"))


def top_customers(gold: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (customer, country) groups with the highest gross spend."""
    return (_sales(gold).groupBy("customer_id", "country")
            .agg(F.count_distinct("invoice_id").alias("orders"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 exact_sum("revenue").alias("spend"),
                 F.avg("revenue").alias("avg_line_revenue"),
                 F.max("invoice_ts").alias("last_purchase"))
            .orderBy(F.col("spend").desc(), F.col("customer_id").asc(), F.col("country").asc())
            .limit(n))


def top_products_by_revenue(gold: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest gross revenue, with customer and country reach."""
    sales = _sales(gold)
    top = stored(sales.groupBy("stock_code", "description")
                 .agg(F.sum("quantity").cast("bigint").alias("units"),
                      exact_sum("revenue").alias("revenue"),
                      F.avg("price").alias("avg_price"))
                 .orderBy(F.col("revenue").desc(), F.col("stock_code").asc(), F.col("description").asc())
                 .limit(n), "top_products")
    # Only the products of the report have their customers and countries told apart.
    named = F.broadcast(top.select(F.struct("stock_code", "description").alias("product")))
    reach = (sales.select(F.struct("stock_code", "description").alias("product"), "customer_id", "country").join(named, "product")
             .groupBy("product").agg(F.count_distinct("customer_id").alias("customers"), F.count_distinct("country").alias("countries")))
    return (top.withColumn("product", F.struct("stock_code", "description")).join(reach, "product")
            .select("stock_code", "description", "units", "revenue", "avg_price", "customers", "countries")
            .orderBy(F.col("revenue").desc(), F.col("stock_code").asc(), F.col("description").asc()))


def sales_by_country(gold: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` countries with the highest gross revenue."""
    return (_sales(gold).groupBy("country")
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count_distinct("invoice_id").alias("orders"),
                 exact_sum("revenue").alias("revenue"),
                 F.avg("revenue").alias("avg_line_revenue"),
                 F.sum("quantity").cast("bigint").alias("units"))
            .orderBy(F.col("revenue").desc(), F.col("country").asc())
            .limit(n))


def return_rate_by_product(gold: DataFrame, min_sold: int = 10, n: int = 15) -> DataFrame:
    """Products sold more than ``min_sold`` units with the highest share of units returned."""
    zero = F.lit(0).cast("bigint")
    per_product = (gold.groupBy("stock_code", "description")
                   .agg(F.coalesce(F.sum(F.when(~F.col("is_return"), F.col("quantity"))).cast("bigint"), zero)
                         .alias("sold"),
                        F.coalesce(F.sum(F.when(F.col("is_return"), F.abs(F.col("quantity")))).cast("bigint"), zero)
                         .alias("returned")))
    return (per_product.where(F.col("sold") > min_sold)
            .withColumn("return_rate", round_half_up(
                F.col("returned").cast("double") * 100.0 / (F.col("sold") + F.col("returned")).cast("double"), 2))
            .orderBy(F.col("return_rate").desc(), F.col("stock_code").asc(), F.col("description").asc())
            .limit(n))


def revenue_by_region(enriched: DataFrame) -> DataFrame:
    """Gross sales per sales region of lines enriched with the country lookup.

    Lines whose country has no lookup row form the NULL region.
    """
    return (_sales(enriched).groupBy("region")
            .agg(F.count_distinct("country").alias("countries"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.count_distinct("invoice_id").alias("orders"),
                 exact_sum("revenue").alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("units"))
            .orderBy(F.col("revenue").desc(), F.col("region").asc_nulls_last()))


def top_products_per_country(gold: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by units within each country.

    Products are summed per country first; the per-country ranking then runs
    on those sums, and the ``rank <= k`` filter lets Spark keep only ``k``
    rows per country inside each task before the shuffle, so the country
    holding most lines sends no more than any other.
    """
    per = (_sales(gold).groupBy("country", "stock_code", "description")
           .agg(F.sum("quantity").cast("bigint").alias("units"),
                exact_sum("revenue").alias("revenue")))
    w = Window.partitionBy("country").orderBy(F.col("units").desc(), F.col("stock_code"), F.col("description"))
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
               .select("country", "rank", "stock_code", "description", "units", "revenue"))
