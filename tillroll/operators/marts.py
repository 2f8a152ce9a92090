"""Marts: invoice documents, the customer dimension with RFM scores, the product dimension.

Each mart is one grouped aggregate over gold lines.  Header fields come from
the earliest line of the group through the minimum of one struct, which
combines map-side like any ``min``; nothing depends on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import exact_mean, exact_sum, first_by_earliest
from tillroll.operators.ranking import global_row_number, global_tiles
from tillroll.schema import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_INVOICES, INVOICE_HEADER, conform
from tillroll.session import stored

HEADER_FIELDS = ["customer_id", "country", "invoice_ts", "year", "month", "hour", "day_name"]
LINE_ITEM_FIELDS = ["stock_code", "description", "quantity", "price", "revenue", "is_return"]
SEGMENT_HIGH = 4
SEGMENT_MEDIUM = 3


def _header_aggregates() -> list:
    return [
        first_by_earliest("invoice_ts", ["customer_id", "country"], HEADER_FIELDS).alias("_first"),
        F.count(F.lit(1)).alias("total_items"),
        exact_sum("revenue").alias("total_revenue"),
        F.bool_or("is_return").alias("has_returns"),
    ]


def _header_columns() -> list:
    return [
        F.col("invoice_id"),
        F.col("_first.customer_id").alias("customer_id"),
        F.col("_first.country").alias("country"),
        F.col("_first.invoice_ts").alias("invoice_date"),
        F.col("_first.year").alias("year"),
        F.col("_first.month").alias("month"),
        F.col("_first.hour").alias("hour"),
        F.col("_first.day_name").alias("day_name"),
        F.col("total_items"),
        F.col("total_revenue"),
        F.col("has_returns"),
    ]


def invoice_headers(gold: DataFrame) -> DataFrame:
    """One header row per invoice: fields of its earliest line, line count, net revenue."""
    out = gold.groupBy("invoice_id").agg(*_header_aggregates()).select(*_header_columns())
    return conform(out, INVOICE_HEADER)


def fact_invoices(gold: DataFrame) -> DataFrame:
    """Invoice documents: the header plus every line as a sorted ``line_items`` array.

    Header and lines come out of the same aggregate, so there is no join
    back; the array of one invoice is bounded by that invoice's lines.
    """
    item = F.struct(*[F.col(c) for c in LINE_ITEM_FIELDS])
    out = (gold.repartition("invoice_id").groupBy("invoice_id")  # lists made before the shuffle would save nothing
               .agg(*_header_aggregates(), F.sort_array(F.collect_list(item)).alias("line_items"))
               .select(*_header_columns(), "line_items"))
    return conform(out, FACT_INVOICES)


def customer_metrics(gold: DataFrame) -> DataFrame:
    """Per customer over sale lines: frequency, units, revenue, basket means, first/last purchase.

    ``recency_days`` counts calendar days from the customer's last purchase
    to the latest purchase among all sale lines, a scalar computed once and
    shipped to every task as a subquery result.
    """
    sales = gold.where(~F.col("is_return"))
    latest = sales.agg(F.max("invoice_ts").alias("latest"))
    per_customer = sales.groupBy("customer_id").agg(
        first_by_earliest("invoice_ts", ["customer_id", "country"], ["country"]).alias("_first"),
        F.count_distinct("invoice_id").alias("frequency"),
        F.sum("quantity").cast("bigint").alias("total_items_purchased"),
        exact_sum("revenue").alias("total_revenue"),
        exact_mean("revenue").alias("average_basket_value"),
        exact_mean("quantity").alias("average_basket_size"),
        F.min("invoice_ts").alias("first_purchase_date"),
        F.max("invoice_ts").alias("last_purchase_date"),
    )
    return per_customer.select(
        "customer_id",
        F.col("_first.country").alias("country"),
        "frequency", "total_items_purchased", "total_revenue",
        "average_basket_value", "average_basket_size",
        "first_purchase_date", "last_purchase_date",
        F.datediff(F.to_date(latest.scalar()), F.to_date("last_purchase_date")).alias("recency_days"),
        F.col("total_revenue").alias("monetary"),
    )


def rfm_scores(metrics: DataFrame, tiles: int = 5, best_is_high: bool = True) -> DataFrame:
    """Recency, frequency and monetary tiles, the combined score and the segment.

    Customers are ordered by recency ascending (NULL last), frequency
    descending and monetary descending, each tie broken by customer id, and
    split into ``tiles`` even tiles (tile 1 = best).  With ``best_is_high``
    each score is ``tiles + 1 - tile`` so the best customers score highest;
    otherwise the score is the tile itself, as the segment rule was first
    written (which labels the weakest customers "High Value").
    """
    base = stored(metrics, "customer_metrics")
    cid = F.col("customer_id").asc()
    r = global_tiles(base, [F.col("recency_days").asc_nulls_last(), cid], tiles, "_r_tile")
    f = global_tiles(base.select("customer_id", "frequency"),
                     [F.col("frequency").desc_nulls_last(), cid], tiles, "_f_tile")
    m = global_tiles(base.select("customer_id", "monetary"),
                     [F.col("monetary").desc_nulls_last(), cid], tiles, "_m_tile")
    out = (r.join(f.select("customer_id", "_f_tile"), "customer_id")
            .join(m.select("customer_id", "_m_tile"), "customer_id"))
    score = (lambda t: F.lit(tiles + 1) - F.col(t)) if best_is_high else (lambda t: F.col(t))
    total = score("_r_tile") + score("_f_tile") + score("_m_tile")
    return out.withColumn("rfm_score", F.floor(total / 3).cast("int")).drop("_r_tile", "_f_tile", "_m_tile")


def segment_of(score_col: str = "rfm_score"):
    return (F.when(F.col(score_col) >= SEGMENT_HIGH, F.lit("High Value"))
             .when(F.col(score_col) >= SEGMENT_MEDIUM, F.lit("Medium Value"))
             .otherwise(F.lit("Low Value")))


def dim_customers(gold: DataFrame, best_is_high: bool = True, tiles: int = 5) -> DataFrame:
    """The customer dimension: metrics, RFM score and value segment (13 columns)."""
    scored = rfm_scores(customer_metrics(gold), tiles=tiles, best_is_high=best_is_high)
    return conform(scored.withColumn("customer_segment", segment_of()), DIM_CUSTOMERS)


def product_metrics(gold: DataFrame) -> DataFrame:
    """Per (stock_code, description) over sale lines: units, revenue, orders, price, countries."""
    sales = gold.where(~F.col("is_return"))
    money = {c: F.sum(F.col(c).cast("decimal(28,6)")).alias(c) for c in ("revenue", "price")}
    by_country = sales.groupBy("stock_code", "description", "country").agg(
        F.sum("quantity").alias("quantity"), *money.values(), F.count("price").alias("priced"))
    products = stored(by_country.groupBy("stock_code", "description").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity_sold"), F.sum("revenue").cast("double").alias("total_revenue"),
        F.try_divide(F.sum("price").cast("double"), F.sum("priced")).alias("average_price"),
        F.sort_array(F.collect_set("country")).alias("countries_sold")).withColumn("_product", F.monotonically_increasing_id()), "products")

    # Orders are told apart by a product's number; its texts would be most of what is shuffled.
    names = products.select(F.col("stock_code").alias("_code"), F.col("description").alias("_text"), "_product")
    same = F.col("stock_code").eqNullSafe(F.col("_code")) & F.col("description").eqNullSafe(F.col("_text"))
    orders = (sales.join(names, same).select("_product", "invoice_id").repartition("invoice_id").distinct()
              .groupBy("_product").agg(F.count("invoice_id").alias("total_orders")))
    return products.join(orders, "_product").select(
        "stock_code", "description", "total_quantity_sold", "total_revenue", "total_orders", "average_price",
        "countries_sold", F.size("countries_sold").alias("country_count"))


def product_returns(gold: DataFrame) -> DataFrame:
    """Units returned per stock code, any description."""
    return (gold.where(F.col("is_return"))
                .groupBy("stock_code")
                .agg(F.sum(F.abs(F.col("quantity"))).cast("bigint").alias("total_returns")))


def dim_products(gold: DataFrame) -> DataFrame:
    """The product dimension: sales, returns of the code, return rate, reach and rank.

    ``total_returns`` belongs to the stock code and repeats on each of its
    descriptions; products with only return lines are absent.
    """
    sold = product_metrics(gold)
    returns = product_returns(gold)
    joined = (sold.join(returns, "stock_code", "left")
                  .withColumn("total_returns", F.coalesce(F.col("total_returns"), F.lit(0).cast("bigint"))))
    joined = joined.withColumn(
        "return_rate",
        F.try_divide(F.col("total_returns").cast("double"),
                     (F.col("total_quantity_sold") + F.col("total_returns")).cast("double")) * 100.0)
    ranked = global_row_number(
        joined, [F.col("total_quantity_sold").desc(), F.col("stock_code").asc(), F.col("description").asc()],
        name="popularity_rank")
    return conform(ranked, DIM_PRODUCTS)
