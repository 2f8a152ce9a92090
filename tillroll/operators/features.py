"""Gold: line features for analysis, and the product popularity ranking.

Per-invoice basket size and per-customer spend are computed as grouped
aggregates (combined map-side) and put together with one row for every invoice
of a month.  The lines are shuffled only once, by month and invoice, and take
both values from the row of their invoice; they are never gathered by customer,
since one wholesale account may hold a tenth of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import exact_sum
from tillroll.operators.ranking import global_row_number
from tillroll.schema import GOLD_COLUMNS, SILVER_COLUMNS
from tillroll.session import stored
from tillroll.sources.layers import by_month

PRODUCT_KEY = ["stock_code", "description"]
INVOICE_KEY = ["year", "month", "invoice_id", "customer_id"]
PRODUCTS_SENT = 1_000_000  # the longest product list that is sent to every executor
DAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]

# Features that need nothing but their own line, as SQL; weekdays run from 1 (Sunday) to 7.
LINE_FEATURES = {
    "revenue": "CAST(quantity AS DOUBLE) * price",
    "hour": "hour(invoice_ts)",
    "day_of_week": "dayofweek(invoice_ts)",
    "day_name": f"elt(dayofweek(invoice_ts), {str(DAYS)[1:-1]})",
    "month_name": f"elt(month(invoice_ts), {str(MONTHS)[1:-1]})",
    "absolute_quantity": "abs(quantity)",
    "transaction_type": "CASE WHEN is_return THEN 'Return' ELSE 'Sale' END",
}


def line_features(silver: DataFrame) -> DataFrame:
    """Cleaned lines with every feature that can be read off the line itself."""
    return silver.withColumns({name: F.expr(sql) for name, sql in LINE_FEATURES.items()})


def invoice_sizes(silver: DataFrame) -> DataFrame:
    """``basket_size`` of every invoice: its lines, returns included."""
    return silver.groupBy("invoice_id").agg(F.count("*").alias("basket_size"))


def customer_spend(silver: DataFrame) -> DataFrame:
    """``customer_total_spend``: what every known customer's lines come to, returns deducted."""
    return silver.where("customer_id IS NOT NULL").groupBy("customer_id").agg(
        exact_sum(F.expr(LINE_FEATURES["revenue"])).alias("customer_total_spend"))


def product_popularity(silver: DataFrame) -> DataFrame:
    """Every (stock_code, description) with positive units, numbered by units sold.

    ``popularity_rank`` is 1, 2, 3 ... by ``total_quantity`` descending, ties
    by stock code then description ascending (binary order).
    """
    totals = (silver.where(F.col("quantity") > 0)
                    .groupBy(*PRODUCT_KEY)
                    .agg(F.sum("quantity").cast("bigint").alias("total_quantity")))
    ranked = global_row_number(
        totals, [F.col("total_quantity").desc(), F.col("stock_code").asc(), F.col("description").asc()],
        name="popularity_rank")
    # Stored rows have a known size: a short list of products is sent to the lines, not the lines to it.
    return stored(ranked.select("stock_code", "description", "total_quantity", "popularity_rank"), "popularity")


def add_popularity_rank(df: DataFrame, ranks: DataFrame, fan_out: bool = False) -> DataFrame:
    """Attach ``popularity_rank``; NULL when the pair never sold a positive quantity.

    The default matches on both stock code and description.  ``fan_out=True``
    matches on stock code alone, so a line pairs with every ranked
    description of its code (one row per pair), as the layer was originally
    specified; a code with no ranked row keeps the line once with NULL.
    """
    if fan_out:
        keyed = ranks.select("stock_code", "popularity_rank")
        return df.join(keyed, "stock_code", "left")
    keyed = ranks.select(*PRODUCT_KEY, "popularity_rank")
    return df.join(keyed, PRODUCT_KEY, "left")


def add_invoice_features(lines: DataFrame, silver: DataFrame) -> DataFrame:
    """Add ``basket_size`` and ``customer_total_spend`` of all of ``silver`` to ``lines``, laid out by month.

    The rows of the invoices are shuffled together with the lines, which a join could
    not do without scattering the months over all tasks.
    """
    invoices = stored(
        silver.select(*INVOICE_KEY).distinct()
        .join(invoice_sizes(silver), "invoice_id", "left").join(customer_spend(silver), "customer_id", "left")
        .select(*INVOICE_KEY, F.struct("basket_size", "customer_total_spend").alias("_of_invoice")), "invoice_features")
    both = by_month(lines.unionByName(invoices, allowMissingColumns=True), "invoice_id")
    found = both.withColumn("_found", F.max("_of_invoice").over(Window.partitionBy(*INVOICE_KEY)))
    return found.where("_of_invoice IS NULL").select(*lines.columns, "_found.*")


def _unnamed(lines: DataFrame) -> DataFrame:
    """Lines without the code and description of a product that has a rank: the rank tells them, and texts are most of a line."""
    return lines.withColumns({c: F.when(F.col("popularity_rank").isNull(), F.col(c)) for c in PRODUCT_KEY})


def _named(lines: DataFrame, ranks: DataFrame) -> DataFrame:
    """The lines given to ``_unnamed``, with all codes and descriptions."""
    names = ranks.select("popularity_rank", *[F.col(c).alias(f"_{c}") for c in PRODUCT_KEY])
    return lines.join(names, "popularity_rank", "left").withColumns({c: F.coalesce(c, f"_{c}") for c in PRODUCT_KEY})


def gold_lines(silver: DataFrame, fan_out: bool = False, ranks: DataFrame | None = None) -> DataFrame:
    """Cleaned lines plus revenue, time, basket, spend, popularity and helper features.

    One output row per cleaned line (unless ``fan_out``).  ``ranks`` may be
    passed when the product ranking is already built.  Lines come out laid out by
    month, unless ``fan_out`` multiplies them afterwards.
    """
    lines = silver.select(*SILVER_COLUMNS)
    ranks = product_popularity(lines) if ranks is None else ranks
    short = ranks.count() <= PRODUCTS_SENT
    if short:
        ranks = F.broadcast(ranks)
    if fan_out:  # features come first: a line has them once, however many rows it becomes
        return add_popularity_rank(line_features(add_invoice_features(lines, lines)), ranks, fan_out).select(*GOLD_COLUMNS)
    if short:
        keyed = _named(add_invoice_features(_unnamed(add_popularity_rank(lines, ranks)), lines), ranks)
    else:
        keyed = add_invoice_features(add_popularity_rank(lines, ranks), lines)
    return line_features(keyed).select(*GOLD_COLUMNS)


def enrich_country(df: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_code`` and ``region`` by exact country text; unmatched stay NULL.

    The lookup has one row per country and does not grow with the lines, so
    it is broadcast and the lines are never shuffled.
    """
    lookup = countries.select("country", "country_code", "region").dropDuplicates(["country"])
    return df.join(F.broadcast(lookup), "country", "left").select(*df.columns, "country_code", "region")
