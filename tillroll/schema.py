"""Declared schemas and column lists shared by every layer."""

from pyspark.sql import types as T

# Raw invoice lines as they land: eight business columns and two landing columns.
RAW_LINES = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_date", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

# The eight business columns of a line as bronze names them; duplicates are
# judged on exactly these.
SOURCE_COLUMNS = [
    "invoice_id", "stock_code", "description", "quantity",
    "invoice_ts", "price", "customer_id", "country",
]

BRONZE = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("invoice_ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])
BRONZE_COLUMNS = BRONZE.fieldNames()

SILVER = T.StructType(BRONZE.fields + [T.StructField("is_return", T.BooleanType())])
SILVER_COLUMNS = SILVER.fieldNames()

GOLD = T.StructType(SILVER.fields + [
    T.StructField("revenue", T.DoubleType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("month_name", T.StringType()),
    T.StructField("basket_size", T.LongType()),
    T.StructField("customer_total_spend", T.DoubleType()),
    T.StructField("popularity_rank", T.IntegerType()),
    T.StructField("absolute_quantity", T.IntegerType()),
    T.StructField("transaction_type", T.StringType()),
])
GOLD_COLUMNS = GOLD.fieldNames()

COUNTRIES = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("region", T.StringType()),
])

LOOKUPS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("target", T.StringType()),
    T.StructField("typed_text", T.StringType()),
    T.StructField("match_mode", T.StringType()),
])

LINE_ITEM = T.StructType([
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("is_return", T.BooleanType()),
])

INVOICE_HEADER = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("invoice_date", T.TimestampType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("total_items", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("has_returns", T.BooleanType()),
])

FACT_INVOICES = T.StructType(INVOICE_HEADER.fields + [
    T.StructField("line_items", T.ArrayType(LINE_ITEM)),
])

DIM_CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("total_items_purchased", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("average_basket_value", T.DoubleType()),
    T.StructField("average_basket_size", T.DoubleType()),
    T.StructField("first_purchase_date", T.TimestampType()),
    T.StructField("last_purchase_date", T.TimestampType()),
    T.StructField("recency_days", T.IntegerType()),
    T.StructField("monetary", T.DoubleType()),
    T.StructField("rfm_score", T.IntegerType()),
    T.StructField("customer_segment", T.StringType()),
])

DIM_PRODUCTS = T.StructType([
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("total_quantity_sold", T.LongType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("average_price", T.DoubleType()),
    T.StructField("total_returns", T.LongType()),
    T.StructField("return_rate", T.DoubleType()),
    T.StructField("countries_sold", T.ArrayType(T.StringType())),
    T.StructField("country_count", T.IntegerType()),
    T.StructField("popularity_rank", T.IntegerType()),
])


def conform(df, schema):
    """Select and cast ``df``'s columns to ``schema``'s names, order and types."""
    from pyspark.sql import functions as F
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
