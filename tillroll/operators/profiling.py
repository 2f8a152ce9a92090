"""Profiling and reconciliation of bronze and silver rows.

Every profile is one pass of built-in aggregates; none collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import distinct_count_with_null, safe_ratio_percent
from tillroll.operators.cleaning import has_customer, not_cancelled, valid_price
from tillroll.schema import BRONZE_COLUMNS


def dataset_summary(bronze: DataFrame) -> DataFrame:
    """One row: rows, columns, time range, NULL times, distinct invoices, products, customers.

    Distinct counts include NULL as one more value when present.
    """
    return bronze.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(bronze.columns)).cast("int").alias("columns"),
        F.min("invoice_ts").alias("earliest"),
        F.max("invoice_ts").alias("latest"),
        F.count_if(F.col("invoice_ts").isNull()).alias("null_times"),
        F.coalesce(distinct_count_with_null("invoice_id"), F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce(distinct_count_with_null("stock_code"), F.lit(0)).cast("bigint").alias("products"),
        F.coalesce(distinct_count_with_null("customer_id"), F.lit(0)).cast("bigint").alias("customers"),
    )


def rows_per_month(bronze: DataFrame) -> DataFrame:
    """Line count per (year, month), ascending, NULL times last; also the list of monthly batches."""
    return (bronze.groupBy("year", "month").agg(F.count(F.lit(1)).alias("lines"))
                  .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()))


def _country_lines(bronze: DataFrame) -> DataFrame:
    total = bronze.agg(F.count(F.lit(1))).scalar()
    return (bronze.groupBy("country").agg(F.count(F.lit(1)).alias("lines"))
                  .withColumn("percent", safe_ratio_percent(F.col("lines"), total)))


def country_line_share(bronze: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` countries by lines, with the percent of all lines."""
    return (_country_lines(bronze)
            .orderBy(F.col("lines").desc(), F.col("country").asc()).limit(n))


def country_share_with_others(bronze: DataFrame, head: int = 5, n: int = 10) -> DataFrame:
    """Ranks 1..``head`` by name plus one 'Others' row summing ranks ``head``+1..``n``.

    The ranking window runs over the ``n`` rows left after the top-k only.
    """
    top = (_country_lines(bronze)
           .orderBy(F.col("lines").desc(), F.col("country").asc()).limit(n))
    ranked = top.withColumn("_rank", F.row_number().over(
        Window.partitionBy().orderBy(F.col("lines").desc(), F.col("country").asc())))
    named = ranked.where(F.col("_rank") <= head).select("_rank", "country", "lines", "percent")
    others = (ranked.where(F.col("_rank") > head)
              .agg(F.lit(head + 1).alias("_rank"), F.lit("Others").alias("country"),
                   F.sum("lines").alias("lines"), F.sum("percent").alias("percent"), F.count(F.lit(1)).alias("_k"))
              .where(F.col("_k") > 0).drop("_k"))
    return named.unionByName(others).orderBy("_rank").drop("_rank")


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column holding any NULL, with its NULL count, in column order."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = [F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column"), F.col(c).alias("nulls"))
             for i, c in enumerate(df.columns)]
    return (counts.select(F.explode(F.array(*pairs)).alias("p"))
                  .select("p.pos", "p.column", "p.nulls")
                  .where(F.col("nulls") > 0).orderBy("pos").drop("pos"))


def quality_assessment(bronze: DataFrame) -> DataFrame:
    """Independent, overlapping problem counts on bronze rows.

    Surplus duplicates are rows minus distinct rows over the source
    columns; the distinct count comes from a grouped aggregate that combines
    copies map-side.
    """
    distinct_rows = bronze.select(*BRONZE_COLUMNS).distinct().agg(F.count(F.lit(1))).scalar()
    return bronze.agg(
        F.count_if(F.col("quantity") < 0).alias("negative_quantity"),
        F.count_if(F.col("invoice_id").startswith("C")).alias("cancelled"),
        F.count_if(~valid_price()).alias("invalid_price"),
        (F.count(F.lit(1)) - distinct_rows).cast("bigint").alias("surplus_duplicates"),
    )


def deduplicated_before_outliers(bronze: DataFrame) -> DataFrame:
    """Bronze rows passing rules 1-4 of cleaning: the input of the quantity profile."""
    return (bronze.select(*BRONZE_COLUMNS)
                  .where(has_customer() & not_cancelled() & valid_price())
                  .dropDuplicates(BRONZE_COLUMNS))


def numeric_summary(df: DataFrame, col: str = "quantity", accuracy: int = 10000) -> DataFrame:
    """count, mean, sample stddev, min, approximate quartiles, max of ``col`` (NULLs ignored).

    Quartiles use Spark's mergeable quantile sketch; with ``accuracy`` 10000
    the rank error is at most 1/10000 of the count.
    """
    c = F.col(col)
    return df.agg(
        F.count(c).alias("count"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.percentile_approx(c, 0.25, accuracy).alias("q1"),
        F.percentile_approx(c, 0.5, accuracy).alias("median"),
        F.percentile_approx(c, 0.75, accuracy).alias("q3"),
        F.max(c).alias("max"),
    )


def stock_code_description_conflicts(silver: DataFrame) -> DataFrame:
    """Stock codes sold under two or more descriptions, with the sorted descriptions and lines."""
    return (silver.groupBy("stock_code")
            .agg(F.sort_array(F.collect_set("description")).alias("descriptions"),
                 F.count(F.lit(1)).alias("lines"))
            .where(F.size("descriptions") >= 2))


def customer_country_conflicts(silver: DataFrame) -> DataFrame:
    """Customers recorded under two or more countries, with the countries and invoices.

    The country set combines map-side, so the state per customer is
    bounded by the number of countries however many lines the customer has.
    """
    countries = (silver.groupBy("customer_id")
                 .agg(F.sort_array(F.collect_set("country")).alias("countries"),
                      F.count_distinct("invoice_id").alias("invoices")))
    return countries.where(F.size("countries") >= 2)


def late_arrivals_by_month(bronze_with_landing: DataFrame) -> DataFrame:
    """Per invoice month: lines, lines landing after the month closed, max delay, late percent."""
    parsed = bronze_with_landing.where(F.col("invoice_ts").isNotNull())
    next_month = F.add_months(F.date_trunc("month", F.col("invoice_ts")), 1).cast("timestamp")
    delay_micros = F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("invoice_ts"))
    delay_days = (delay_micros / F.lit(86400 * 1000000)).cast("bigint")
    return (parsed.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("arrived_at") >= next_month).alias("late_lines"),
                 F.max(delay_days).cast("bigint").alias("max_delay_days"))
            .withColumn("late_percent", safe_ratio_percent(F.col("late_lines"), F.col("lines")))
            .orderBy("year", "month"))
