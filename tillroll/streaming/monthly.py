"""Monthly micro-batches over the stored bronze layer, with a batch log.

Each calendar month of bronze is one batch, processed in time order: the
month's partition is read (extract), cleaned with the silver rules applied
within the month (clean), given revenue, time and basket features (feature)
and summarised into invoice headers (load).  Each stage writes under its
month; row counts are observed while writing, so no stage is run twice, and
stage times are wall-clock seconds.  One log row per batch is written to
``log/batch_number=<n>``, replaced if the batch is rerun.

The loop runs over the months present (bounded by the calendar span of the
data); all data work in a batch is a Spark job over that month's partition.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schema as S
from tillroll.operators import cleaning as C
from tillroll.operators import features as G
from tillroll.operators import marts as M
from tillroll.plans.layers import observed
from tillroll.sources.layers import read_layer, read_parts

BATCH_LOG = T.StructType([
    T.StructField("batch_number", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("records_extracted", T.LongType()),
    T.StructField("records_cleaned", T.LongType()),
    T.StructField("records_removed", T.LongType()),
    T.StructField("records_loaded", T.LongType()),
    T.StructField("extract_time", T.DoubleType()),
    T.StructField("clean_time", T.DoubleType()),
    T.StructField("feature_time", T.DoubleType()),
    T.StructField("load_time", T.DoubleType()),
    T.StructField("total_time", T.DoubleType()),
])


def _month_path(base: str, name: str, year: int, month: int) -> str:
    return f"{base.rstrip('/')}/{name}/year={year}/month={month}"


def _counted_write(df: DataFrame, path: str) -> int:
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    return int(observed(obs, lambda: {"rows": spark.read.parquet(path).count()})["rows"])


def batch_months(spark: SparkSession, bronze_path: str) -> list[tuple[int, int]]:
    """The (year, month) batches present in the bronze layer, in time order."""
    months = (read_layer(spark, bronze_path, S.BRONZE).where(F.col("year").isNotNull())
              .select("year", "month").distinct().orderBy("year", "month").collect())
    return [(int(r["year"]), int(r["month"])) for r in months]


def run_month(spark: SparkSession, bronze_path: str, base: str, number: int, year: int, month: int) -> DataFrame:
    """Process one month as batch ``number``; returns its one-row log entry."""
    t0 = time.perf_counter()
    extract = read_layer(spark, bronze_path, S.BRONZE, year=year, month=month).drop("year", "month")
    extracted = _counted_write(extract, _month_path(base, "bronze", year, month))
    t1 = time.perf_counter()
    stored = spark.read.schema(S.BRONZE).parquet(_month_path(base, "bronze", year, month))
    stored = stored.withColumn("year", F.lit(year)).withColumn("month", F.lit(month))
    silver = C.silver_lines(stored)
    cleaned = _counted_write(silver.drop("year", "month"), _month_path(base, "silver", year, month))
    t2 = time.perf_counter()
    silver_stored = (spark.read.schema(S.SILVER).parquet(_month_path(base, "silver", year, month))
                     .withColumn("year", F.lit(year)).withColumn("month", F.lit(month)))
    gold = G.line_features(silver_stored).join(G.invoice_sizes(silver_stored), "invoice_id", "left")
    _counted_write(gold.drop("year", "month"), _month_path(base, "gold", year, month))
    t3 = time.perf_counter()
    headers = M.invoice_headers(gold)
    loaded = _counted_write(headers, _month_path(base, "invoices", year, month))
    t4 = time.perf_counter()
    row = (number, year, month, extracted, cleaned, extracted - cleaned, loaded,
           t1 - t0, t2 - t1, t3 - t2, t4 - t3, time.perf_counter() - t0)
    entry = spark.createDataFrame([row], BATCH_LOG)
    entry.drop("batch_number").write.mode("overwrite").parquet(f"{base.rstrip('/')}/log/batch_number={number}")
    return entry


def run_monthly_batches(spark: SparkSession, bronze_path: str, base: str) -> DataFrame:
    """Process every month of the bronze layer in time order and return the batch log."""
    for number, (year, month) in enumerate(batch_months(spark, bronze_path), start=1):
        run_month(spark, bronze_path, base, number, year, month)
    return read_batch_log(spark, base)


def read_batch_log(spark: SparkSession, base: str) -> DataFrame:
    """The batch log as stored, one row per batch."""
    log = read_parts(spark, f"{base.rstrip('/')}/log", spark.createDataFrame([], BATCH_LOG))
    return S.conform(log, BATCH_LOG).orderBy("batch_number")


def batch_metrics_summary(log: DataFrame) -> DataFrame:
    """One row over the batch log: batches, summed row counts, total and mean time."""
    return log.agg(
        F.count(F.lit(1)).alias("batches"),
        F.coalesce(F.sum("records_extracted"), F.lit(0)).cast("bigint").alias("extracted"),
        F.coalesce(F.sum("records_cleaned"), F.lit(0)).cast("bigint").alias("cleaned"),
        F.coalesce(F.sum("records_removed"), F.lit(0)).cast("bigint").alias("removed"),
        F.coalesce(F.sum("records_loaded"), F.lit(0)).cast("bigint").alias("loaded"),
        F.coalesce(F.sum("total_time"), F.lit(0.0)).alias("total_time"),
        F.coalesce(F.avg("total_time"), F.lit(0.0)).alias("mean_time"),
    )
