"""Bronze: raw lines typed, with the invoice time parsed and partition columns added."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import INVOICE_TIME_FORMAT, parse_invoice_ts


def add_partition_columns(df: DataFrame, ts: str = "invoice_ts") -> DataFrame:
    """Add ``year`` and ``month`` of ``ts`` (NULL with it)."""
    return df.withColumn("year", F.year(ts)).withColumn("month", F.month(ts))


def to_bronze(raw: DataFrame, fmt: str = INVOICE_TIME_FORMAT, keep_landing: bool = False) -> DataFrame:
    """Raw lines as bronze rows: every row kept, values unchanged, time typed.

    ``keep_landing`` also keeps ``arrived_at`` and ``source_file`` for the
    jobs that measure arrival delays.
    """
    cols = [
        F.col("invoice").alias("invoice_id"),
        F.col("stock_code"),
        F.col("description"),
        F.col("quantity").cast("int").alias("quantity"),
        parse_invoice_ts("invoice_date", fmt).alias("invoice_ts"),
        F.col("price").cast("double").alias("price"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("country"),
    ]
    if keep_landing:
        cols += [F.col("arrived_at"), F.col("source_file")]
    return add_partition_columns(raw.select(*cols))
