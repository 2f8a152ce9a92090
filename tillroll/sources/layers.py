"""Stored layers, CSV reports and document collections.

Layers are Parquet partitioned by ``year`` and ``month`` so a one-month read
prunes to one folder.  Every write replaces its target whole; nothing is
collected to the driver.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import conform
from tillroll.session import unsorted_writes

PARTITION_COLUMNS = ("year", "month")


def by_month(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out in ranges of year, month and ``keys``, so that a task holds few months and all rows of a key.

    Steps that group by these columns and more, and the write of the layer, then
    need no other shuffle.
    """
    return df.repartitionByRange(*PARTITION_COLUMNS, *keys)


def write_layer(df: DataFrame, path: str, sort_by: list[str] | None = None, laid_out: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as Parquet partitioned by year and month.

    The rebalance hint lets adaptive execution split a heavy month into
    several evenly sized files and merge light ones, instead of one task per
    month or one file per month per input task.  ``sort_by`` orders rows
    inside each file so Parquet min/max statistics can skip row groups.
    Rows that are ``laid_out`` by month already are written where they are.
    """
    out = df if laid_out else df.hint("rebalance", *PARTITION_COLUMNS)
    if sort_by:
        out = out.sortWithinPartitions(*PARTITION_COLUMNS, *sort_by)
    with nullcontext() if sort_by else unsorted_writes(df.sparkSession):
        out.write.mode("overwrite").partitionBy(*PARTITION_COLUMNS).parquet(path)


def read_layer(spark: SparkSession, path: str, schema: T.StructType,
               year: int | None = None, month: int | None = None) -> DataFrame:
    """Read a stored layer, or one month of it (partition-pruned)."""
    df = spark.read.schema(schema).parquet(path)
    if year is not None:
        df = df.where(F.col("year") == F.lit(int(year)))
    if month is not None:
        df = df.where(F.col("month") == F.lit(int(month)))
    return conform(df, schema)


def latest_month(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """The latest (year, month) of a stored layer, from the names of its folders; no data file is opened."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "year=*/month=*")
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder) or []
    names = [(s.getPath().getParent().getName(), s.getPath().getName()) for s in found]
    months = [(int(y.split("=")[1]), int(m.split("=")[1])) for y, m in names if y[-1].isdigit() and m[-1].isdigit()]
    return max(months, default=None)


# Keep outer spaces, quotes and line breaks as they are, and NULL apart from text.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "nullValue": "\\N", "emptyValue": ""}


def write_report_csv(df: DataFrame, path: str) -> None:
    """Save a bounded report as one headered CSV file (overwrite).

    Reports are small aggregates (tens of rows), so a single output file is
    cheap; arrays are written as JSON text.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    df.select(cols).coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a saved report back with its declared schema.  Empty text comes back as NULL."""
    return spark.read.schema(schema).options(multiLine=True, **CSV_OPTIONS).csv(path)


def read_parts(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    """Read a stored table, or ``empty`` if nothing has been written there yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return empty
    return spark.read.schema(empty.schema).parquet(path)


def write_documents(df: DataFrame, target: str, format: str = "json", mode: str = "overwrite",
                    sort_by: list[str] | None = None, options: dict | None = None) -> None:
    """Replace a document collection, written by the executors.

    ``format="json"`` writes gzipped JSON lines with nested arrays and ISO
    timestamps and keeps NULL fields as ``null``; ``"parquet"`` keeps the
    nested types as they are.  Any other format name (for example a document
    database connector on the classpath) is passed through with ``options``.
    ``sort_by`` clusters the stored rows on the fields queried most, which
    plays the part of an index for file formats.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = out.write.mode(mode)
    if format == "json":
        writer = writer.option("ignoreNullFields", False).option("compression", "gzip").option(
            "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    if format in ("json", "parquet"):
        writer.format(format).save(target)
    else:
        writer.format(format).save()


def read_documents(spark: SparkSession, target: str, schema: T.StructType,
                   format: str = "json", options: dict | None = None) -> DataFrame:
    """Read a document collection back with its declared schema."""
    reader = spark.read.schema(schema).format(format)
    if format == "json":
        reader = reader.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load(target) if format in ("json", "parquet") else reader.load()
    return conform(df, schema)
