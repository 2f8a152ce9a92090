"""Merging the many small files that a stream leaves into few large ones.

Only months with new lines, or with another number of files than they need, are
written again.  Their lines are compared before and after, and the new files
count from the moment their manifest is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.schema import SILVER_COLUMNS
from tillroll.session import stored
from tillroll.streaming import cleaning as SC
from tillroll.streaming.tables import FILE, ROW, StreamTable

ROWS_PER_FILE = 5_000_000
NO_TIME = -1  # stands for the month of lines without a time


def compact_stream(spark: SparkSession, base: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Merge what the cleaning stream has stored under ``base``; returns what became of each month's lines.

    Columns: ``year``, ``month``, ``rows``, ``files_before``, ``files_after`` and ``unchanged``, whether
    the month holds the same lines as before; if one does not, the old files stay in use.
    Partial sums by invoice and hour are merged too: each run adds one folder, with one
    row for every invoice and hour that the new batches touch.
    """
    tables = SC.tables(spark, base)
    last = tables["counts"].last_batch()  # that is done
    for name, merged in (("invoice_parts", SC.merged_invoice_parts), ("hour_parts", SC.merged_hour_parts)):
        table = tables[name]
        manifest = table.manifest()
        if last > manifest.last_batch:
            table.publish(manifest.folders + table.merge(merged(table.batches(manifest.last_batch, last))), last)
    return _compact_lines(tables["silver"], last, rows_per_file)


def _compact_lines(table: StreamTable, last: int, rows_per_file: int) -> DataFrame:
    manifest = table.manifest()
    lines = _by_month(table.merged(manifest.folders).withColumn("new", F.lit(False)).unionByName(
        table.batches(manifest.last_batch, last).withColumn("new", F.lit(True))))
    stored_files = stored(lines.groupBy("m", "year", "month", FILE).agg(  # a file holds lines of one month
        F.count("*").alias("rows"), F.bool_or("new").alias("new")), "stored_files")
    before = stored(stored_files.groupBy("m", "year", "month").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files_before"), F.bool_or("new").alias("new"))
        .withColumn("needed", F.ceil(F.col("rows") / rows_per_file)), "months")
    first_file = F.sum("needed").over(Window.orderBy("m")) - F.col("needed")  # over one row a month
    months = before.where("new OR needed <> files_before").select("m", first_file.alias("first_file"), "needed")
    again, files = months.agg(F.collect_set("m"), F.sum("needed")).first()
    if not again:
        return before.select("year", "month", "rows", "files_before", F.col("files_before").alias("files_after"),
                             F.lit(True).alias("unchanged"))

    # A line's number within its month is that of its row in the file, after the rows of the files before.
    in_files = stored_files.select("m", FILE, (F.sum("rows").over(Window.partitionBy("m").orderBy(FILE)) - F.col("rows")).alias("rows_before"))
    moved = lines.drop("m").join(F.broadcast(in_files.join(months, "m")), FILE).select(
        *SILVER_COLUMNS, "m", ROW, "rows_before", "first_file")
    file = F.col("first_file") + F.floor((F.col("rows_before") + F.col(ROW)) / rows_per_file)
    folders = table.merge(moved.repartitionById(int(files), file.cast("int")).sortWithinPartitions(
        *table.partition_by, "invoice_id", "stock_code"))

    written = _by_month(table.merged(folders)).groupBy("m").agg(F.count_distinct(FILE).alias("files_after"), *_contents("after"))
    checked = stored(moved.groupBy("m").agg(*_contents("before")).join(written, "m", "left").select(
        "m", "files_after", F.coalesce(F.col("before") == F.col("after"), F.lit(False)).alias("unchanged")), "checked")
    if checked.where("NOT unchanged").isEmpty():
        table.publish([f for f in manifest.folders if _month_of(f) not in again] + folders, last)
    return before.join(checked, "m", "left").select(
        "year", "month", "rows", "files_before", F.coalesce("files_after", "files_before").alias("files_after"),
        F.coalesce("unchanged", F.lit(True)).alias("unchanged"))


def _by_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("m", F.coalesce(F.col("year") * 12 + F.col("month") - 1, F.lit(NO_TIME)))


def _contents(name: str) -> list:
    """A value that two groups of lines share if they hold the same lines equally often, in any order."""
    values = [x for c in SILVER_COLUMNS for x in (F.col(c).isNull(), F.col(c))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")) for seed in (1, 2)]
    return [F.struct(F.count("*"), *sums).alias(name)]


def _month_of(folder: str) -> int:
    """The month that a folder like ``run=x/year=2022/month=3`` holds."""
    year, month = (part.split("=")[1] for part in folder.split("/")[1:])
    return int(year) * 12 + int(month) - 1 if year.isdigit() else NO_TIME
