"""What the arrival of raw lines tells: the daily landing, and invoices that late lines change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import first_by_earliest, parse_invoice_ts
from tillroll.operators import cleaning as C
from tillroll.schema import BRONZE_COLUMNS, RAW_LINES
from tillroll.session import stored

USUAL_DAYS = 28
RAW_SOURCE_COLUMNS = [c for c in RAW_LINES.fieldNames() if c not in ("arrived_at", "source_file")]


def _line_name(columns: list[str]) -> list[Column]:
    """128 bits that name a line's values, nulls included, for comparing lines without moving their text."""
    values = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(F.lit(seed), *values).alias(f"name_{seed}") for seed in (1, 2)]


def landing_monitor(raw: DataFrame) -> DataFrame:
    """Per calendar day, from the first arrival to the last: files, records, re-deliveries, unparsed times and an alert.

    ``redelivered`` counts lines that arrived on an earlier day too.  ``usual_records`` is
    the mean of the 28 days before, null while there are fewer.  A day without records
    is ``missing``; one with less than half or more than twice the usual number is ``low``
    or ``high``.
    """
    dated = raw.withColumn("landing_day", F.to_date("arrived_at")).where("landing_day IS NOT NULL")
    by_file = dated.groupBy("landing_day", "source_file").agg(
        F.count("*").alias("records"), F.count_if(parse_invoice_ts("invoice_date").isNull()).alias("unparsed_times"))
    days = stored(by_file.groupBy("landing_day").agg(
        F.count("source_file").alias("files"), F.sum("records").alias("records"),
        F.sum("unparsed_times").alias("unparsed_times")), "landing_days")

    copies = dated.groupBy(*_line_name(RAW_SOURCE_COLUMNS), "landing_day").agg(F.count("*").alias("copies"))
    first = F.min("landing_day").over(Window.partitionBy("name_1", "name_2"))  # one row for each day the line came
    again = (copies.withColumn("first_day", first).where("landing_day > first_day")
             .groupBy("landing_day").agg(F.sum("copies").alias("redelivered")))

    calendar = days.agg(F.min("landing_day").alias("a"), F.max("landing_day").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("landing_day"))
    counts = ["files", "records", "redelivered", "unparsed_times"]
    whole = calendar.join(days, "landing_day", "left").join(again, "landing_day", "left").fillna(0, counts)
    before = Window.orderBy("landing_day").rowsBetween(-USUAL_DAYS, -1)  # over one row a day
    usual = F.when(F.count("*").over(before) == USUAL_DAYS, F.avg("records").over(before))
    return (whole.withColumn("usual_records", usual).select(
        "landing_day", *counts, "usual_records",
        F.when(F.col("records") == 0, "missing").when(F.col("records") < F.col("usual_records") / 2, "low")
         .when(F.col("records") > F.col("usual_records") * 2, "high").alias("alert")).orderBy("landing_day"))


def late_line_invoice_changes(bronze: DataFrame) -> DataFrame:
    """Invoices whose time, country or revenue changed on a day because of lines that came later than the first ones.

    ``bronze`` keeps ``arrived_at``.  Lines are cleaned first, and of equal ones the earliest
    arrival counts, so re-deliveries change nothing.  What each day adds to an invoice
    is summed up in one row; the header at the end of a day follows from the rows up to it.
    """
    lines = (bronze.where(C.has_customer() & C.not_cancelled() & C.valid_price() & C.within_quantity() & C.has_description())
             .groupBy(*BRONZE_COLUMNS).agg(F.to_date(F.min("arrived_at")).alias("arrival_day")))
    revenue = (F.col("quantity").cast("double") * F.col("price")).cast("decimal(28,6)")
    days = lines.groupBy("invoice_id", "arrival_day").agg(
        F.count("*").alias("late_lines"), F.sum(revenue).alias("revenue"),
        first_by_earliest("invoice_ts", ["customer_id", "country"], ["invoice_ts", "country"]).alias("first"))

    by_day = Window.partitionBy("invoice_id").orderBy("arrival_day")
    now = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_day.rowsBetween(Window.unboundedPreceding, -1)
    states = days.select(
        "arrival_day", "invoice_id", "late_lines", F.min("first").over(before).alias("old"), F.min("first").over(now).alias("new"),
        F.sum("revenue").over(before).alias("old_revenue"), F.sum("revenue").over(now).alias("new_revenue"))
    changed = (~F.col("old.invoice_ts").eqNullSafe(F.col("new.invoice_ts")) | ~F.col("old.country").eqNullSafe(F.col("new.country"))
               | (F.abs(F.col("new_revenue") - F.col("old_revenue")) >= F.lit("0.005").cast("decimal(4,3)")))
    return states.where(F.col("old").isNotNull() & changed).select(
        "arrival_day", "invoice_id", "late_lines",
        F.col("old.invoice_ts").alias("old_invoice_date"), F.col("new.invoice_ts").alias("new_invoice_date"),
        F.col("old.country").alias("old_country"), F.col("new.country").alias("new_country"),
        F.col("old_revenue").cast("double").alias("old_revenue"), F.col("new_revenue").cast("double").alias("new_revenue"))
