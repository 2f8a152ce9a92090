"""Which purchase a cancelled line reverses.

Every cancellation looks for the latest earlier purchase of the customer and
product with at least as many units: a search by time and by quantity at once.
Comparing bits turns the second condition into equality.  A number is at least
another one if both are equal, or if they agree down to some bit which only the
first one has.  So each purchase is filed under its leading bits, once for every
bit set, and each cancellation looks under the few prefixes that would make a
purchase large enough.  Under one prefix only time matters, and a single sorted
pass finds the latest purchase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import CANCEL_PREFIX, OUTLIER_THRESHOLD
from tillroll.schema import SOURCE_COLUMNS
from tillroll.session import stored

SEARCH = ["customer_id", "stock_code", "invoice_ts", "units"]


def _prefixes(units: Column, bits: int, has_bit: bool) -> Column:
    """The number itself, and for each of its bits that is set (or not) the leading bits down to a 1 there."""
    at = F.sequence(F.lit(0), F.lit(bits - 1))
    chosen = F.filter(at, lambda b: F.call_function("getbit", units, b) == int(has_bit))
    lead = F.transform(chosen, lambda b: F.struct(b.alias("bit"), F.call_function("shiftright", units, b).bitwiseOR(
        F.lit(1).cast("bigint")).alias("lead")))
    return F.concat(F.array(F.struct(F.lit(-1).alias("bit"), units.alias("lead"))), lead)


def cancelled_line_origins(bronze: DataFrame, silver: DataFrame, prefix: str = CANCEL_PREFIX,
                           largest: int = OUTLIER_THRESHOLD) -> DataFrame:
    """Each distinct cancelled line of ``bronze`` with the purchase among ``silver`` that it most likely reverses.

    The purchase has the same customer and stock code, is not later and has no
    fewer units than were cancelled; the latest one counts, then the smallest
    ``invoice_id``.  ``purchase_invoice_id``, ``purchase_ts`` and ``days_between`` (calendar
    days) are null without one, and for lines without a customer, a time or a negative
    quantity.  ``largest`` is the largest quantity that cleaned lines may have.

    Purchases are reduced to one per minute, customer, product and prefix before
    the sort, so a customer's part of it is bounded by time, not by lines.
    """
    bits = int(largest).bit_length()
    cancelled = stored(bronze.where(F.col("invoice_id").startswith(prefix)).select(*SOURCE_COLUMNS).distinct()
                       .withColumn("units", F.when(F.col("quantity") < 0, -F.col("quantity").cast("bigint"))), "cancelled")
    searches = cancelled.select(*SEARCH).dropna().distinct()
    keys = ["customer_id", "stock_code", "bit", "lead"]
    wanted = (searches.where(F.col("units") < 2 ** bits)
              .withColumn("at", F.explode(_prefixes(F.col("units"), bits, has_bit=False))).select(*SEARCH, "at.*"))
    offered = (silver.where("quantity > 0 AND invoice_ts IS NOT NULL")
               .join(searches.select("customer_id", "stock_code").distinct(), ["customer_id", "stock_code"], "left_semi")
               .withColumn("at", F.explode(_prefixes(F.col("quantity").cast("bigint"), bits, has_bit=True)))
               .groupBy("customer_id", "stock_code", "at.bit", "at.lead", "invoice_ts")
               .agg(F.min("invoice_id").alias("purchase_invoice_id")))

    both = wanted.unionByName(offered, allowMissingColumns=True)
    # Purchases of the same minute come first (their units are null), so they count as earlier.
    until = Window.partitionBy(*keys).orderBy("invoice_ts", F.col("units").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    purchase = F.when(F.col("purchase_invoice_id").isNotNull(), F.struct(
        F.col("invoice_ts").alias("purchase_ts"), "purchase_invoice_id"))
    latest = both.withColumn("found", F.last(purchase, ignorenulls=True).over(until)).where("units IS NOT NULL AND found IS NOT NULL")
    newest = latest.groupBy(*SEARCH).agg(F.max("found.purchase_ts").alias("purchase_ts"), F.collect_set("found").alias("found"))
    answers = stored(newest.select(*SEARCH, "purchase_ts", F.array_min(F.transform(
        F.filter("found", lambda p: p["purchase_ts"] == F.col("purchase_ts")), lambda p: p["purchase_invoice_id"])).alias(
            "purchase_invoice_id")), "origins")
    return cancelled.join(answers, SEARCH, "left").select(
        *SOURCE_COLUMNS, "purchase_invoice_id", "purchase_ts",
        F.datediff(F.to_date("invoice_ts"), F.to_date("purchase_ts")).alias("days_between"))


