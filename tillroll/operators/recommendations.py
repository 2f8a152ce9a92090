"""Products that a customer is likely to buy next for the first time.

A product scores by how many customers bought it, and by how many of them also
bought what this customer bought lately.  Customers of separate ranges share no
buyers, so each stays in the own range.  Only the latest products of a customer
and the closest neighbours of a product are compared, so the work grows with the
customers and not with the square of their purchases.  The neighbours are a short
list, which is sent to the customers: all suggestions for one arise, are put together
and are compared with the customer's own products in one task.  Whoever has too few
neighbours left gets the most widely bought products instead.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.baskets import counted_pairs
from tillroll.operators.ranking import global_row_number
from tillroll.session import stored

HORIZON = timedelta(days=90)
PROFILE = 30       # products that a customer is known by: those bought last
NEIGHBOURS = 100   # products that one product can suggest


def customer_recommendations(gold: DataFrame, k: int = 10, as_of: datetime | None = None) -> DataFrame:
    """For every customer with a purchase before ``as_of``, the ``k`` best products not bought by then.

    ``as_of`` is by default 90 days before the latest purchase.  Later purchases show in
    ``bought`` alone: whether the customer had the product within 90 days.  There are
    fewer than ``k`` rows only if the customer has bought nearly everything.
    """
    sales = gold.where("NOT is_return AND invoice_ts IS NOT NULL AND customer_id IS NOT NULL AND stock_code IS NOT NULL")
    if as_of is None:
        as_of = (sales.agg(F.max("invoice_ts")).first()[0] or datetime(1970, 4, 1)) - HORIZON
    owned = stored(sales.where(F.col("invoice_ts") < F.lit(as_of)).groupBy("customer_id", "stock_code").agg(
        F.max("invoice_ts").alias("last")), "owned")
    buyers = owned.groupBy("stock_code").agg(F.count("*").alias("buyers"))
    products = stored(global_row_number(buyers, [F.col("buyers").desc(), F.col("stock_code").asc()], "place"), "products")

    best = stored(_first(neighbour_scores(owned, products), [F.col("score").desc(), "place"], k), "best")
    found = stored(best.unionByName(_widely_bought(owned, products, best, k), allowMissingColumns=True), "found")
    ranked = _first(found, [F.col("score").desc_nulls_last(), "place"], k)

    after = sales.where(F.col("invoice_ts").between(F.lit(as_of), F.lit(as_of + HORIZON))).select(
        "customer_id", "stock_code", F.lit(True).alias("bought")).distinct()
    return ranked.join(after, ["customer_id", "stock_code"], "left").select(
        "customer_id", "rank", "stock_code", F.coalesce("bought", F.lit(False)).alias("bought"))


def neighbour_scores(owned: DataFrame, products: DataFrame) -> DataFrame:
    """``score`` of every product that customers do not own, but share with someone who bought the same things lately."""
    latest = Window.partitionBy("customer_id").orderBy(F.col("last").desc(), "stock_code")
    dated = owned.join(F.broadcast(products.select("stock_code", "place")), "stock_code").withColumn("n", F.row_number().over(latest))
    profiles = dated.where(F.col("n") <= PROFILE).groupBy("customer_id").agg(F.collect_list("place").alias("places"))
    pairs = stored(counted_pairs(profiles.select(F.col("places").alias("ones"), F.col("places").alias("others"))), "pairs")
    sides = pairs.select(F.col("low").alias("place"), F.col("high").alias("other"), F.col("together").alias("shared")).union(
        pairs.select("high", "low", "together"))
    names = products.select("place", "stock_code")
    closest = Window.partitionBy("place").orderBy(F.col("shared").desc(), "other_code")
    neighbours = stored(
        sides.join(F.broadcast(names.toDF("other", "other_code")), "other")
        .withColumn("n", F.row_number().over(closest)).where(F.col("n") <= NEIGHBOURS)
        .groupBy("place").agg(F.collect_list(F.struct(F.col("other").alias("place"), "shared", F.lit(False).alias("own"))).alias("near")),
        "neighbours")

    # A product of the customer's own stands beside what it suggests, and takes itself out of the sums.
    itself = F.array(F.struct("place", F.lit(0).cast("bigint").alias("shared"), F.lit(True).alias("own")))
    suggested = F.when((F.col("n") <= PROFILE) & F.col("near").isNotNull(), F.concat(itself, "near")).otherwise(itself)
    shared = (dated.join(F.broadcast(neighbours), "place", "left")
              .select("customer_id", F.explode(suggested).alias("s")).select("customer_id", "s.*")
              .groupBy("customer_id", "place").agg(F.sum("shared").alias("shared"), F.bool_or("own").alias("own")).where("NOT own"))
    return shared.join(F.broadcast(products), "place").select(
        "customer_id", "stock_code", "place", (F.col("shared").cast("double") * F.col("buyers")).alias("score"))


def _widely_bought(owned: DataFrame, products: DataFrame, best: DataFrame, k: int) -> DataFrame:
    """More products for customers with fewer than ``k`` in ``best``.

    Of the first k + n products, a customer who bought n has at least k left.
    """
    counts = owned.groupBy("customer_id").agg(F.count("*").alias("owned"))
    full = best.groupBy("customer_id").agg(F.count("*").alias("found")).where(F.col("found") >= k)
    lacking = stored(counts.join(full, "customer_id", "left_anti"), "lacking")
    places = lacking.select("customer_id", F.explode(F.sequence(F.lit(1), (F.col("owned") + k).cast("int"))).alias("place"))
    theirs = owned.join(lacking.select("customer_id"), "customer_id", "left_semi")  # mostly few
    return (places.join(products.select("stock_code", "place"), "place")
            .join(theirs, ["customer_id", "stock_code"], "left_anti")
            .join(best, ["customer_id", "stock_code"], "left_anti"))


def _first(rows: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of every customer, numbered as ``rank``."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("customer_id").orderBy(*order))).where(F.col("rank") <= k)
