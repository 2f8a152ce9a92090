"""Which products share invoices more often than chance would have it.

Counting pairs is the costly part: an invoice with n products holds n(n-1)/2 of
them.  Products on too few invoices to count are dropped first.  The products
of a long invoice are then dealt into parts, and every two parts meet in a row
of their own, so the pairs of one invoice are spread over many tasks and no
array grows with the invoice.  Each product is then sent with the list of those it
was met with, not pair by pair, and goes to the task that counts all of its pairs.
Products travel as numbers, the most widely sold first: of a pair, the rarer one
takes the list, so no task gets the long lists of a product that is in every basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import global_row_number
from tillroll.session import stored

PART = 200  # products of an invoice that are paired in one row
TWO_BYTES = 32_767


def products_bought_together(gold: DataFrame, k: int = 5, min_invoices: int = 10) -> DataFrame:
    """For every product, the ``k`` others with the highest lift among its sale lines' invoices.

    ``lift`` is how many times more invoices hold both products than if they were
    bought independently; ``confidence`` is the share of the product's invoices that
    hold the other one.  Pairs on fewer than ``min_invoices`` invoices do not count.
    Equal lifts go by ``other_code``; fractions are told apart exactly up to 3 billion
    invoices a product.  Lines without a stock code are left out.
    """
    sales = gold.where("NOT is_return AND invoice_id IS NOT NULL")
    invoices = sales.agg(F.count_distinct("invoice_id")).scalar()
    # Laid out by invoice, the rows of one stay together from here to its pairs.
    items = stored(sales.where("stock_code IS NOT NULL").select("invoice_id", "stock_code")
                   .repartition("invoice_id").distinct(), "items")
    held = items.groupBy("stock_code").agg(F.count("*").alias("held")).where(F.col("held") >= min_invoices)
    support = stored(global_row_number(held, [F.col("held").desc(), F.col("stock_code").asc()], "product"), "support")
    number = F.col("product").cast("smallint" if support.count() <= TWO_BYTES else "int")  # half the size, where it is enough
    numbered = items.join(support.select("stock_code", "product"), "stock_code").select("invoice_id", number.alias("stock_code"))
    counts = stored(pair_counts(numbered).where(F.col("together") >= min_invoices), "pairs")
    codes = support.select("product", "stock_code")
    pairs = (counts.join(codes.toDF("low", "low_code"), "low").join(codes.toDF("high", "high_code"), "high")
             .select(F.col("low_code").alias("low"), F.col("high_code").alias("high"), "together"))

    sides = (pairs.select(F.col("low").alias("stock_code"), F.col("high").alias("other_code"), "together")
             .union(pairs.select("high", "low", "together")))
    counted = (sides.join(support.select("stock_code", "held"), "stock_code")
               .join(support.select(F.col("stock_code").alias("other_code"), F.col("held").alias("other_held")), "other_code"))
    # For one product, lift grows with this fraction alone.
    share = F.col("together").cast("decimal(18,0)") / F.col("other_held").cast("decimal(18,0)")
    best = Window.partitionBy("stock_code").orderBy(share.desc(), "other_code")
    total = F.lit(invoices).cast("double")
    return (counted.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("stock_code", "rank", "other_code", "together",
                    (F.col("together") / F.col("held")).alias("confidence"),
                    (F.col("together") * total / (F.col("held").cast("double") * F.col("other_held"))).alias("lift")))


def pair_counts(items: DataFrame, part: int = PART) -> DataFrame:
    """``together``, the invoices that hold both ``low`` and ``high``, for all pairs of codes that share one.

    ``items`` has distinct rows of ``invoice_id`` and ``stock_code``, which may be text or a number.
    """
    parts = (items.groupBy("invoice_id").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
             .where("parts > 1"))
    dealt = (items.join(stored(parts, "long_invoices"), "invoice_id", "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("stock_code"), "parts").cast("int"))
             .withColumn("met", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    rows = dealt.groupBy("invoice_id", F.least("own", "met").alias("a"), F.greatest("own", "met").alias("b")).agg(
        F.collect_list(F.when(F.col("own") <= F.col("met"), F.col("stock_code"))).alias("left"),
        F.collect_list(F.when(F.col("own") > F.col("met"), F.col("stock_code"))).alias("right"))
    return counted_pairs(rows.select(F.explode(F.array(
        F.struct(F.col("left").alias("ones"), F.when(F.col("a") == F.col("b"), F.col("left")).otherwise(F.col("right")).alias("others")),
        F.struct(F.col("right").alias("ones"), F.col("left").alias("others")))).alias("met")).select("met.*"))


def counted_pairs(met: DataFrame) -> DataFrame:
    """How often each ``low`` < ``high`` comes up as ``together``, with ``high`` in ``ones`` and ``low`` in ``others``."""
    lists = (met.select(F.explode("ones").alias("high"), "others")
             .select("high", F.filter("others", lambda other: other < F.col("high")).alias("lows")).where(F.size("lows") > 0))
    return (lists.repartition("high").select(F.explode("lows").alias("low"), "high")
            .groupBy("low", "high").agg(F.count("*").alias("together")))
