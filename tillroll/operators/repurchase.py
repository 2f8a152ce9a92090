"""How likely each customer is to buy again soon.

A logistic regression learns from the past: at several earlier dates, what was
known of every customer by then, and whether the customer bought in the time
after.  The same facts as of today then give the chance for the time ahead.
Lines are reduced to one row for every time a customer bought before anything else.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored

HORIZON = timedelta(days=90)
PAST_DATES = 4          # a year of horizons, so that every season is learned from
RECENT = (30, 90, 180, 365)
FACTS = ["since_last", "since_first", "pace", "overdue", *(f"days_{d}" for d in RECENT), "revenue"]
PRIOR = 2.0             # customers that the share of buyers is drawn towards one half by, where no model can be fitted


def repurchase_prediction(gold: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Every customer with a purchase before ``as_of``: the chance to buy in the 90 days from then, and whether it happened.

    ``as_of`` is by default 90 days before the latest purchase.  Only purchases
    before it are learned from; later ones show in ``bought`` alone.  Without a single
    customer who did and one who did not buy again in the past, everyone gets the same chance.
    """
    purchases = stored(gold.where("NOT is_return AND invoice_ts IS NOT NULL AND customer_id IS NOT NULL")
                       .groupBy("customer_id", "invoice_ts").agg(F.sum("revenue").alias("revenue")), "purchases")
    if as_of is None:
        latest = purchases.agg(F.max("invoice_ts")).first()[0]
        as_of = (latest or datetime(1970, 4, 1)) - HORIZON
    past = purchases.where(F.col("invoice_ts") < F.lit(as_of))
    examples = stored(facts_at(past, [as_of - HORIZON * k for k in range(1, PAST_DATES + 1)]), "examples")
    now = facts_at(past, [as_of]).drop("bought")

    seen = examples.agg(F.count("*").alias("n"), F.count_if("bought").alias("bought")).first()
    if 0 < seen["bought"] < seen["n"]:
        vectors = VectorAssembler(inputCols=FACTS, outputCol="facts")
        model = LogisticRegression(featuresCol="facts", labelCol="label", regParam=0.001).fit(
            vectors.transform(examples.withColumn("label", F.col("bought").cast("double"))))
        odds = sum((F.lit(float(w)) * F.col(name) for name, w in zip(FACTS, model.coefficients)), F.lit(float(model.intercept)))
        scored = now.withColumn("probability", 1 / (1 + F.exp(-odds)))
    else:
        scored = now.withColumn("probability", F.lit((seen["bought"] + PRIOR / 2) / (seen["n"] + PRIOR)))

    after = purchases.where(F.col("invoice_ts").between(F.lit(as_of), F.lit(as_of + HORIZON))).select("customer_id").distinct()
    return scored.join(after.withColumn("bought", F.lit(True)), "customer_id", "left").select(
        "customer_id", "probability", F.coalesce("bought", F.lit(False)).alias("bought"))


def facts_at(purchases: DataFrame, dates: list[datetime]) -> DataFrame:
    """What was known of each customer at each of ``dates``, and whether a purchase followed within the horizon."""
    at = F.explode(F.array(*[F.lit(d) for d in dates])).alias("date")
    age = (F.unix_micros("date") - F.unix_micros("invoice_ts")) / 86_400_000_000
    rows = purchases.repartition("customer_id").select("*", at).withColumn("age", age)
    before = F.col("age") > 0
    # One row a day first: days are then counted without another copy of the rows for each span of time.
    days = rows.groupBy("customer_id", "date", F.to_date("invoice_ts").alias("day")).agg(
        F.min(F.when(before, F.col("age"))).alias("last"), F.max(F.when(before, F.col("age"))).alias("first"),
        F.sum(F.when(before, F.col("revenue"))).alias("spent"),
        F.bool_or(~before & (F.col("age") >= -HORIZON.days)).alias("bought"))
    known = days.groupBy("customer_id", "date").agg(
        F.min("last").alias("last"), F.max("first").alias("first"), F.count("last").alias("visits"),
        *[F.count_if(F.col("last") <= d).alias(f"visits_{d}") for d in RECENT],
        F.sum("spent").alias("spent"), F.bool_or("bought").alias("bought")).where("last IS NOT NULL")
    pace = (F.col("first") - F.col("last") + HORIZON.days) / F.col("visits")  # days from one visit to the next
    return known.select(
        "customer_id", "bought", F.log1p("last").alias("since_last"), F.log1p("first").alias("since_first"),
        F.log1p(pace).alias("pace"), F.log1p(F.col("last") / pace).alias("overdue"),
        *[F.log1p(f"visits_{d}").alias(f"days_{d}") for d in RECENT],
        F.log1p(F.greatest("spent", F.lit(0.0))).alias("revenue"))
