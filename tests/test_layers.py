"""Stored layers: removed copies, restarts from a stage, and which layers a job builds."""

import pytest
from pyspark.sql import functions as F
from tests.support import as_multiset, data_dir
from tillroll import schema as S
from tillroll.operators import cleaning as C
from tillroll.operators import features as G
from tillroll.operators import marts as M
from tillroll.plans import jobs


def test_removed_and_cleaned_lines_give_back_bronze(spark, monkeypatch):
    monkeypatch.setattr(C, "COPIES_AT_ONCE", 3)
    bronze = jobs.bronze_rows(spark, data_dir("odd")).limit(200)
    kept = bronze.where(C.has_customer() & C.not_cancelled() & C.valid_price()).limit(1)
    bronze = bronze.union(kept.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(10)))).drop("n")).checkpoint()
    out = C.clean_with_accounting(bronze)
    both = out.silver.select(*bronze.columns).union(out.removed.select(*bronze.columns))
    assert as_multiset(both.collect()) == as_multiset(bronze.collect())
    assert out.removed.where("rule = 'duplicate'").count() >= 10


def test_invoice_features_reach_all_lines(spark):
    # Made-up lines: an invoice over two months, one without a time, and lines without an invoice or a customer.
    rows = [("1", "A", 2, "2011-01-31 23:59:00", 1), ("1", "B", 1, "2011-02-01 00:01:00", 1), ("2", "A", 3, None, 1),
            (None, "A", 5, "2011-01-05 10:00:00", 2), ("3", "B", 7, "2011-01-05 10:00:00", None)]
    silver = spark.createDataFrame(rows, "invoice_id string, stock_code string, quantity int, t string, customer_id long").select(
        "invoice_id", "stock_code", F.lit("MUG").alias("description"), "quantity", F.to_timestamp("t").alias("invoice_ts"),
        F.lit(1.0).alias("price"), "customer_id", F.lit("France").alias("country"), F.year("t").alias("year"),
        F.month("t").alias("month"), F.lit(False).alias("is_return"))
    found = G.gold_lines(silver).select("quantity", "basket_size", "customer_total_spend", "popularity_rank").collect()
    assert sorted(map(tuple, found)) == [(1, 2, 6.0, 2), (2, 2, 6.0, 1), (3, 1, 6.0, 1), (5, None, 5.0, 1), (7, 1, None, 2)]


def test_names_of_ranked_products_are_not_shuffled_with_lines(spark):
    # Made-up lines: one product with a rank, one that was only returned.
    silver = spark.createDataFrame([("1", "A", "MUG", 2), ("1", "B", "JUG", -1)], "invoice_id string, stock_code string, description string, quantity int").withColumns(
        {"invoice_ts": F.lit(None).cast("timestamp"), "price": F.lit(1.0), "customer_id": F.lit(1).cast("bigint"), "country": F.lit("France"),
         "year": F.lit(None).cast("int"), "month": F.lit(None).cast("int"), "is_return": F.col("quantity") < 0})
    ranked = G.add_popularity_rank(silver, G.product_popularity(silver))
    assert {(r["stock_code"], r["description"]) for r in G._unnamed(ranked).collect()} == {(None, None), ("B", "JUG")}
    found = G.gold_lines(silver).select("stock_code", "description", "popularity_rank").collect()
    assert {tuple(r) for r in found} == {("A", "MUG", 1), ("B", "JUG", None)}


def test_invoice_lines_are_shuffled_before_they_are_listed(spark):
    plan = M.fact_invoices(spark.createDataFrame([], S.GOLD))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "REPARTITION_BY_COL" in plan


def test_fan_out_multiplies_finished_lines(spark):
    ranks = spark.createDataFrame([("A", "MUG", 1), ("A", "CUP", 2)], "stock_code string, description string, popularity_rank int")
    plan = G.gold_lines(spark.createDataFrame([], S.SILVER), fan_out=True, ranks=ranks)._jdf.queryExecution().optimizedPlan().toString()
    assert "elt(" in plan and "elt(" not in plan.split("Join")[0]
