"""Laws the layers obey on the real tables: accounting, row counts, idempotence, repartitioning."""

import pytest
from pyspark.sql import functions as F

from tests.support import as_multiset, data_dir
from tillroll.operators import cleaning as C
from tillroll.operators import features as G
from tillroll.operators import marts as M
from tillroll.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    return data_dir(request.param)


def test_removals_plus_silver_equal_bronze(spark, tables):
    r = {row["metric"]: row["count"] for row in jobs.cleaning_quality_report(spark, tables).collect()}
    removed = sum(v for k, v in r.items() if k.startswith("Removed:"))
    assert removed == r["Total removed"]
    assert r["Silver rows"] + r["Total removed"] == r["Bronze rows"]


def test_quarantine_counts_match_report(spark, tables):
    bronze = jobs.bronze_rows(spark, tables)
    counts = {row["rule"]: row["n"] for row in
              C.removed_lines(bronze).groupBy("rule").agg(F.count("*").alias("n")).collect()}
    report = {row["metric"]: row["count"] for row in C.quality_report(bronze).collect()}
    for rule in C.RULE_NAMES:
        assert counts.get(rule, 0) == report[f"Removed: {rule}"]


def test_cleaning_is_idempotent(spark, tables):
    silver = jobs.silver_rows(spark, tables)
    again = C.silver_lines(silver.drop("is_return"))
    assert again.count() == silver.count()


def test_gold_keeps_silver_rows_and_invoice_revenue(spark, tables):
    silver = jobs.silver_rows(spark, tables)
    gold = G.gold_lines(silver)
    assert gold.count() == silver.count()
    line_revenue = gold.agg(F.sum("revenue")).first()[0] or 0.0
    invoices = M.invoice_headers(gold)
    assert (invoices.agg(F.sum("total_revenue")).first()[0] or 0.0) == pytest.approx(line_revenue)
    docs = M.fact_invoices(gold)
    assert docs.agg(F.sum(F.size("line_items"))).first()[0] == gold.count()


def test_fan_out_row_count_law(spark, tables):
    silver = jobs.silver_rows(spark, tables)
    ranks = G.product_popularity(silver)
    per_code = ranks.groupBy("stock_code").agg(F.count("*").alias("k"))
    expected = (silver.join(per_code, "stock_code", "left")
                .agg(F.sum(F.greatest(F.coalesce("k", F.lit(1)), F.lit(1)))).first()[0] or 0)
    assert G.gold_lines(silver, fan_out=True, ranks=ranks).count() == expected


def test_results_survive_repartitioning(spark, tables):
    silver = jobs.silver_rows(spark, tables)
    a = M.dim_customers(G.gold_lines(silver)).collect()
    b = M.dim_customers(G.gold_lines(silver.repartition(13, "country"))).collect()
    assert as_multiset(a) == as_multiset(b)


def test_single_grouping_outputs_equal_separate_operators(spark, tables):
    bronze = jobs.bronze_rows(spark, tables)
    out = C.clean_with_accounting(bronze)
    assert as_multiset(out.silver.collect()) == as_multiset(C.silver_lines(bronze).collect())
    assert out.report.collect() == C.quality_report(bronze).collect()
    assert as_multiset(out.removed.collect()) == as_multiset(C.removed_lines(bronze).collect())
