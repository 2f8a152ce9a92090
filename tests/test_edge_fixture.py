"""Cleaning, features and marts on fifteen made-up lines with every edge case."""

import pytest
from pyspark.sql import functions as F

from tests.fixtures import write_tables
from tillroll.operators import cleaning as C
from tillroll.operators import marts as M
from tillroll.plans import jobs


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")))


def report(spark, edge):
    return {r["metric"]: r["count"] for r in jobs.cleaning_quality_report(spark, edge).collect()}


def test_quality_report_charges_first_rule(spark, edge):
    r = report(spark, edge)
    assert r == {
        "Bronze rows": 15.0, "Removed: no customer": 2.0, "Removed: cancelled": 2.0,
        "Removed: price": 1.0, "Removed: duplicate": 1.0, "Removed: outlier": 2.0,
        "Removed: no description": 1.0, "Silver rows": 6.0, "Total removed": 9.0,
        "Retention percent": 40.0,
    }


def test_quality_report_metric_order(spark, edge):
    assert [r["metric"] for r in jobs.cleaning_quality_report(spark, edge).collect()] == C.REPORT_METRICS


def test_silver_keeps_null_time_and_return(spark, edge):
    silver = jobs.silver_rows(spark, edge)
    rows = silver.collect()
    assert len(rows) == 6
    assert sum(r["is_return"] for r in rows) == 1
    assert sum(r["invoice_ts"] is None for r in rows) == 1
    assert {r["invoice_id"] for r in rows} == {"1001", "1002", "1003", "1010"}


def test_removed_lines_plus_silver_give_bronze(spark, edge):
    bronze = jobs.bronze_rows(spark, edge)
    removed = C.removed_lines(bronze)
    silver = C.silver_lines(bronze)
    back = removed.drop("rule").unionByName(silver.drop("is_return"))
    assert back.exceptAll(bronze).count() == 0 and bronze.exceptAll(back).count() == 0
    by_rule = {r["rule"]: r["n"] for r in removed.groupBy("rule").agg(F.count("*").alias("n")).collect()}
    assert by_rule == {"no customer": 2, "cancelled": 2, "price": 1, "duplicate": 1, "outlier": 2,
                       "no description": 1}


def test_gold_revenue_and_fan_out(spark, edge):
    gold = jobs.gold_rows(spark, edge)
    assert gold.count() == 6
    assert round(gold.agg(F.sum("revenue")).first()[0], 2) == 147.00
    fan = jobs.gold_rows(spark, edge, fan_out=True)
    assert fan.count() == 8
    assert round(fan.agg(F.sum("revenue")).first()[0], 2) == 172.00


def test_gold_time_features_null_with_time(spark, edge):
    gold = jobs.gold_rows(spark, edge)
    row = gold.where(F.col("invoice_id") == "1010").first()
    assert row["hour"] is None and row["day_name"] is None and row["month_name"] is None
    first = gold.where((F.col("invoice_id") == "1001") & (F.col("stock_code") == "A1")).first()
    assert (first["hour"], first["day_of_week"], first["day_name"], first["month_name"]) == (8, 4, "Wednesday",
                                                                                            "December")
    assert first["basket_size"] == 2
    assert first["customer_total_spend"] == pytest.approx(15 + 20 + 100)


def test_popularity_ranks_pairs(spark, edge):
    ranks = [(r["stock_code"], r["description"], r["total_quantity"], r["popularity_rank"])
             for r in jobs.product_popularity(spark, edge).orderBy("popularity_rank").collect()]
    assert ranks == [("B2", "BLUE BAG", 10002, 1), ("A1", "RED MUG", 6, 2), ("A1", "MUG RED", 4, 3),
                     ("C3", "TEA TIN", 3, 4)]


def test_invoice_header_from_earliest_line(spark, edge):
    headers = {r["invoice_id"]: r for r in jobs.invoice_headers(spark, edge).collect()}
    assert len(headers) == 4
    h = headers["1001"]
    assert (h["total_items"], h["hour"], h["has_returns"]) == (2, 8, False)
    assert headers["1002"]["has_returns"] is True
    assert headers["1010"]["invoice_date"] is None


def test_customer_first_country_and_segments(spark, edge):
    gold = jobs.gold_rows(spark, edge)
    customers = {r["customer_id"]: r for r in M.dim_customers(gold).collect()}
    assert set(customers) == {1, 2, 3}
    assert customers[1]["country"] == "United Kingdom"
    assert customers[1]["frequency"] == 2
    literal = {r["customer_id"]: r for r in M.dim_customers(gold, best_is_high=False).collect()}
    for cid in customers:
        assert customers[cid]["rfm_score"] + literal[cid]["rfm_score"] in (5, 6, 7)


def test_one_time_buyers(spark, edge):
    r = jobs.retention_metrics(spark, edge).first()
    assert (r["total_customers"], r["one_time"], r["repeat"]) == (3, 2, 1)


def test_product_dimension_returns_repeat_per_code(spark, edge):
    products = {(r["stock_code"], r["description"]): r for r in jobs.product_documents(spark, edge).collect()}
    assert len(products) == 4
    assert products[("B2", "BLUE BAG")]["total_returns"] == 1
    assert products[("A1", "RED MUG")]["total_returns"] == 0
    assert products[("B2", "BLUE BAG")]["return_rate"] == pytest.approx(1 / 10003 * 100)


def test_dataset_summary_counts_null_as_value(spark, edge):
    r = jobs.dataset_summary(spark, edge).first()
    assert (r["rows"], r["columns"], r["null_times"]) == (15, 10, 1)
    assert r["invoices"] == 11 + 1
    assert r["customers"] == 3 + 1


def test_empty_input(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), lines=[])
    r = report(spark, folder)
    assert r["Bronze rows"] == 0 and r["Retention percent"] is None
    k = jobs.dashboard_kpis(spark, folder).first()
    assert (k["total_orders"], k["active_customers"], k["total_revenue"], k["avg_invoice_value"]) == (0, 0, 0.0, 0.0)
    assert jobs.retention_metrics(spark, folder).first()["repeat_percent"] is None
    assert jobs.customer_documents(spark, folder).count() == 0
    assert jobs.product_documents(spark, folder).count() == 0


def test_single_grouping_outputs_equal_separate_operators(spark, edge):
    bronze = jobs.bronze_rows(spark, edge)
    out = C.clean_with_accounting(bronze)
    assert sorted(map(tuple, out.silver.collect()), key=str) == sorted(map(tuple, C.silver_lines(bronze).collect()),
                                                                      key=str)
    assert out.report.collect() == C.quality_report(bronze).collect()
    assert (sorted(map(tuple, out.removed.collect()), key=str)
            == sorted(map(tuple, C.removed_lines(bronze).collect()), key=str))
