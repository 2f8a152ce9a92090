"""Physical plans: filters reach the scan, month reads prune partitions, no Python UDF."""

import pytest

from tests.support import data_dir
from tillroll import schema as S
from tillroll.operators import bronze as B
from tillroll.operators import cleaning as C
from tillroll.operators import features as G
from tillroll.operators import marts as M
from tillroll.plans import jobs
from tillroll.sources import layers as L
from tillroll.sources import tables as T


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def test_cleaning_filters_pushed_into_scan(spark, tables):
    p = plan(C.silver_lines(B.to_bronze(T.read_invoice_lines(spark, tables))))
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(invoice)" in p
    assert "StringStartsWith(invoice,C)" in p


def test_lines_are_shuffled_once_for_each_layer(spark, tables):
    silver = C.silver_lines(L.by_month(B.to_bronze(T.read_invoice_lines(spark, tables)), "invoice_id"))
    gold = G.gold_lines(jobs.silver_rows(spark, tables))
    for df in (silver, gold):
        p = plan(df)
        assert p.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in p


def test_month_read_prunes_partitions(spark, tables, workdir):
    L.write_layer(jobs.gold_rows(spark, tables), workdir + "/gold")
    month = L.read_layer(spark, workdir + "/gold", S.GOLD, year=2022, month=3)
    p = plan(month)
    assert "PartitionFilters: [isnotnull(year" in p and "(year#" in p and "= 2022)" in p


def test_no_python_in_jobs(spark, tables):
    gold = jobs.gold_rows(spark, tables)
    for df in (gold, M.fact_invoices(gold), M.dim_products(gold), jobs.find_invoice(spark, tables),
               jobs.monthly_rfm_snapshots(spark, tables)):
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_column_pruning_on_report(spark, tables):
    p = plan(jobs.bronze_rows(spark, tables).groupBy("country").count())
    assert "ReadSchema: struct<country:string>" in p


def test_no_cross_join_or_python_in_any_job(spark, tables):
    from tillroll.plans.sql import names
    for name in names() + ["quantity_summary", "approx_distinct_by_country", "segment_migration"]:
        p = plan(getattr(jobs, name)(spark, tables))
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert banned not in p, (name, banned)
