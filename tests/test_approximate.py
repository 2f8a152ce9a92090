"""Approximate distinct counts and quartiles stay within their stated error."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from tillroll.operators import profiling as P
from tillroll.plans import jobs


def _within(est, exact):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approx_by_month(spark, scale):
    tables = data_dir(scale)
    silver = jobs.silver_rows(spark, tables).where(~F.col("is_return") & F.col("invoice_ts").isNotNull())
    exact = {(r["year"], r["month"]): r for r in silver.groupBy("year", "month").agg(
        F.count("*").alias("lines"), F.count_distinct("customer_id").alias("c"),
        F.count_distinct("invoice_id").alias("o")).collect()}
    got = jobs.approx_distinct_customers_by_month(spark, tables).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r["year"], r["month"])]
        assert r["lines"] == e["lines"]
        assert _within(r["approx_customers"], e["c"]) and _within(r["approx_orders"], e["o"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_approx_by_country(spark, scale):
    tables = data_dir(scale)
    sales = jobs.gold_rows(spark, tables).where(~F.col("is_return"))
    exact = {r["country"]: r for r in sales.groupBy("country").agg(
        F.sum("revenue").alias("rev"), F.count_distinct("customer_id").alias("c"),
        F.count_distinct("invoice_id").alias("o")).collect()}
    for r in jobs.approx_distinct_by_country(spark, tables).collect():
        e = exact[r["country"]]
        assert r["revenue"] == pytest.approx(e["rev"])
        assert _within(r["approx_customers"], e["c"]) and _within(r["approx_orders"], e["o"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quantity_summary_bounds(spark, scale):
    tables = data_dir(scale)
    values = sorted(r[0] for r in P.deduplicated_before_outliers(jobs.bronze_rows(spark, tables))
                    .where(F.col("quantity").isNotNull()).select("quantity").collect())
    got = jobs.quantity_summary(spark, tables).first()
    n = len(values)
    assert got["count"] == n and got["min"] == values[0] and got["max"] == values[-1]
    assert got["mean"] == pytest.approx(sum(values) / n)
    for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        target = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == got[col]]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
