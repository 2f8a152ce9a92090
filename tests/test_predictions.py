"""Predictions beat simple guesses on held-back lines and learn nothing from later ones."""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from tests.support import as_multiset, data_dir
from tillroll.operators import demand, repurchase
from tillroll.plans import jobs


@pytest.fixture(scope="module")
def gold(spark):
    return jobs.gold_rows(spark, data_dir("sf0.01"))


def test_buyers_have_higher_chances(gold):
    found = repurchase.repurchase_prediction(gold).toPandas()
    yes, no = found.probability[found.bought].values, found.probability[~found.bought].values
    better = (yes[:, None] > no).mean() + (yes[:, None] == no).mean() / 2
    assert len(found) == found.customer_id.nunique() >= 500 and found.probability.between(0, 1).all()
    assert better >= 0.6 and abs(found.probability.mean() - found.bought.mean()) <= 0.15


def test_later_purchases_change_only_the_outcome(gold):
    as_of = datetime.datetime(2023, 3, 1, 12, 0)
    whole = repurchase.repurchase_prediction(gold, as_of).toPandas().set_index("customer_id").sort_index()
    cut = repurchase.repurchase_prediction(gold.where(F.col("invoice_ts") < F.lit(as_of)), as_of).toPandas().set_index("customer_id")
    assert abs(whole.probability - cut.sort_index().probability).max() < 1e-6 and not cut.bought.any()
    bought = gold.where(~F.col("is_return") & F.col("invoice_ts").between(F.lit(as_of), F.lit(as_of + datetime.timedelta(days=90))))
    assert set(whole.index[whole.bought]) == {r[0] for r in bought.select("customer_id").distinct().collect()} & set(whole.index)


def test_customers_are_scored_without_a_past_to_learn_from(gold):
    customer = gold.where("NOT is_return AND invoice_ts IS NOT NULL").first()["customer_id"]
    alone = repurchase.repurchase_prediction(gold.where(F.col("customer_id") == customer), datetime.datetime(2030, 1, 1)).collect()
    assert [r["customer_id"] for r in alone] == [customer] and 0 <= alone[0]["probability"] <= 1
    assert repurchase.repurchase_prediction(gold.limit(0)).count() == 0


@pytest.mark.parametrize("year, month", [(None, None), (2023, 6), (2023, 9)])
def test_forecast_beats_repeating_the_last_month(gold, year, month):
    found = demand.product_demand_forecast(gold, year, month).toPandas()
    sales = gold.where("NOT is_return AND invoice_ts IS NOT NULL").groupBy("stock_code", F.expr("year * 12 + month - 1").alias("m")).agg(
        F.sum("quantity").alias("units")).toPandas()
    target = year * 12 + month - 1 if year else sales.m.max()
    now, before = (sales[sales.m == m].set_index("stock_code").units for m in (target, target - 1))
    assert set(found.stock_code) == set(sales[sales.m < target].stock_code) and (found.forecast_units >= 0).all()
    assert (found.actual_units == found.stock_code.map(now).fillna(0)).all()
    repeated = (found.stock_code.map(before).fillna(0) - found.actual_units).abs().sum()
    assert (found.forecast_units - found.actual_units).abs().sum() < repeated


def test_forecast_learns_nothing_from_the_month_or_later(gold):
    whole = demand.product_demand_forecast(gold, 2022, 4).select("stock_code", "forecast_units").collect()
    cut = demand.product_demand_forecast(gold.where("year * 12 + month < 2022 * 12 + 4"), 2022, 4)
    assert as_multiset(whole) == as_multiset(cut.select("stock_code", "forecast_units").collect())
    assert cut.agg(F.sum("actual_units")).first()[0] == 0
    assert demand.product_demand_forecast(gold.limit(0)).count() == 0


def test_seasons_count_as_far_as_the_years_agree():
    units = {m: 100.0 for m in range(36)} | {11: 300.0, 23: 200.0, 35: 400.0, 5: 300.0}
    found = demand.seasons(units)
    assert found[11] == pytest.approx(2400 / 1300) and found[5] == 1.0
    assert set(demand.seasons({0: 5.0}).values()) == {1.0} == set(demand.seasons({}).values())


def test_days_are_counted_without_copying_purchases(spark):
    # Made-up purchases: two on one day, one 40 days earlier, one after the date.
    at = datetime.datetime(2022, 6, 1, 12)
    ages = [(5.0, 1.0), (5.25, 2.0), (45.0, 4.0), (-3.0, 8.0)]
    rows = [(1, at - datetime.timedelta(days=age), revenue) for age, revenue in ages]
    facts = repurchase.facts_at(spark.createDataFrame(rows, "customer_id bigint, invoice_ts timestamp, revenue double"), [at])
    assert "Expand" not in facts._jdf.queryExecution().executedPlan().toString()
    (found,) = facts.collect()
    assert [round(math.expm1(found[f"days_{d}"])) for d in repurchase.RECENT] == [1, 2, 2, 2]
    assert found["bought"] and round(math.expm1(found["revenue"])) == 7
