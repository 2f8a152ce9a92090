"""Product records, unusual invoices, recommendations and the erasure of customers."""

import datetime

import pytest
from pyspark.sql import functions as F
from tests.support import as_multiset, close_rows, data_dir, duck
from tillroll.operators import bronze, catalogue, cleaning, features, marts, recommendations, reports, unusual
from tillroll.plans.sql import reference_sql
from tillroll.session import stored
from tillroll.sources import tables as T

START = datetime.datetime(2022, 1, 1, 9, 0)
SALE = "customer_id bigint, invoice_id string, stock_code string, price double, quantity int, invoice_ts timestamp"


def sales(spark, rows):
    """Gold lines with the columns that the operators below read; the rows are made up for the tests."""
    return spark.createDataFrame(rows, SALE).withColumns({
        "is_return": F.col("quantity") < 0, "revenue": F.col("price") * F.col("quantity"), "country": F.lit("France")})


@pytest.fixture(scope="module")
def gold(spark):
    return features.line_features(stored(cleaning.silver_lines(bronze.to_bronze(T.read_invoice_lines(spark, data_dir("sf0.01")))), "silver"))


def test_spellings_of_a_product_are_merged(spark):
    # Made-up spellings: inner and outer white space, lower case, a sharp s, an accent, an empty name, a tie.
    rows = [("a1", "red  mug "), ("A1 ", "RED MUG"), ("A1", "?"), ("b", "straße"), ("B", "STRASSE"), ("B", "café"),
            ("c", " "), ("d", "zz"), ("d", "aa"), ("d", "b")]
    found = {r[0]: tuple(r)[1:] for r in catalogue.product_catalogue(spark.createDataFrame(rows, "stock_code string, description string")).collect()}
    assert found == {"A1": (["A1", "A1 ", "a1"], "RED MUG", ["?"], 3), "B": (["B", "b"], "STRASSE", ["CAFÉ"], 3),
                     "C": (["c"], None, [], 1), "D": (["d"], "AA", ["B", "ZZ"], 3)}


def test_catalogue_matches_reference_sql(gold):
    want = duck(data_dir("sf0.01")).sql(reference_sql("product_catalogue")).fetchall()
    assert close_rows(catalogue.product_catalogue(gold).collect(), want)


def test_an_invoice_of_exactly_the_factor_is_usual(spark):
    day = [START + datetime.timedelta(days=d) for d in range(9)]
    rows = [(1, f"a{d}", "X", 0.1, 1, day[d]) for d in range(5)]
    rows += [(1, "exact", "X", 0.1, 5, day[5]), (1, "same minute", "X", 0.51, 1, day[5]), (1, "undated", "X", 99.0, 1, None)]
    rows += [(2, f"b{d}", "X", 1.0, 1, day[d]) for d in range(4)] + [(2, "too few before", "X", 99.0, 1, day[5])]
    found = unusual.unusual_invoices(sales(spark, rows)).collect()
    assert [(r["invoice_id"], r["earlier_invoices"]) for r in found] == [("same minute", 5)]
    assert found[0]["usual_revenue"] == pytest.approx(0.1)


def test_suggestions_stay_in_the_range_of_the_customer(spark):
    # 2 made-up groups of 100 customers; each buys 8 of the 25 products of its own range.
    rows = [(c, f"i{c}", f"{c % 2}-{(c * 7 + p * p) % 25:02d}", 1.0, 1, START) for c in range(200) for p in range(8)]
    rows += [(999, "later", "0-00", 1.0, 1, START + datetime.timedelta(days=120))]
    as_of = START + datetime.timedelta(days=30)
    found = recommendations.customer_recommendations(sales(spark, rows), as_of=as_of).toPandas()
    assert set(found.groupby("customer_id")["rank"].agg(sorted).map(tuple)) == {tuple(range(1, 11))} and found.customer_id.nunique() == 200
    assert (found.stock_code.str[0].astype(int) == found.customer_id % 2).mean() >= 0.9
    owned = {(c, code) for c, _, code, *_ in rows}
    assert not owned & set(zip(found.customer_id, found.stock_code)) and not found.duplicated(["customer_id", "stock_code"]).any()


def test_suggestions_are_bought_about_as_often_as_the_most_popular_products(gold):
    found = recommendations.customer_recommendations(gold).toPandas()
    lines = gold.where("NOT is_return AND invoice_ts IS NOT NULL").select("customer_id", "stock_code", "invoice_ts").toPandas()
    late = lines.invoice_ts >= lines.invoice_ts.max() - datetime.timedelta(days=90)
    before = lines[~late].drop_duplicates(["customer_id", "stock_code"])
    after = lines[late].groupby("customer_id").stock_code.agg(set).to_dict()
    popular = before.stock_code.value_counts().index
    tried = hits = 0
    for customer, owned in before.groupby("customer_id").stock_code.agg(set).items():
        best = [code for code in popular if code not in owned][:10]
        tried, hits = tried + len(best), hits + len(after.get(customer, set()) & set(best))
    print("bought:", found.bought.mean(), "of popular products:", hits / tried)
    assert len(found) == tried and found.bought.mean() >= 0.75 * hits / tried


def test_products_of_the_customer_get_no_score(spark):
    # Made-up purchases: 1 and 2 share A and B; only 2 has C.
    rows = [(1, "A"), (1, "B"), (2, "A"), (2, "B"), (2, "C")]
    owned = spark.createDataFrame([(*r, START) for r in rows], "customer_id bigint, stock_code string, last timestamp")
    products = spark.createDataFrame([("A", 2, 1), ("B", 2, 2), ("C", 1, 3)], "stock_code string, buyers bigint, place int")
    found = recommendations.neighbour_scores(owned, products).select("customer_id", "stock_code", "score").collect()
    assert [tuple(r) for r in found] == [(1, "C", 2.0)]


def test_orders_of_a_product_are_counted_without_its_texts(spark):
    # Made-up sales: a product twice in one invoice, one without a description, and sales in two countries.
    rows = [("1", "A", "MUG", "France"), ("1", "A", "MUG", "France"), ("2", "A", "MUG", "Spain"), ("2", "A", None, "Spain")]
    gold = spark.createDataFrame(rows, "invoice_id string, stock_code string, description string, country string").withColumns(
        {"is_return": F.lit(False), "quantity": F.lit(2), "revenue": F.lit(3.0), "price": F.lit(1.5)})
    found = marts.product_metrics(gold)
    assert "hashpartitioning(stock_code" not in found._jdf.queryExecution().executedPlan().toString()
    assert as_multiset(found.collect()) == as_multiset(
        [("A", "MUG", 6, 9.0, 2, 1.5, ["France", "Spain"], 2), ("A", None, 2, 3.0, 1, 1.5, ["Spain"], 1)])


def test_reach_is_counted_for_reported_products_only(spark):
    # Made-up sales: the product without a description leads.
    rows = [("A", None, 1, "France", 9.0), ("A", None, 2, "France", 9.0), ("B", "MUG", 1, "Spain", 5.0), ("C", "JUG", 1, "Spain", 1.0)]
    gold = spark.createDataFrame(rows, "stock_code string, description string, customer_id bigint, country string, revenue double").withColumns(
        {"is_return": F.lit(False), "quantity": F.lit(1), "price": F.col("revenue")})
    found = reports.top_products_by_revenue(gold, 2)
    assert "Join" in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("A", None, 2, 18.0, 9.0, 2, 1), ("B", "MUG", 1, 5.0, 5.0, 1, 1)]
