"""Late lines, the landing calendar, origins of cancelled lines and pairs of products on lines made up for the tests."""

import collections
import datetime
import itertools
import random

from pyspark.sql import functions as F

from tests.support import as_multiset
from tillroll import schema as S
from tillroll.operators import arrivals, baskets, cancellations
from tillroll.operators import cleaning as C
from tillroll.operators.bronze import to_bronze

DAY = datetime.datetime(2022, 3, 1, 9, 30)


def raw(spark, lines):
    """Lines of (day of arrival, invoice, code, quantity, time, price, country)."""
    rows = [(inv, code, "MUG", q, ts, price, 7, country, DAY + datetime.timedelta(days=day), f"day-{day}")
            for day, inv, code, q, ts, price, country in lines]
    return spark.createDataFrame(rows, S.RAW_LINES)


def test_late_lines_change_headers(spark):
    lines = [(0, "1", "A", 1, "3/1/22 8:00", 2.0, "France"), (1, "1", "A", 1, "3/1/22 8:00", 2.0, "France"),  # re-delivered
             (2, "1", "B", 1, "3/1/22 7:59", 0.001, "Spain"),                                                # earlier, elsewhere
             (3, "1", "C", 1, "3/1/22 8:05", 0.004, "France"),                                               # too cheap to count
             (4, "1", "D", 2, "3/1/22 8:05", 5.0, "France"), (4, "2", "D", 2, "3/1/22 8:05", 5.0, "France")]
    found = arrivals.late_line_invoice_changes(to_bronze(raw(spark, lines), keep_landing=True)).orderBy("arrival_day").collect()
    assert [(r["arrival_day"].day, r["invoice_id"], r["late_lines"], r["old_country"], r["new_country"]) for r in found] == [
        (3, "1", 1, "France", "Spain"), (5, "1", 1, "Spain", "Spain")]
    assert found[-1]["new_revenue"] == 12.005 and found[-1]["old_invoice_date"] == datetime.datetime(2022, 3, 1, 7, 59)


def test_landing_calendar_has_no_gaps(spark):
    lines = [(d, "1", "A", i, "3/1/22 8:00", 2.0, "France") for d in range(29) if d != 5 for i in range(4)]
    lines += [(30, "1", "A", i, "bad" if i else "", 2.0, "France") for i in range(10)] + [(31, "1", "A", 99, "3/1/22 8:00", None, "France")]
    days = arrivals.landing_monitor(raw(spark, lines)).collect()
    assert len(days) == 32 and sum(r["records"] for r in days) == len(lines)
    assert [r["alert"] for r in days] == [None] * 5 + ["missing"] + [None] * 23 + ["missing", "high", "low"]
    assert [r["redelivered"] for r in days] == [0] + [4 if d != 5 else 0 for d in range(1, 29)] + [0, 0, 0]
    assert (days[27]["usual_records"], days[28]["usual_records"], days[30]["unparsed_times"]) == (None, 27 * 4 / 28, 10)
    assert arrivals.landing_monitor(raw(spark, [])).count() == 0


def test_cancellations_find_the_latest_large_enough_purchase(spark):
    rng = random.Random(2)
    times = [f"3/{d}/22 8:{m:02}" for d in range(1, 9) for m in (0, 1)]
    lines = [(0, f"{'C' if (sold := rng.random() < 0.6) is False else ''}{rng.randrange(90)}", rng.choice("AB"),
              rng.choice([1, 2, 3, 7, 8, 255, 256, 9999, 10000]) * (1 if sold else -1), rng.choice(times), 1.0, "France") for _ in range(400)]
    lines += [(0, "C1", "A", q, "3/8/22 8:00", 1.0, "France") for q in (-20000, -2**31, 5, 0, None)] + [(0, "C2", "A", -1, "never", 1.0, "x")]
    bronze = to_bronze(raw(spark, lines)).checkpoint()
    silver = C.silver_lines(bronze)
    bought = silver.collect()
    want = []
    for c in bronze.where("invoice_id LIKE 'C%'").select(*S.SOURCE_COLUMNS).distinct().collect():
        fits = [p for p in bought if c["invoice_ts"] and (c["quantity"] or 0) < 0 and p["stock_code"] == c["stock_code"]
                and p["invoice_ts"] <= c["invoice_ts"] and p["quantity"] >= -c["quantity"]]
        latest = max((p["invoice_ts"] for p in fits), default=None)
        first = min((p["invoice_id"] for p in fits if p["invoice_ts"] == latest), default=None)
        want.append((*c, first, latest, (c["invoice_ts"].date() - latest.date()).days if latest else None))
    found = cancellations.cancelled_line_origins(bronze, silver).collect()
    assert as_multiset(found) == as_multiset(want) and sum(w[-1] is not None for w in want) > 50


def test_pairs_of_long_invoices_are_all_counted(spark):
    rng = random.Random(3)
    invoices = {str(i): rng.sample(range(40), n) for i, n in enumerate([40, 33, 2, 1, 7, 12, 25])}
    want = collections.Counter(p for codes in invoices.values() for p in itertools.combinations(sorted(map(str, codes)), 2))
    items = spark.createDataFrame([(i, str(c)) for i, codes in invoices.items() for c in codes], "invoice_id string, stock_code string")
    for part in (5, 200):
        assert {(r["low"], r["high"]): r["together"] for r in baskets.pair_counts(items, part).collect()} == want


def test_lift_ranks_pairs_and_is_the_same_from_both_sides(spark):
    rng = random.Random(4)
    rows = [(str(i), c, False) for i in range(60) for c in rng.sample("ABCDEFGH", 4) for _ in range(2)] + [("x", None, False), ("y", "A", True)]
    gold = spark.createDataFrame(rows, "invoice_id string, stock_code string, is_return boolean")
    found = baskets.products_bought_together(gold, k=3, min_invoices=5).collect()
    lifts = {(r["stock_code"], r["other_code"]): r["lift"] for r in found}
    assert all(lifts.get((b, a), lift) == lift for (a, b), lift in lifts.items())
    for code in "ABCDEFGH":
        mine = sorted((r for r in found if r["stock_code"] == code), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3]
        assert mine == sorted(mine, key=lambda r: (-round(r["lift"], 9), r["other_code"]))
    assert baskets.products_bought_together(gold.where(F.lit(False))).count() == 0


def test_numbered_products_are_counted_in_one_shuffle(spark):
    # Made-up invoices as lists of numbers.
    met = spark.createDataFrame([([1, 2, 3],), ([2, 3],)], "ones array<int>").withColumn("others", F.col("ones"))
    pairs = baskets.counted_pairs(met)
    assert pairs._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {tuple(r) for r in pairs.collect()} == {(1, 2, 1), (1, 3, 1), (2, 3, 2)}
