"""Dashboard searches against a brute-force scan of the records."""

import datetime
import re

from tests.fixtures import write_tables
from tillroll.plans import jobs

T0 = datetime.datetime(2024, 1, 2, 3, 4, 5)

# Made-up searches, as users might type them: padded, with '.0', letters,
# full-width digits, prefixes, fragments, empty and NULL text.
SEARCHES = [
    ("customer", "1", "exact"), ("customer", "  2 ", "exact"), ("customer", "2.0", "exact"),
    ("customer", "-2", "exact"), ("customer", "２", "exact"), ("customer", "", "exact"),
    ("customer", None, "exact"), ("customer", "99", "exact"), ("customer", "1", "contains"),
    ("customer", "3 ", "contains"), ("customer", "", "contains"), ("customer", "x", "contains"),
    ("invoice", "1001", "exact"), ("invoice", " 1002", "exact"), ("invoice", "c1005", "exact"),
    ("invoice", "100", "contains"), ("invoice", "10", "contains"), ("invoice", "03", "contains"),
    ("invoice", None, "contains"), ("invoice", "", "exact"), ("invoice", "nope", "contains"),
]


def _lookups():
    return [(i + 1, T0, t, text, mode) for i, (t, text, mode) in enumerate(SEARCHES)]


def _strip(text):
    return None if text is None else re.sub(r"^\s+|\s+$", "", text)


def test_find_customer_matches_brute_force(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), lookups=_lookups())
    customers = sorted(r["customer_id"] for r in jobs.customer_documents(spark, folder).collect())
    got = {r["request_id"]: r["customer_id"] for r in jobs.find_customer(spark, folder).collect()}
    for rid, _, target, text, mode in _lookups():
        if target != "customer":
            continue
        q = _strip(text)
        if mode == "exact":
            want = int(q) if q and re.fullmatch(r"[0-9]+", q) and int(q) in customers else None
        else:
            hits = [c for c in customers if q and q.lower() in str(c)]
            want = min(hits) if hits else None
        assert got[rid] == want, (text, mode)


def test_find_invoice_matches_brute_force(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), lookups=_lookups())
    docs = {r["invoice_id"]: r for r in jobs.invoice_documents(spark, folder).collect()}
    got = {r["request_id"]: r for r in jobs.find_invoice(spark, folder).collect()}
    for rid, _, target, text, mode in _lookups():
        if target != "invoice":
            continue
        q = _strip(text)
        if mode == "exact":
            want = q if q and q in docs else None
        else:
            hits = sorted(i for i in docs if q and q.lower() in i.lower())
            want = hits[0] if hits else None
        assert got[rid]["invoice_id"] == want, (text, mode)
        if want is not None:
            assert got[rid]["line_items"] == docs[want]["line_items"]
            assert got[rid]["total_revenue"] == docs[want]["total_revenue"]
