"""Answer searches typed into the dashboard with customer or invoice records.

Exact searches are equi-joins.  "Contains" searches match a typed fragment
anywhere inside a customer number or invoice number; rather than testing
every search against every record, each record's number is expanded into
its distinct substrings (an id of length L has at most L(L+1)/2) and the
smallest number per substring is kept, mostly before the shuffle, so that
short fragments, which nearly all numbers hold, do not gather in one task.

Searches are resolved to numbers first; records are built and joined for
those numbers only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.marts import fact_invoices
from tillroll.session import stored

CUSTOMER_FIELDS = ["customer_id", "country", "frequency", "total_revenue", "recency_days", "customer_segment"]
INVOICE_FIELDS = ["invoice_id", "customer_id", "invoice_date", "total_items", "total_revenue", "line_items"]


def cleaned_query(col: str = "typed_text") -> Column:
    """Typed text without leading and trailing white space."""
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def substrings(text: Column) -> Column:
    """Array of every distinct non-empty substring of ``text``."""
    n = F.length(text)
    starts = F.sequence(F.lit(1), n)
    nested = F.transform(starts, lambda i: F.transform(
        F.sequence(i, n), lambda j: F.substring(text, i, j - i + 1)))
    return F.array_distinct(F.flatten(nested))


def find_customer(lookups: DataFrame, customers: DataFrame) -> DataFrame:
    """One answer per customer search: the matching customer's record, or NULLs.

    ``exact``: text of ASCII digits only names that customer number (any
    other text matches nothing).  ``contains``: the smallest customer number
    whose digits contain the text, case ignored; empty text matches nothing.
    ``customers`` is read twice, so it should be stored.
    """
    exact_key = F.when(F.col("q").rlike("^[0-9]+$"), F.col("q").try_cast("bigint"))
    resolved = _resolved(lookups.where("target = 'customer'"), exact_key, customers.select("customer_id"))
    return _answers(resolved, customers.select(*CUSTOMER_FIELDS))


def find_invoice(lookups: DataFrame, gold: DataFrame) -> DataFrame:
    """One answer per invoice search: the matching invoice document, or NULLs.

    ``exact``: the invoice number equal to the text (case matters).
    ``contains``: the smallest invoice number (binary order) containing the
    text, case ignored.  Empty text matches nothing.  Documents are built
    from the lines of the invoices found.
    """
    exact_key = F.when(F.length("q") > 0, F.col("q"))
    resolved = _resolved(lookups.where("target = 'invoice'"), exact_key, gold.select("invoice_id").distinct())
    lines = gold.join(resolved.select("invoice_id").distinct(), "invoice_id", "left_semi")
    return _answers(resolved, fact_invoices(lines).select(*INVOICE_FIELDS))


def _resolved(requests: DataFrame, exact_key: Column, ids: DataFrame) -> DataFrame:
    """``request_id`` and the id each request names, or NULL; ids of exact searches may not exist."""
    name = ids.columns[0]
    typed = requests.select("request_id", (F.col("match_mode") == "exact").alias("exact"), cleaned_query().alias("q"))
    exact = typed.where("exact").select("request_id", exact_key.alias(name))
    smallest = (ids.select(name, F.explode(substrings(F.lower(F.col(name).cast("string")))).alias("fragment"))
                   .groupBy("fragment").agg(F.min(name).alias(name)))
    contains = (typed.where("NOT coalesce(exact, false)").select("request_id", F.lower("q").alias("fragment"))
                     .join(smallest, "fragment", "left").select("request_id", name))
    return stored(exact.unionByName(contains), "resolved")


def _answers(resolved: DataFrame, records: DataFrame) -> DataFrame:
    """Attach the record of its id to every request.

    The records found are stored first, so that adaptive execution can split
    an id that many requests name; requests without an id take no part in the join.
    """
    name = next(c for c in resolved.columns if c != "request_id")
    found = stored(records.join(resolved.select(name).distinct(), name, "left_semi"), "found").withColumn("id", F.col(name))
    matched = (resolved.where(F.col(name).isNotNull()).withColumnRenamed(name, "id")
                       .join(found, "id", "left").select("request_id", *records.columns))
    unmatched = resolved.where(F.col(name).isNull()).select("request_id")
    return matched.unionByName(unmatched, allowMissingColumns=True).orderBy("request_id")
