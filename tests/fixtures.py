"""Small invoice-line tables built by the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime
import os

from tillroll import schema as S

ARRIVED = datetime.datetime(2011, 3, 1, 12, 0)

# Fifteen made-up lines covering the edge cases of cleaning and the marts:
# exact copies, a second description for one code, a surviving return, a
# quantity exactly at and above the outlier threshold, a customer in two
# countries, NULL customer / invoice / description / quantity, a zero price,
# an unparseable time and cancellations that also fail other rules.
EDGE_LINES = [
    ("1001", "A1", "RED MUG", 6, "12/1/10 8:26", 2.50, 1, "United Kingdom"),
    ("1001", "A1", "RED MUG", 6, "12/1/10 8:26", 2.50, 1, "United Kingdom"),
    ("1001", "B2", "BLUE BAG", 2, "12/1/10 8:27", 10.00, 1, "United Kingdom"),
    ("1002", "A1", "MUG RED", 4, "1/5/11 14:00", 2.50, 2, "France"),
    ("1002", "B2", "BLUE BAG", -1, "1/5/11 14:00", 10.00, 2, "France"),
    ("1003", "B2", "BLUE BAG", 10000, "2/6/11 9:05", 0.01, 1, "Germany"),
    ("1004", "B2", "BLUE BAG", 10001, "2/6/11 9:10", 1.00, 3, "France"),
    ("C1005", "A1", "RED MUG", -2, "2/7/11 10:00", 2.50, 1, "United Kingdom"),
    ("1006", "A1", "RED MUG", 1, "2/7/11 10:05", 2.50, None, "United Kingdom"),
    ("1007", "A1", "RED MUG", 1, "2/7/11 10:10", 0.0, 3, "France"),
    ("1008", "C3", None, 1, "2/7/11 10:15", 1.00, 3, "France"),
    (None, "A1", "RED MUG", 1, "2/7/11 10:20", 2.50, 3, "France"),
    ("1009", "A1", "RED MUG", None, "2/7/11 10:25", 2.50, 3, "France"),
    ("1010", "C3", "TEA TIN", 3, "not a date", 4.00, 3, "France"),
    ("C1011", "A1", "RED MUG", -1, "2/8/11 11:00", 2.50, None, "France"),
]

COUNTRIES = [("United Kingdom", "GB", "Home"), ("France", "FR", "West"), ("Germany", "DE", "West")]


def raw_rows(lines, arrived=ARRIVED, source="landing/edge.csv"):
    return [tuple(line) + (arrived, source) for line in lines]


def write_tables(spark, folder: str, lines=EDGE_LINES, countries=COUNTRIES, lookups=None) -> str:
    """Write made-up invoice_lines (and countries, lookups) Parquet tables into ``folder``."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(raw_rows(lines), S.RAW_LINES).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "invoice_lines.parquet"))
    spark.createDataFrame(countries, S.COUNTRIES).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "countries.parquet"))
    spark.createDataFrame(lookups or [], S.LOOKUPS).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "lookups.parquet"))
    return folder
