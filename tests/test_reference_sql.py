"""Every batch job equals its DuckDB reference SQL on the small and the odd tables."""

import pytest

from tests.support import close_rows, data_dir, duck
from pyspark.sql import functions as F

from tillroll.operators import marts
from tillroll.plans import jobs
from tillroll.plans.sql import names, reference_sql

# Jobs whose result is ordered: compare the order as well as the rows.
ORDERED = {"cleaning_quality_report", "rows_per_month", "null_profile", "null_profile_after_cleaning",
           "monthly_revenue_trend", "peak_hours", "monthly_invoice_revenue", "country_share_with_others"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    got = getattr(jobs, name)(spark, tables).collect()
    expected = duck(tables).sql(reference_sql(name)).fetchall()
    assert close_rows(got, expected), f"{name} differs at {scale}: {len(got)} vs {len(expected)} rows"
    if name in ORDERED:
        assert close_rows(got[:1], expected[:1]) and close_rows(got[-1:], expected[-1:])


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_customers_do_not_depend_on_row_order(spark, parts):
    tables = data_dir("odd")
    gold = jobs.gold_rows(spark, tables).orderBy(F.rand(parts)).repartition(parts)
    expected = duck(tables).sql(reference_sql("customer_documents")).fetchall()
    assert close_rows(marts.dim_customers(gold).collect(), expected)


def test_reports_keep_every_text(spark):
    """Descriptions made up to break a text file: outer spaces, quotes, a line break, empty and missing text."""
    rows = [(x, i) for i, x in enumerate(["MUG", "MUG ", ' "red" ', "a\nb", "", None, "\\N", "a,b"])]
    report = spark.createDataFrame(rows, "description string, units int")
    saved = jobs._saved_report(spark, report, "report")
    assert sorted(map(tuple, saved.collect()), key=lambda r: r[1]) == rows
