"""Collections, reports and layers survive a write and read back unchanged."""

import os

import pytest

from tests.support import as_multiset, data_dir
from tillroll import schema as S
from tillroll.operators import marts as M
from tillroll.operators import reports as R
from tillroll.plans import jobs
from tillroll.sources import layers as L


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_documents_round_trip(spark, workdir, fmt):
    gold = jobs.gold_rows(spark, data_dir("sf0.001"))
    for build, schema in ((M.fact_invoices, S.FACT_INVOICES), (M.dim_products, S.DIM_PRODUCTS)):
        built = build(gold)
        target = f"{workdir}/{schema.fieldNames()[0]}_{fmt}"
        L.write_documents(built, target, format=fmt)
        back = L.read_documents(spark, target, schema, format=fmt)
        assert as_multiset(back.collect()) == as_multiset(built.collect())


def test_report_csv_round_trip(spark, workdir):
    report = R.top_customers(jobs.gold_rows(spark, data_dir("sf0.001")))
    L.write_report_csv(report, workdir + "/top")
    back = L.read_report_csv(spark, workdir + "/top", report.schema)
    assert as_multiset(back.collect()) == as_multiset(report.collect())


def test_latest_month_comes_from_folder_names(spark, workdir):
    rows = spark.createDataFrame([(2021, 12, 1), (2022, 2, 1), (None, None, 1)], "year int, month int, n int")
    L.write_layer(rows, workdir + "/layer")
    assert L.latest_month(spark, workdir + "/layer") == (2022, 2)
    L.write_layer(rows.where("year IS NULL"), workdir + "/undated")
    assert L.latest_month(spark, workdir + "/undated") is None


def test_json_collections_are_compressed(spark, workdir):
    L.write_documents(spark.range(1000), workdir + "/ids")
    names = [name for name in os.listdir(workdir + "/ids") if name.startswith("part-")]
    assert names and all(name.endswith(".json.gz") for name in names)


def test_reconciling_counts_copies(spark):
    built, back = (spark.createDataFrame([(x, [x]) for x in rows], "id long, items array<long>") for rows in ([1, 1, 2], [1, 2, 2]))
    assert [r["matches"] for r in jobs._reconcile("a", built, back).union(jobs._reconcile("b", built, built)).collect()] == [False, True]
