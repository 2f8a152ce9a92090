"""Month-end snapshots, cohorts and segment moves against brute-force pandas versions."""

import pandas as pd
from pyspark.sql import functions as F

from tests.support import data_dir
from tillroll.operators import cohorts as H
from tillroll.plans import jobs


def test_segment_migration_matches_pandas(spark):
    tables = data_dir("sf0.001")
    snaps = H.monthly_rfm_snapshots(jobs.gold_rows(spark, tables)).toPandas()
    got = jobs.segment_migration(spark, tables).toPandas()
    snaps = snaps.sort_values(["customer_id", "snapshot_year", "snapshot_month"])
    snaps["from_segment"] = snaps.groupby("customer_id")["customer_segment"].shift(1)
    want = (snaps.assign(to_segment=snaps["customer_segment"])
            .groupby(["snapshot_year", "snapshot_month", "from_segment", "to_segment"], dropna=False)
            .size().reset_index(name="customers"))
    key = ["snapshot_year", "snapshot_month", "from_segment", "to_segment"]
    a = got.fillna({"from_segment": "-"}).sort_values(key).reset_index(drop=True)
    b = want.fillna({"from_segment": "-"}).sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a[key + ["customers"]], b[key + ["customers"]], check_dtype=False)
    assert got["customers"].sum() == len(snaps)


def test_snapshot_last_month_equals_customer_dimension(spark):
    tables = data_dir("sf0.001")
    gold = jobs.gold_rows(spark, tables)
    snaps = H.monthly_rfm_snapshots(gold).toPandas()
    last = snaps[(snaps.snapshot_year * 12 + snaps.snapshot_month)
                 == (snaps.snapshot_year * 12 + snaps.snapshot_month).max()]
    dims = jobs.customer_documents(spark, tables).toPandas()
    dated = gold.where("invoice_ts IS NOT NULL AND NOT is_return").select("customer_id").distinct().count()
    assert len(last) == dated
    merged = last.merge(dims, on="customer_id", suffixes=("", "_dim"))
    if gold.where("invoice_ts IS NULL AND NOT is_return").count() == 0:
        assert (merged["frequency"] == merged["frequency_dim"]).all()
        assert (merged["customer_segment"] == merged["customer_segment_dim"]).all()


def test_snapshots_hold_very_large_revenues(spark):
    """A made-up customer whose lines come to over a million millions in one month."""
    gold = jobs.gold_rows(spark, data_dir("sf0.001")).where("NOT is_return AND invoice_ts IS NOT NULL").limit(40)
    rich = gold.withColumn("revenue", F.lit(3.0e12)).checkpoint()
    snaps = H.monthly_rfm_snapshots(rich)
    assert snaps.agg(F.max("monetary")).first()[0] >= 3.0e12
    assert H.segment_migration(snaps).count() > 0
