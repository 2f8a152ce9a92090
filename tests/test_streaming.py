"""The cleaning stream equals the batch layers whatever the batches, restarts and replays."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import EDGE_LINES
from tests.support import as_multiset, close_rows
from tillroll import schema as S
from tillroll.operators import cleaning as C
from tillroll.operators import dashboard as D
from tillroll.operators import features as G
from tillroll.operators import marts as M
from tillroll.operators.bronze import to_bronze
from tillroll.session import shared_dir
from tillroll.streaming import cleaning as SC
from tillroll.streaming import compaction, monthly
from tillroll.streaming.tables import StreamTable

DAY = datetime.datetime(2011, 3, 1)

# Made-up landing days: the edge lines, a re-delivery of a line days later,
# a late line of invoice 1001 one minute after its other lines, and exact
# copies split over two landing files.
LANDINGS = [
    EDGE_LINES[:5],
    EDGE_LINES[5:10],
    EDGE_LINES[10:] + [EDGE_LINES[2]],
    [("1001", "D4", "GREEN JUG", 3, "12/1/10 8:27", 5.0, 1, "United Kingdom")],
    [("1002", "A1", "MUG RED", 4, "1/5/11 14:00", 2.50, 2, "France")],
]


def land(spark, folder, days):
    for i, lines in enumerate(days):
        rows = [tuple(line) + (DAY + datetime.timedelta(days=i), f"landing/day-{i}.csv") for line in lines]
        path = os.path.join(folder, f"day-{i:03d}")
        if not os.path.exists(path):
            spark.createDataFrame(rows, S.RAW_LINES).coalesce(1).write.parquet(path)
            for name in os.listdir(path):
                os.utime(os.path.join(path, name), (1_700_000_000 + i, 1_700_000_000 + i))


def batch_truth(spark, days):
    rows = [tuple(line) + (DAY, "x") for lines in days for line in lines]
    bronze = to_bronze(spark.createDataFrame(rows, S.RAW_LINES))
    return bronze, C.silver_lines(bronze)


def check(spark, base, days):
    bronze, silver = batch_truth(spark, days)
    assert as_multiset(SC.read_silver(spark, base).collect()) == as_multiset(silver.collect())
    got_report = {r["metric"]: r["count"] for r in SC.read_quality_report(spark, base).collect()}
    want_report = {r["metric"]: r["count"] for r in C.quality_report(bronze).collect()}
    assert got_report == want_report
    gold = G.gold_lines(silver)
    want_headers = M.invoice_headers(gold).drop("has_returns")
    assert close_rows(SC.read_invoice_headers(spark, base).collect(), want_headers.collect())
    want_gold = gold.select(*SC.STREAM_GOLD_COLUMNS, "basket_size")
    assert close_rows(SC.read_gold(spark, base).collect(), want_gold.collect())
    assert close_rows(D.monthly_invoice_revenue(SC.read_invoice_headers(spark, base)).collect(),
                      D.monthly_invoice_revenue(want_headers).collect())


@pytest.mark.parametrize("max_files", [1, 2, None])
def test_stream_equals_batch_for_any_batch_size(spark, workdir, max_files):
    landing = workdir + "/landing"
    land(spark, landing, LANDINGS)
    SC.run_cleaning(spark, landing, workdir + "/out", max_files=max_files)
    check(spark, workdir + "/out", LANDINGS)


def test_restart_and_replay_add_nothing_twice(spark, workdir):
    landing = workdir + "/landing"
    land(spark, landing, LANDINGS[:3])
    SC.run_cleaning(spark, landing, workdir + "/out", max_files=1)
    check(spark, workdir + "/out", LANDINGS[:3])
    land(spark, landing, LANDINGS)          # two more days arrive, then restart
    SC.run_cleaning(spark, landing, workdir + "/out", max_files=1)
    check(spark, workdir + "/out", LANDINGS)
    SC.run_cleaning(spark, landing, workdir + "/out", max_files=1)   # replay: nothing new
    check(spark, workdir + "/out", LANDINGS)
    counts = SC.read_batch_counts(spark, workdir + "/out")
    assert counts.where(F.col("stage") == SC.ROW_RULES).agg(F.sum("rows")).first()[0] == sum(map(len, LANDINGS))


def test_hourly_windows(spark, workdir):
    landing = workdir + "/landing"
    land(spark, landing, LANDINGS)
    SC.run_cleaning(spark, landing, workdir + "/out", max_files=2)
    _, silver = batch_truth(spark, LANDINGS)
    want = (silver.where(F.col("invoice_ts").isNotNull())
            .groupBy(F.date_trunc("hour", "invoice_ts").alias("window_start"))
            .agg(F.count("*").alias("lines"), F.count_distinct("invoice_id").alias("invoices"),
                 F.sum(F.col("quantity") * F.col("price")).alias("revenue")))
    got = SC.read_hourly_windows(spark, workdir + "/out").drop("window_end")
    assert close_rows(got.collect(), want.collect())


def month_files(spark, base):
    rows = SC.tables(spark, base)["silver"].read().groupBy("year", "month").agg(
        F.count("*").alias("rows"), F.count_distinct("_file").alias("files"))
    return {(r["year"], r["month"]): (r["rows"], r["files"]) for r in rows.collect()}


def test_compaction_changes_no_line_and_the_stream_goes_on(spark, workdir):
    landing, out = workdir + "/landing", workdir + "/out"
    land(spark, landing, LANDINGS[:3])
    SC.run_cleaning(spark, landing, out, max_files=1)
    before = month_files(spark, out)
    report = compaction.compact_stream(spark, out, rows_per_file=2).collect()
    assert {(r["year"], r["month"]): (r["rows"], r["files_before"]) for r in report} == before and (None, None) in before
    assert all(r["unchanged"] and r["files_after"] == -(-r["rows"] // 2) for r in report)
    assert month_files(spark, out) == {(r["year"], r["month"]): (r["rows"], r["files_after"]) for r in report}
    check(spark, out, LANDINGS[:3])
    again = compaction.compact_stream(spark, out, rows_per_file=2).collect()
    assert all(r["unchanged"] and r["files_before"] == r["files_after"] for r in again) and len(again) == len(report)
    land(spark, landing, LANDINGS)
    SC.run_cleaning(spark, landing, out, max_files=1)
    check(spark, out, LANDINGS)
    compaction.compact_stream(spark, out)
    check(spark, out, LANDINGS)
    assert all(files == 1 for _, files in month_files(spark, out).values())


def test_interrupted_compaction_loses_and_repeats_nothing(spark, workdir, monkeypatch):
    landing, out = workdir + "/landing", workdir + "/out"
    land(spark, landing, LANDINGS)
    SC.run_cleaning(spark, landing, out, max_files=2)
    publish = StreamTable.publish
    for step in (0, 1, 1):  # stop before each of the three manifests
        def stop(table, *args, left=[step]):
            if not left[0]:
                raise KeyboardInterrupt
            left[0] -= 1
            publish(table, *args)
        monkeypatch.setattr(StreamTable, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            compaction.compact_stream(spark, out)
        check(spark, out, LANDINGS)
    monkeypatch.setattr(StreamTable, "publish", publish)
    assert all(r["unchanged"] for r in compaction.compact_stream(spark, out).collect())
    check(spark, out, LANDINGS)


def test_interrupted_batches_are_stored_once(spark, workdir, monkeypatch):
    landing, out = workdir + "/landing", workdir + "/out"
    land(spark, landing, LANDINGS)
    write, calls = StreamTable.write, []

    def fail_at_times(table, df, batch_id):
        calls.append(batch_id)
        if len(calls) in (2, 9):
            raise RuntimeError("made up for the test")
        write(table, df, batch_id)
    monkeypatch.setattr(StreamTable, "write", fail_at_times)
    for _ in range(2):
        with pytest.raises(Exception, match="made up for the test"):
            SC.run_cleaning(spark, landing, out, max_files=1)
    SC.run_cleaning(spark, landing, out, max_files=1)
    check(spark, out, LANDINGS)


def test_readers_before_any_line_passed(spark, workdir):
    assert SC.read_silver(spark, workdir).count() == 0
    assert SC.read_gold(spark, workdir).count() == 0
    assert SC.read_invoice_headers(spark, workdir).count() == 0
    assert SC.read_hourly_windows(spark, workdir).count() == 0
    assert SC.read_quality_report(spark, workdir).count() == 10
    assert monthly.batch_metrics_summary(monthly.read_batch_log(spark, workdir)).first()["batches"] == 0


def test_stored_lines_of_other_invoices_are_not_compared(spark, workdir):
    # Made-up lines: the second batch brings a line again, a late line of its invoice, and a new invoice.
    again, late = LANDINGS[4][0], LANDINGS[3][0]
    first, second = ([tuple(line) + (DAY, "x") for line in lines] for lines in ([again, LANDINGS[0][0]], [again, late]))
    first, second = (to_bronze(spark.createDataFrame(rows, S.RAW_LINES)) for rows in (first, second))
    out = SC.tables(spark, workdir)
    out["silver"].write(C.flag_returns(first), 0)
    months = {(r["year"], r["month"]) for r in second.collect()}
    new = SC._new_lines(second, months, out, 1)
    assert "LeftAnti" not in new._jdf.queryExecution().executedPlan().toString()
    assert as_multiset(new.collect()) == as_multiset(second.where("stock_code = 'D4'").select(*S.BRONZE_COLUMNS).collect())


def test_stored_rows_tell_their_place_in_the_file(spark, workdir):
    table = SC.tables(spark, workdir)["counts"]
    table.write(spark.range(5).selectExpr("id AS batch", "'a' AS stage", "'b' AS rule", "id AS rows").coalesce(1), 0)
    assert sorted((r["rows"], r["_row"]) for r in table.read().collect()) == [(i, i) for i in range(5)]


def test_batches_are_not_kept_in_memory(spark, workdir, monkeypatch):
    write, kept = StreamTable.write, []

    def watch(table, df, batch_id):
        kept.append(spark.sparkContext._jsc.getPersistentRDDs().size())
        write(table, df, batch_id)
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    monkeypatch.setattr(StreamTable, "write", watch)
    land(spark, workdir + "/landing", LANDINGS[:1])
    SC.run_cleaning(spark, workdir + "/landing", workdir + "/out")
    assert kept and max(kept) <= before
    assert not [name for name in os.listdir(shared_dir(spark).removeprefix("file:")) if name.startswith("batch_lines")]


def test_batches_that_are_not_done_are_not_merged(spark, workdir, monkeypatch):
    landing, out = workdir + "/landing", workdir + "/out"
    land(spark, landing, LANDINGS)
    write = StreamTable.write

    def fail(table, df, batch_id):
        if table.path.endswith("/counts") and batch_id == 1:
            raise RuntimeError("made up for the test")
        write(table, df, batch_id)
    monkeypatch.setattr(StreamTable, "write", fail)
    with pytest.raises(Exception, match="made up for the test"):
        SC.run_cleaning(spark, landing, out, max_files=2)
    monkeypatch.setattr(StreamTable, "write", write)
    compaction.compact_stream(spark, out)
    SC.run_cleaning(spark, landing, out, max_files=2)
    check(spark, out, LANDINGS)


def test_a_month_is_compared_by_several_tasks(spark, workdir):
    rows = [(str(i), *EDGE_LINES[0][1:], DAY, "x") for i in range(40)] * 2  # one made-up line on 40 invoices, twice
    lines = to_bronze(spark.createDataFrame(rows, S.RAW_LINES))
    months = {(r["year"], r["month"]) for r in lines.collect()}
    new = SC._new_lines(lines, months, SC.tables(spark, workdir), 0, 4).withColumn("task", F.spark_partition_id())
    assert new.count() == 40 and new.select("task").distinct().count() == 4
