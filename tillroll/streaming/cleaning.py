"""The cleaning stream and the readers of what it stores.

Layout under one output folder; each is a ``StreamTable``::

    silver/          new cleaned lines, by year and month
    set_aside/       the kept copies that rule 5 or 6 removes, by year and month
    invoice_parts/   per invoice: earliest-line struct, lines, revenue
    hour_parts/      per (hour window, invoice): lines, revenue
    counts/          rows by first failing row rule, or 'passing'; kept copies by rule, or 'silver'
    checkpoints/cleaning

Copies of a line share its invoice time, so a batch is compared with the stored
lines of just those months that it touches.  There is no state beside the stored
lines, and no line is dropped for coming late.  Counts are written last: a batch is
done where its counts are stored.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tillroll import schema as S
from tillroll.functions.columns import exact_sum, first_by_earliest
from tillroll.operators import cleaning as C
from tillroll.operators import features as G
from tillroll.operators.bronze import add_partition_columns
from tillroll.operators.marts import HEADER_FIELDS
from tillroll.session import stored, stored_for_now
from tillroll.sources.layers import PARTITION_COLUMNS
from tillroll.streaming.landing import run_query, stream_bronze
from tillroll.streaming.tables import StreamTable

PASSING = "passing"
ROW_RULES, KEPT_COPIES = "row rules", "kept copies"
STREAM_GOLD_COLUMNS = S.SILVER_COLUMNS + ["revenue", "hour", "day_of_week", "day_name", "month_name"]
LINES_PER_TASK = 500_000  # of a month, when a batch is compared with the stored lines
SET_ASIDE = StructType(S.BRONZE.fields + [StructField("rule", StringType())])


def tables(spark: SparkSession, base: str) -> dict[str, StreamTable]:
    """The tables of the stream that stores under ``base``."""
    silver = spark.createDataFrame([], S.SILVER)
    sums = _invoice_sums(stream_gold(silver))
    empty = {"silver": (silver, PARTITION_COLUMNS), "set_aside": (spark.createDataFrame([], SET_ASIDE), PARTITION_COLUMNS),
             "invoice_parts": (_invoice_parts(sums), ()), "hour_parts": (_hour_parts(sums), ()),
             "counts": (spark.createDataFrame([], "batch bigint, stage string, rule string, rows bigint"), ())}
    return {name: StreamTable(spark, f"{base.rstrip('/')}/{name}", df, by) for name, (df, by) in empty.items()}


def stream_silver(bronze_stream: DataFrame, base: str, threshold: int = C.OUTLIER_THRESHOLD,
                  prefix: str = C.CANCEL_PREFIX) -> DataStreamWriter:
    """Clean a bronze stream into the tables under ``base``; the writer still needs a checkpoint and a trigger."""
    return bronze_stream.writeStream.outputMode("append").foreachBatch(
        lambda batch, batch_id: _write_batch(batch, batch_id, base, threshold, prefix))


def stream_gold(silver_stream: DataFrame) -> DataFrame:
    """Row-level gold features (revenue, time) of a cleaned-line stream."""
    return G.line_features(silver_stream).select(*STREAM_GOLD_COLUMNS)


def _invoice_sums(gold: DataFrame) -> DataFrame:
    """Lines and revenue of each invoice at each of its times, usually one: far fewer rows than there are lines."""
    sums = gold.groupBy("invoice_id", "customer_id", "country", "invoice_ts", *PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("lines"), exact_sum("revenue").alias("revenue"))
    return sums.withColumns({name: F.expr(G.LINE_FEATURES[name]) for name in ("hour", "day_name")})


def _invoice_parts(sums: DataFrame) -> DataFrame:
    """What one batch adds to the header of each of its invoices."""
    return sums.groupBy("invoice_id").agg(
        first_by_earliest("invoice_ts", ["customer_id", "country"], HEADER_FIELDS).alias("first"),
        F.sum("lines").alias("lines"), exact_sum("revenue").alias("revenue"))


def _hour_parts(sums: DataFrame) -> DataFrame:
    """What one batch adds to each hour, by invoice."""
    return merged_hour_parts(sums.where(F.col("invoice_ts").isNotNull())
                             .withColumn("window_start", F.date_trunc("hour", "invoice_ts")))


def merged_invoice_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("invoice_id").agg(
        F.min("first").alias("first"), F.sum("lines").alias("lines"), exact_sum("revenue").alias("revenue"))


def merged_hour_parts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("window_start", "invoice_id").agg(F.sum("lines").alias("lines"), exact_sum("revenue").alias("revenue"))


def _write_batch(batch: DataFrame, batch_id: int, base: str, threshold: int, prefix: str) -> None:
    """Store what a batch adds.  Cleaned lines come first, and sums are made from them as stored; counts come last."""
    out = tables(batch.sparkSession, base)
    if out["counts"].holds(batch_id):
        return
    with stored_for_now(batch.select(*S.BRONZE_COLUMNS, C.first_row_rule(prefix).alias("rule")), "batch_lines") as lines:
        by_rule = lines.groupBy(*PARTITION_COLUMNS, "rule").agg(F.count("*").alias("rows")).collect()  # a few rows a month
        months = {(r["year"], r["month"]): r["rows"] for r in by_rule if r["rule"] is None}
        fresh = _new_lines(lines.where("rule IS NULL").select(*S.BRONZE_COLUMNS), set(months), out, batch_id,
                           ceil(max(months.values(), default=1) / LINES_PER_TASK)).withColumn("rule", C.kept_copy_rule(threshold))
        out["silver"].write(C.flag_returns(fresh.where("rule IS NULL")), batch_id)
        out["set_aside"].write(fresh.where("rule IS NOT NULL"), batch_id)
        silver, set_aside = (out[name].batches(batch_id - 1, batch_id) for name in ("silver", "set_aside"))
        sums = stored(_invoice_sums(stream_gold(silver)), "invoice_sums")
        out["invoice_parts"].write(_invoice_parts(sums), batch_id)
        out["hour_parts"].write(_hour_parts(sums), batch_id)
        kept = silver.select(F.lit("silver").alias("rule")).unionByName(set_aside.select("rule"))
        counts = [df.groupBy(F.coalesce("rule", F.lit(PASSING)).alias("rule")).agg(F.count("*").alias("rows"))
                  .withColumn("stage", F.lit(stage)) for stage, df in ((ROW_RULES, lines), (KEPT_COPIES, kept))]
        out["counts"].write(counts[0].unionByName(counts[1]).withColumn("batch", F.lit(int(batch_id)).cast("bigint")).coalesce(1),
                            batch_id)


def _new_lines(passing: DataFrame, months: set[tuple], out: dict[str, StreamTable], batch_id: int, tasks: int = 1) -> DataFrame:
    """Distinct lines of a batch that no earlier batch has stored; only ``months`` are compared, each by so many ``tasks``.

    Most invoices come in one batch, so few stored lines have to be set beside the new ones.
    """
    def touched(df: DataFrame) -> DataFrame:
        dated = sorted(f"year = {y} AND month = {m}" for y, m in months if y is not None)
        undated = ["year IS NULL"] if any(y is None for y, _ in months) else []
        return df.where(" OR ".join(f"({x})" for x in dated + undated) or "false").select(*S.BRONZE_COLUMNS)

    known = touched(out["silver"].read(batch_id - 1)).unionByName(touched(out["set_aside"].read(batch_id - 1)))
    again = stored(passing.select("invoice_id").distinct().join(known.select("invoice_id").distinct(), "invoice_id"), "known_invoices")
    both = passing.withColumn("_new", F.lit(True)).unionByName(
        known.join(again, "invoice_id", "left_semi").withColumn("_new", F.lit(False)))
    # A task has lines of one month, so there are few files a month, and whole invoices.
    numbers = F.array(*[F.lit(12 * y + m if y is not None else 0) for y, m in months]).cast("array<int>")
    month = F.array_position(numbers, F.coalesce(12 * F.col("year") + F.col("month"), F.lit(0))).cast("int") - 1
    dealt = both.withColumn("_task", month * tasks + F.pmod(F.hash("invoice_id"), F.lit(tasks)))
    lines = dealt.repartitionById(max(1, len(months) * tasks), "_task").groupBy("_task", *S.SOURCE_COLUMNS).agg(
        F.bool_and("_new").alias("_new"))
    return add_partition_columns(lines.where("_new")).select(*S.BRONZE_COLUMNS)


def run_cleaning(spark: SparkSession, source: str, base: str, max_files: int | None = None,
                 threshold: int = C.OUTLIER_THRESHOLD, prefix: str = C.CANCEL_PREFIX) -> StreamingQuery:
    """Clean every landing file that was not taken yet and store the results under ``base``."""
    return run_query(stream_silver(stream_bronze(spark, source, max_files), base, threshold, prefix),
                     f"{base.rstrip('/')}/checkpoints/cleaning")


def read_silver(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned lines of the whole stream."""
    return S.conform(tables(spark, base)["silver"].read(), S.SILVER)


def read_invoice_headers(spark: SparkSession, base: str) -> DataFrame:
    """Current invoice headers: what merged folders and later batches hold, put together by invoice."""
    merged = merged_invoice_parts(tables(spark, base)["invoice_parts"].read())
    return merged.select(
        "invoice_id", F.col("first.customer_id").alias("customer_id"), F.col("first.country").alias("country"),
        F.col("first.invoice_ts").alias("invoice_date"), F.col("first.year").alias("year"),
        F.col("first.month").alias("month"), F.col("first.hour").alias("hour"),
        F.col("first.day_name").alias("day_name"), F.col("lines").cast("bigint").alias("total_items"),
        F.col("revenue").alias("total_revenue"))


def read_gold(spark: SparkSession, base: str) -> DataFrame:
    """Stream gold lines with ``basket_size`` counted over every batch of the invoice."""
    sizes = (tables(spark, base)["invoice_parts"].read().groupBy("invoice_id")
             .agg(F.sum("lines").cast("bigint").alias("basket_size")))
    # Features are added after the join, which has less to shuffle then.
    return G.line_features(read_silver(spark, base).join(sizes, "invoice_id", "left")).select(*STREAM_GOLD_COLUMNS, "basket_size")


def read_hourly_windows(spark: SparkSession, base: str) -> DataFrame:
    """Per one-hour window: lines, distinct invoices, net revenue."""
    return (merged_hour_parts(tables(spark, base)["hour_parts"].read()).groupBy("window_start")
            .agg(F.sum("lines").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("invoices"),
                 exact_sum("revenue").alias("revenue"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "lines", "invoices", "revenue")
            .orderBy("window_start"))


def read_batch_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per batch and rule: rows the row rules removed, rows passing, and kept copies by rule."""
    return tables(spark, base)["counts"].read().select(
        F.col("batch").alias("batch_id"), "stage", "rule", "rows").orderBy("batch_id", "stage", "rule")


def read_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """The ten-row quality report over everything the stream has processed.

    Duplicates are the passing rows minus the distinct lines kept, however
    the copies were spread over batches.
    """
    counts = read_batch_counts(spark, base)

    def total(stage: str, rule: str | None = None):
        cond = F.col("stage") == stage
        if rule is not None:
            cond = cond & (F.col("rule") == rule)
        return F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0)).cast("bigint")

    row = counts.agg(
        total(ROW_RULES).alias("bronze"),
        total(ROW_RULES, C.RULE_NAMES[0]).alias("r1"),
        total(ROW_RULES, C.RULE_NAMES[1]).alias("r2"),
        total(ROW_RULES, C.RULE_NAMES[2]).alias("r3"),
        (total(ROW_RULES, PASSING) - total(KEPT_COPIES)).alias("r4"),
        total(KEPT_COPIES, C.RULE_NAMES[4]).alias("r5"),
        total(KEPT_COPIES, C.RULE_NAMES[5]).alias("r6"),
        total(KEPT_COPIES, "silver").alias("silver"),
    )
    return C.report_rows(row)
