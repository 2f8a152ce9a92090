"""The named analytical jobs, each a function of a session and a tables folder.

Every job reads the raw tables from ``tables_dir`` (``invoice_lines``,
``countries``, ``lookups`` as Parquet), derives the layers it needs lazily and
returns its result as a DataFrame.  Jobs whose purpose includes storing
something (a layer, a report, a collection) write it under a fresh folder in
the session's shared folder (``spark.checkpoint.dir``) and return what was
read back from storage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as PT

from tillroll import schema as S
from tillroll.operators import approx as A
from tillroll.operators import arrivals as AR
from tillroll.operators import baskets
from tillroll.operators import bronze as B
from tillroll.operators import cancellations
from tillroll.operators import catalogue
from tillroll.operators import cleaning as C
from tillroll.operators import cohorts as H
from tillroll.operators import dashboard as D
from tillroll.operators import demand
from tillroll.operators import features as G
from tillroll.operators import lookups as K
from tillroll.operators import marts as M
from tillroll.operators import profiling as P
from tillroll.operators import reports as R
from tillroll.operators import recommendations
from tillroll.operators import repurchase
from tillroll.operators import unusual
from tillroll.plans import erasure
from tillroll.plans import layers as LY
from tillroll.plans.store import stored_layers
from tillroll.session import new_output_dir, stored
from tillroll.sources import layers as L
from tillroll.sources import tables as T
from tillroll.streaming import monthly as MB

# ---------------------------------------------------------------- derived layers


def bronze_rows(spark: SparkSession, tables_dir: str, keep_landing: bool = False) -> DataFrame:
    """Bronze rows of the raw lines: the stored layer, or derived directly when landing columns are kept."""
    if keep_landing:
        return B.to_bronze(T.read_invoice_lines(spark, tables_dir), keep_landing=True)
    return L.read_layer(spark, stored_layers(spark, tables_dir, "bronze").bronze, S.BRONZE)


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned lines, read from the stored silver layer."""
    return L.read_layer(spark, stored_layers(spark, tables_dir, "silver").silver, S.SILVER)


def gold_rows(spark: SparkSession, tables_dir: str, fan_out: bool = False) -> DataFrame:
    """Gold lines, read from the stored gold layer (fan-out gold is derived from silver)."""
    if fan_out:
        return G.gold_lines(silver_rows(spark, tables_dir), fan_out=True)
    return L.read_layer(spark, stored_layers(spark, tables_dir).gold, S.GOLD)


def _invoice_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.invoice_headers(gold_rows(spark, tables_dir))


def _customers(spark: SparkSession, tables_dir: str, best_is_high: bool = True) -> DataFrame:
    return M.dim_customers(gold_rows(spark, tables_dir), best_is_high=best_is_high)


def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.dim_products(gold_rows(spark, tables_dir))


def _saved_report(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Save a report as headered CSV for people and as Parquet, and return the latter, which keeps every text."""
    path = new_output_dir(spark, name)
    df.coalesce(1).write.parquet(f"{path}/table")
    report = spark.read.schema(df.schema).parquet(f"{path}/table")
    L.write_report_csv(report, f"{path}/csv")
    return report


# ---------------------------------------------------------------- layers


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the raw lines and store them as the bronze layer; return the stored rows."""
    paths = LY.LayerPaths(new_output_dir(spark, "bronze_ingest"))
    LY.build_bronze(spark, T.read_invoice_lines(spark, tables_dir), paths)
    return L.read_layer(spark, paths.bronze, S.BRONZE)


def csv_landing_ingest(spark: SparkSession, exports: str) -> DataFrame:
    """Store the CSV exports in the folder ``exports`` as the bronze layer; return the stored rows.

    Records that do not fit are stored beside the layer, and the number of
    invoice times that did not parse is logged.
    """
    paths = LY.LayerPaths(new_output_dir(spark, "csv_landing_ingest"))
    LY.build_bronze(spark, LY.read_export(spark, exports, paths), paths)
    return L.read_layer(spark, paths.bronze, S.BRONZE)


def silver_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store bronze, clean it into the silver layer with its quality report; return silver."""
    paths = LY.LayerPaths(new_output_dir(spark, "silver_clean"))
    LY.build_bronze(spark, T.read_invoice_lines(spark, tables_dir), paths)
    LY.build_silver(spark, paths, with_quarantine=False)
    return L.read_layer(spark, paths.silver, S.SILVER)


def cleaning_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten (metric, count) rows accounting for every bronze row, saved as one CSV."""
    report = C.quality_report(bronze_rows(spark, tables_dir))
    return _saved_report(spark, report, "cleaning_quality_report")


def removed_lines_by_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean into a silver layer and store every removed bronze row, with the rule charged for it, beside it."""
    paths = LY.LayerPaths(new_output_dir(spark, "removed_lines_by_rule"))
    LY.build_silver(spark, paths, with_report=False, bronze=bronze_rows(spark, tables_dir))
    schema = PT.StructType(S.BRONZE.fields + [PT.StructField("rule", PT.StringType())])
    return L.read_layer(spark, paths.quarantine, schema)


def gold_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add features to the stored silver layer, store gold and expose it as ``transactions``."""
    paths = LY.LayerPaths(new_output_dir(spark, "gold_features"))
    L.write_layer(G.gold_lines(silver_rows(spark, tables_dir)), paths.gold, laid_out=True)
    return LY.register_gold_view(spark, paths)


def gold_features_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold with popularity matched on stock code alone (one row per ranked description)."""
    return gold_rows(spark, tables_dir, fan_out=True)


def product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sold (stock code, description) pair numbered by units sold."""
    return G.product_popularity(silver_rows(spark, tables_dir))


def lines_with_country_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold lines with the country code and sales region of their country."""
    return G.enrich_country(gold_rows(spark, tables_dir), T.read_countries(spark, tables_dir))


def gold_month_slice(spark: SparkSession, tables_dir: str, year: int | None = None,
                     month: int | None = None) -> DataFrame:
    """One month of the stored gold layer (default: the latest month), read by partition."""
    gold_path = stored_layers(spark, tables_dir).gold
    if year is None or month is None:
        latest = L.latest_month(spark, gold_path)
        if latest is None:
            return L.read_layer(spark, gold_path, S.GOLD).limit(0)
        year, month = latest
    return L.read_layer(spark, gold_path, S.GOLD, year=year, month=month)


def layer_refresh(spark: SparkSession, tables_dir: str, stages: tuple[str, ...] = LY.STAGES,
                  base: str | None = None) -> DataFrame:
    """Run the given stages end to end and report expected and stored rows per dataset.

    Layers are stored under ``base``, where a run without the bronze stage finds those
    of an earlier run; the default is a fresh folder.
    """
    return LY.refresh_layers(spark, base or new_output_dir(spark, "layer_refresh"), tables_dir=tables_dir, stages=stages)


def customer_data_erasure(spark: SparkSession, tables_dir: str, customer_ids: list[int] | None = None) -> DataFrame:
    """Store all layers and collections anew without the given customers, and report rows before and after.

    By default those go whose latest line has outlived its retention time.
    """
    source = stored_layers(spark, tables_dir, "bronze", "gold")
    if customer_ids is None:
        customers = erasure.customers_beyond_retention(bronze_rows(spark, tables_dir))
    else:
        customers = spark.createDataFrame([(c,) for c in customer_ids], "customer_id bigint")
    return erasure.erase_customers(spark, source, LY.LayerPaths(new_output_dir(spark, "customer_data_erasure")), customers)


# ---------------------------------------------------------------- marts and collections


def invoice_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One header row per invoice."""
    return _invoice_headers(spark, tables_dir)


def _stored_collection(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store a collection, count it and return it as it is read back; a count that differs raises ``RuntimeError``."""
    paths = LY.LayerPaths(new_output_dir(spark, name))
    written = LY.write_collection(spark, df, paths, name)
    back = LY.read_collection(spark, paths, name)
    if back.count() != written:
        raise RuntimeError(f"{name}: {written} documents were written, but {back.count()} can be read")
    return back


def invoice_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice documents with embedded line items, stored and read back."""
    return _stored_collection(spark, M.fact_invoices(gold_rows(spark, tables_dir)), "fact_invoices")


def customer_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension with RFM scores and segments, stored and read back."""
    return _stored_collection(spark, _customers(spark, tables_dir), "dim_customers")


def customer_documents_literal_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension scored with tile 1 = score 1 (the original segment rule)."""
    return _customers(spark, tables_dir, best_is_high=False)


def product_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The product dimension, stored and read back."""
    return _stored_collection(spark, _products(spark, tables_dir), "dim_products")


def documents_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the three collections, read them back and reconcile counts and contents."""
    gold = gold_rows(spark, tables_dir)
    paths = LY.LayerPaths(new_output_dir(spark, "documents_round_trip"))
    built = {"fact_invoices": M.fact_invoices(gold), "dim_customers": M.dim_customers(gold),
             "dim_products": M.dim_products(gold)}
    parts = []
    for name, df in built.items():
        schema, sort_by = LY.COLLECTIONS[name]
        # Materialise what was built once, so the comparison reads the same rows that were written.
        snapshot_path = getattr(paths, name) + "_built"
        df.write.mode("overwrite").parquet(snapshot_path)
        snapshot = spark.read.schema(schema).parquet(snapshot_path)
        L.write_documents(snapshot, getattr(paths, name), sort_by=sort_by)
        back = LY.read_collection(spark, paths, name)
        parts.append(_reconcile(name, snapshot, back))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _reconcile(name: str, built: DataFrame, back: DataFrame) -> DataFrame:
    """Counts of both sides and whether they are equal as multisets (one row)."""
    b = built.agg(F.count(F.lit(1)).alias("n")).scalar()
    r = back.agg(F.count(F.lit(1)).alias("n")).scalar()
    # One shuffle tells both sides apart: equal rows come up as often on one as on the other.
    sides = built.withColumn("_side", F.lit(1)).union(back.withColumn("_side", F.lit(-1)))
    differing = (sides.groupBy(*built.columns).agg(F.sum("_side").alias("_more")).where("_more <> 0")
                 .agg(F.count(F.lit(1)).alias("n")).scalar())
    spark = built.sparkSession
    return spark.range(1).select(
        F.lit(name).alias("collection"), b.cast("bigint").alias("rows_built"),
        r.cast("bigint").alias("rows_read"), (differing == 0).alias("matches"))


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.segment_summary(_customers(spark, tables_dir))


def retention_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.retention_metrics(_customers(spark, tables_dir))


def product_revenue_leaders(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return D.product_revenue_leaders(_products(spark, tables_dir), n)


def best_sellers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return D.best_sellers(_products(spark, tables_dir), n)


def segment_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.segment_by_country(_customers(spark, tables_dir))


# ---------------------------------------------------------------- profiling


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.dataset_summary(bronze_rows(spark, tables_dir))


def rows_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.rows_per_month(bronze_rows(spark, tables_dir))


def country_line_share(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return P.country_line_share(bronze_rows(spark, tables_dir), n)


def country_share_with_others(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.country_share_with_others(bronze_rows(spark, tables_dir))


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.null_profile(bronze_rows(spark, tables_dir))


def null_profile_after_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.null_profile(silver_rows(spark, tables_dir))


def quality_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.quality_assessment(bronze_rows(spark, tables_dir))


def quantity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.numeric_summary(P.deduplicated_before_outliers(bronze_rows(spark, tables_dir)), "quantity")


def stock_code_description_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.stock_code_description_conflicts(silver_rows(spark, tables_dir))


def customer_country_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.customer_country_conflicts(silver_rows(spark, tables_dir))


def late_arrivals_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.late_arrivals_by_month(bronze_rows(spark, tables_dir, keep_landing=True))


def landing_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AR.landing_monitor(T.read_invoice_lines(spark, tables_dir))


def late_line_invoice_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AR.late_line_invoice_changes(bronze_rows(spark, tables_dir, keep_landing=True))


def cancelled_line_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cancellations.cancelled_line_origins(bronze_rows(spark, tables_dir), silver_rows(spark, tables_dir))


# ---------------------------------------------------------------- reports over gold


def monthly_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _saved_report(spark, R.monthly_revenue_trend(gold_rows(spark, tables_dir)), "monthly_revenue_trend")


def top_customers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return _saved_report(spark, R.top_customers(gold_rows(spark, tables_dir), n), "top_customers")


def top_products_by_revenue(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return _saved_report(spark, R.top_products_by_revenue(gold_rows(spark, tables_dir), n), "top_products_by_revenue")


def sales_by_country(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    return _saved_report(spark, R.sales_by_country(gold_rows(spark, tables_dir), n), "sales_by_country")


def return_rate_by_product(spark: SparkSession, tables_dir: str, min_sold: int = 10, n: int = 15) -> DataFrame:
    return _saved_report(spark, R.return_rate_by_product(gold_rows(spark, tables_dir), min_sold, n), "return_rate_by_product")


REPORTS = {
    "monthly_revenue_trend": R.monthly_revenue_trend,
    "top_customers": R.top_customers,
    "top_products_by_revenue": R.top_products_by_revenue,
    "sales_by_country": R.sales_by_country,
    "return_rate_by_product": R.return_rate_by_product,
}


def analytics_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store gold, expose it as ``transactions``, save the five reports as CSV; rows per file."""
    paths = LY.LayerPaths(new_output_dir(spark, "analytics_report_export"))
    LY.register_gold_view(spark, stored_layers(spark, tables_dir))
    parts = []
    for name, report in REPORTS.items():
        target = paths.base.rstrip("/") + f"/reports/{name}"
        report(spark.table(LY.VIEW_NAME)).coalesce(1).write.parquet(f"{target}/table")
        table = spark.read.parquet(f"{target}/table")
        L.write_report_csv(table, f"{target}/csv")
        written = table.agg(F.count("*")).scalar()
        parts.append(spark.range(1).select(F.lit(name).alias("report"), written.cast("bigint").alias("rows_written")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_by_region(G.enrich_country(gold_rows(spark, tables_dir), T.read_countries(spark, tables_dir)))


def top_products_per_country(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return R.top_products_per_country(gold_rows(spark, tables_dir), k)


def products_bought_together(spark: SparkSession, tables_dir: str, k: int = 5, min_invoices: int = 10) -> DataFrame:
    return baskets.products_bought_together(gold_rows(spark, tables_dir), k, min_invoices)


def repurchase_prediction(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    return repurchase.repurchase_prediction(gold_rows(spark, tables_dir), as_of)


def product_demand_forecast(spark: SparkSession, tables_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    return demand.product_demand_forecast(gold_rows(spark, tables_dir), year, month)


def customer_recommendations(spark: SparkSession, tables_dir: str, k: int = 10, as_of: datetime | None = None) -> DataFrame:
    return recommendations.customer_recommendations(gold_rows(spark, tables_dir), k, as_of)


def product_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue.product_catalogue(silver_rows(spark, tables_dir))


def unusual_invoices(spark: SparkSession, tables_dir: str, factor: float = 5, min_earlier: int = 5) -> DataFrame:
    return unusual.unusual_invoices(gold_rows(spark, tables_dir), factor, min_earlier)


def repeat_purchase_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.repeat_purchase_cohorts(gold_rows(spark, tables_dir))


def monthly_rfm_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.monthly_rfm_snapshots(gold_rows(spark, tables_dir))


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-month moves of customers between value segments."""
    return H.segment_migration(H.monthly_rfm_snapshots(gold_rows(spark, tables_dir)))


def approx_distinct_customers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_customers_by_month(silver_rows(spark, tables_dir))


def approx_distinct_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_by_country(gold_rows(spark, tables_dir))


# ---------------------------------------------------------------- dashboard over marts


def basket_by_country(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return D.basket_by_country(_invoice_headers(spark, tables_dir), n)


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.peak_hours(_invoice_headers(spark, tables_dir))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    gold = gold_rows(spark, tables_dir)
    return D.kpis(M.invoice_headers(gold), M.customer_metrics(gold))


def country_invoice_share(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return D.country_invoice_share(_invoice_headers(spark, tables_dir), n)


def monthly_invoice_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.monthly_invoice_revenue(_invoice_headers(spark, tables_dir))


def monthly_country_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.monthly_country_revenue(_invoice_headers(spark, tables_dir))


def find_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = stored(_customers(spark, tables_dir).select(*K.CUSTOMER_FIELDS), "customers")
    return K.find_customer(T.read_lookups(spark, tables_dir), customers)


def find_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.find_invoice(T.read_lookups(spark, tables_dir), gold_rows(spark, tables_dir))


# ---------------------------------------------------------------- monthly micro-batches


def _monthly_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    paths = LY.LayerPaths(new_output_dir(spark, name))
    LY.build_bronze(spark, T.read_invoice_lines(spark, tables_dir), paths)
    return MB.run_monthly_batches(spark, paths.bronze, paths.base.rstrip("/") + "/batches")


def monthly_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process bronze month by month and return the batch log."""
    return _monthly_log(spark, tables_dir, "monthly_batch_metrics")


def batch_metrics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the monthly batch log: batches, summed counts, total and mean time."""
    return MB.batch_metrics_summary(_monthly_log(spark, tables_dir, "batch_metrics_summary"))
