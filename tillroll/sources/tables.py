"""Readers for the raw input tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema as S


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    if "://" in tables_dir:
        return tables_dir.rstrip("/") + f"/{name}.parquet"
    return os.path.join(tables_dir, f"{name}.parquet")


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw invoice lines, typed by the declared schema (no inference)."""
    return spark.read.schema(S.RAW_LINES).parquet(table_path(tables_dir, "invoice_lines"))


def read_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country lookup: country, country_code, region (unique country)."""
    return spark.read.schema(S.COUNTRIES).parquet(table_path(tables_dir, "countries"))


def read_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches typed into the sales dashboard."""
    return spark.read.schema(S.LOOKUPS).parquet(table_path(tables_dir, "lookups"))
