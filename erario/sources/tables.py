"""Access to the landing tables stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = (
    "export_lines",
    "portal_payloads",
    "revenue_rows",
    "revenue_pages",
    "report_pdfs",
    "municipalities",
    "entities",
    "budget_functions",
    "revenue_categories",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
