"""Revenue jobs: typed staging, the revenue fact and its views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from erario.operators import revenue
from erario.plans.context import Landing
from erario.session import run_dir
from erario.sinks.tables import store_by_year


def load_revenue_staging(spark: SparkSession, root: str, years: list[int] | None = None, out: str | None = None) -> DataFrame:
    """Typed revenue staging of the stored revenue files; the revenue views are published too.

    The staging table at ``out`` is replaced for the loaded files' years and returned as it is stored.
    """
    stg = revenue.revenue_staging(Landing(spark, root).table("revenue_rows"), years)
    path = out or run_dir(spark, "revenue-staging")
    stg.withColumn("ano_arquivo", revenue.year_of_file()).write.mode("overwrite").option(
        "partitionOverwriteMode", "static" if years is None else "dynamic"
    ).partitionBy("ano_arquivo").parquet(path)
    stored = spark.read.schema(StructType([*stg.schema.fields, StructField("ano_arquivo", IntegerType())])).parquet(path)
    stg = (stored if years is None else stored.filter(F.col("ano_arquivo").isin(list(years)))).drop("ano_arquivo")
    revenue.register_revenue_views(spark, stg)
    return stg


def backfill_revenue_fact(spark: SparkSession, root: str, years: list[int] | None = None, out: str | None = None) -> DataFrame:
    """Revenue fact: forecast and collected per municipality, year, code, label and sub-item.

    The table at ``out`` is replaced for the chosen years; returned are these years' rows as they are stored.
    """
    return store_by_year(Landing(spark, root, years).revenue_fact, out or run_dir(spark, "revenue-fact"), years)


def revenue_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per type (label rows without a sub-item)."""
    return revenue.revenue_by_type(Landing(spark, root).revenue_staging)


def revenue_by_subitem(spark: SparkSession, root: str) -> DataFrame:
    """Revenue deductions per sub-item."""
    return revenue.revenue_by_subitem(Landing(spark, root).revenue_staging)


def revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue summary over all rows, deductions added."""
    return Landing(spark, root).revenue_summary


def revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    """Forecast and collected per municipality and year of the revenue fact."""
    return Landing(spark, root).revenue_totals


def revenue_fact_by_label(spark: SparkSession, root: str) -> DataFrame:
    """The revenue fact at label grain."""
    return revenue.revenue_fact_by_label(Landing(spark, root).revenue_staging)


def revenue_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per code and year with the greatest label."""
    return revenue.revenue_by_code(Landing(spark, root).revenue_fact)


def top_revenue_types(spark: SparkSession, root: str, top_n: int = 15) -> DataFrame:
    """Top revenue types per municipality and year by collected amount."""
    return revenue.top_revenue_types(revenue.revenue_by_type(Landing(spark, root).revenue_staging), top_n)


def fold_labels(spark: SparkSession, root: str) -> DataFrame:
    """Folded and key forms of every stored revenue label and sub-item."""
    return revenue.fold_labels(Landing(spark, root).table("revenue_rows"))
