"""Staging tables of text columns that gain a column whenever a file brings a new one.

A table is a folder of Parquet files beside a small list of its columns, in order, with the file that brought each. New rows
are appended with the columns that the table has by then; earlier files lack the new ones and read as NULL there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from erario.sinks.tables import read_if_exists

COLUMNS_SCHEMA = "coluna string, posicao int, primeiro_arquivo string"
# Where each row stems from.
ORIGIN = (StructField("__arquivo", StringType()), StructField("__linha", StringType()))


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """The table with all its columns in order, after the file and line each row stems from."""
    names = [r.coluna for r in table_columns(spark, path).orderBy("posicao").collect()]  # as many as the table has columns
    return spark.read.schema(StructType([*ORIGIN, *[StructField(n, StringType()) for n in names]])).parquet(f"{path}/rows")


def table_columns(spark: SparkSession, path: str) -> DataFrame:
    """The table's columns: coluna, posicao, primeiro_arquivo."""
    known = read_if_exists(spark, f"{path}/columns")
    return spark.createDataFrame([], COLUMNS_SCHEMA) if known is None else known


def append_evolving(headers: DataFrame, rows: DataFrame, path: str) -> None:
    """Append files to the table at ``path``, adding the columns it lacks.

    ``headers`` has file_path and nomes (header names in order), ``rows`` has file_path, line_no and celulas, a map from
    name to text. New columns come last, by file path and then header order. Files that the table already has are left out,
    so that loading again adds nothing.
    """
    spark = headers.sparkSession
    stored = read_if_exists(spark, f"{path}/rows")
    if stored is not None:
        done = stored.select(F.col("__arquivo").alias("file_path")).distinct()
        headers, rows = (df.join(done, "file_path", "left_anti") for df in (headers, rows))
    known = table_columns(spark, path)
    named = headers.select("file_path", F.posexplode("nomes").alias("i", "coluna")).filter("coluna != ''")
    first = named.groupBy("coluna").agg(F.min(F.struct("file_path", "i")).alias("f")).join(known, "coluna", "left_anti")
    last = known.agg(F.coalesce(F.max("posicao"), F.lit(0))).first()[0]
    place = (F.row_number().over(Window.orderBy("f")) + last).cast("int")  # one row a new column
    new = first.select("coluna", place.alias("posicao"), F.col("f.file_path").alias("primeiro_arquivo"))
    new.write.mode("append").parquet(f"{path}/columns")
    names = [r.coluna for r in table_columns(spark, path).orderBy("posicao").collect()]
    cells = [F.try_element_at("celulas", F.lit(n)).alias(n) for n in names]
    rows.select(F.col("file_path").alias("__arquivo"), F.col("line_no").cast("string").alias("__linha"), *cells).write.mode("append").parquet(f"{path}/rows")


def column_fill(spark: SparkSession, path: str) -> DataFrame:
    """Each column of the table with its number of rows and of values: coluna, posicao, primeiro_arquivo, linhas, preenchidas."""
    table = read_evolving(spark, path)
    names = table.columns[len(ORIGIN) :]
    counts = [F.struct(F.lit(n).alias("coluna"), F.count(F.col(f"`{n.replace('`', '``')}`")).alias("preenchidas")) for n in names]
    filled = table.agg(F.count(F.lit(1)).alias("linhas"), F.array(*counts).cast("array<struct<coluna:string,preenchidas:bigint>>").alias("c")).select("linhas", F.inline("c"))
    return table_columns(spark, path).join(filled, "coluna").select("coluna", "posicao", "primeiro_arquivo", "linhas", "preenchidas")
