"""Revenue staging and views: forecast against collected, by type, sub-item, code and label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from erario.functions.amounts import MONEY_SUM, msum, nz, parse_plain
from erario.functions.text import blank_to_null, file_name, fold, label_key, path_segment
from erario.functions.years import first_int

REVENUE_AMOUNTS = ("previsao", "arrecadacao", "para_mais", "para_menos")
REVENUE_TEXT_COLUMNS = ("ano", "codigo", "especificacao", "subitem", *REVENUE_AMOUNTS)

# Stored revenue files: exactly receita_prev_arrec_<YYYY>.csv (later versions such as _v2 are not loaded).
REVENUE_FILE = r"^receita_prev_arrec_(\d{4})\.csv$"

STAGING_COLUMNS = ("file_path", "line_no", "ibge_code", "ano", "codigo", "especificacao", "subitem", *REVENUE_AMOUNTS)


def pad_code(code):
    """Trimmed code, NULL if blank, left-padded with '0' to two characters when shorter."""
    c = blank_to_null(code)
    return F.when(F.length(c) < 2, F.lpad(c, 2, "0")).otherwise(c)


def year_of_file():
    """The year in a stored revenue file's name, NULL for other names."""
    return first_int(file_name(F.col("file_path")), REVENUE_FILE)


def revenue_staging(rows: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Typed revenue staging from stored revenue rows (all text).

    Codes are padded, labels trimmed (case kept), blank is NULL, amounts are
    plain dot-decimal numbers rounded to cents (anything else NULL); the year
    is the ano cell, else the file name's. Repeats and TOTAL rows are kept.
    """
    missing = missing_revenue_columns(rows.columns)
    if missing:
        raise ValueError(f"revenue files without the columns {', '.join(missing)} can't be loaded")
    r = rows.withColumn("ano_arquivo", year_of_file()).filter(F.col("ano_arquivo").isNotNull())
    if years is not None:
        r = r.filter(F.col("ano_arquivo").isin(list(years)))
    ano_cell = F.btrim(F.col("ano")).try_cast("int")
    return r.select(
        "file_path",
        F.col("line_no").cast("int").alias("line_no"),
        path_segment(F.col("file_path"), 3).alias("ibge_code"),
        F.coalesce(ano_cell, F.col("ano_arquivo")).alias("ano"),
        pad_code(F.col("codigo")).alias("codigo"),
        blank_to_null(F.col("especificacao")).alias("especificacao"),
        blank_to_null(F.col("subitem")).alias("subitem"),
        *[parse_plain(F.col(c)).alias(c) for c in REVENUE_AMOUNTS],
    )


def missing_revenue_columns(columns: list[str]) -> list[str]:
    """Which of the eight revenue columns a stored file lacks (such a file is rejected)."""
    have = {c.strip().lower() for c in columns}
    return [c for c in REVENUE_TEXT_COLUMNS if c not in have]


def _sums(cols=REVENUE_AMOUNTS, suffix=""):
    return [F.sum(c).cast(MONEY_SUM).alias(c + suffix) for c in cols]


def revenue_by_type(staging: DataFrame) -> DataFrame:
    """Four amounts by (municipality, year, code, label) over label rows without a sub-item."""
    t = staging.filter(F.col("subitem").isNull() & F.col("especificacao").isNotNull())
    return t.groupBy("ibge_code", "ano", "codigo", "especificacao").agg(*_sums())


def revenue_by_subitem(staging: DataFrame) -> DataFrame:
    """Four amounts by (municipality, year, code, parent label, sub-item) over sub-item rows."""
    s = staging.filter(F.col("subitem").isNotNull()).withColumn(
        "especificacao_pai", F.coalesce(F.col("especificacao"), F.lit(""))
    )
    return s.groupBy("ibge_code", "ano", "codigo", "especificacao_pai", "subitem").agg(*_sums())


def revenue_summary(staging: DataFrame) -> DataFrame:
    """Four yearly totals over all revenue rows, deductions added as stored."""
    return staging.groupBy("ibge_code", "ano").agg(*_sums(suffix="_total"))


def register_revenue_views(spark: SparkSession, staging: DataFrame) -> None:
    """Publish the three revenue views for SQL users."""
    revenue_by_type(staging).createOrReplaceTempView("revenue_by_type")
    revenue_by_subitem(staging).createOrReplaceTempView("revenue_by_subitem")
    revenue_summary(staging).createOrReplaceTempView("revenue_summary")


def revenue_fact_by_label(staging: DataFrame) -> DataFrame:
    """Forecast and collected per (municipality, year, label), NULL as 0."""
    return (
        staging.withColumnRenamed("ano", "exercicio")
        .groupBy("ibge_code", "exercicio", "especificacao")
        .agg(msum(F.col("previsao")).alias("previsao"), msum(F.col("arrecadacao")).alias("arrecadacao"))
    )


def revenue_by_code(fact: DataFrame) -> DataFrame:
    """Per (municipality, year, code): the greatest label and the sums of all the code's rows."""
    f = fact.filter(F.col("codigo").isNotNull())
    return f.groupBy("ibge_code", F.col("exercicio").alias("ano"), "codigo").agg(
        F.max("especificacao").alias("especificacao"),
        F.sum("previsao").cast(MONEY_SUM).alias("previsao"),
        F.sum("arrecadacao").cast(MONEY_SUM).alias("arrecadacao"),
    )


def top_revenue_types(by_type: DataFrame, top_n: int = 15) -> DataFrame:
    """Top revenue types per (municipality, year) by collected, then forecast, code and label."""
    w = Window.partitionBy("ibge_code", "ano").orderBy(
        nz(F.col("arrecadacao")).desc(),
        nz(F.col("previsao")).desc(),
        F.col("codigo").asc_nulls_last(),
        F.col("especificacao").asc_nulls_last(),
    )
    ranked = by_type.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
    return ranked.select(
        "ibge_code",
        "ano",
        F.col("rank").cast("int").alias("rank"),
        "codigo",
        F.col("especificacao").alias("tipo"),
        nz(F.col("previsao")).cast(MONEY_SUM).alias("previsto"),
        nz(F.col("arrecadacao")).cast(MONEY_SUM).alias("arrecadado"),
    )


def total_row(codigo, especificacao):
    """A TOTAL row: code or label, trimmed and upper-cased, is 'TOTAL'."""
    return F.coalesce(F.upper(F.btrim(codigo)) == "TOTAL", F.lit(False)) | F.coalesce(
        F.upper(F.btrim(especificacao)) == "TOTAL", F.lit(False)
    )


def fold_labels(rows: DataFrame) -> DataFrame:
    """Distinct stored labels and sub-items with their folded and key forms."""
    texts = rows.select(F.col("especificacao").alias("texto")).union(rows.select(F.col("subitem").alias("texto")))
    t = texts.filter(F.col("texto").isNotNull()).distinct()
    return t.select("texto", fold(F.col("texto")).alias("folded"), label_key(F.col("texto")).alias("chave"))
