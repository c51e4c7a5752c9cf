"""Revenue report PDFs: their page text, their revenue rows and whether those add up to the printed totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.amounts import MONEY_SUM
from erario.functions.pdf_text import pdf_page_texts
from erario.functions.text import path_segment
from erario.functions.years import year_from_report_name


def pdf_pages(files: DataFrame) -> DataFrame:
    """(path, page, text) of each page of these files (path, content); an unreadable file has one row without page and text."""
    texts = files.select("path", pdf_page_texts(F.col("content")).alias("pages"))
    return texts.select("path", F.posexplode_outer("pages").alias("i", "text")).select("path", (F.col("i") + 1).cast("int").alias("page"), "text")


def printed_totals(parsed: DataFrame) -> DataFrame:
    """The amounts of the last TOTAL row of each document, from its parsed rows."""
    is_total = (F.upper(F.btrim("codigo")) == "TOTAL") | (F.upper(F.btrim("especificacao")) == "TOTAL")
    own = parsed.filter(F.coalesce(is_total, F.lit(False)) & F.col("subitem").isNull())
    last = own.groupBy("path").agg(F.max(F.struct("page", "seq", "previsao", "arrecadacao")).alias("t"))
    return last.select("path", *[F.col(f"t.{c}").cast(MONEY_SUM).alias(f"total_{c}") for c in ("previsao", "arrecadacao")])


def check_reports(pages: DataFrame, parsed: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per report file: its pages and revenue rows, their sums beside the printed totals, and a status.

    ILEGIVEL: no page could be read; SEM_ANO: no year in the file name; SEM_TABELA: no revenue rows; DIVERGE: the rows
    don't add up to the printed totals, or there are none; else OK.
    """
    sums = [F.sum(F.when(F.col("subitem").isNull(), F.col(c))).cast(MONEY_SUM).alias(c) for c in ("previsao", "arrecadacao")]
    out = pages.groupBy("path").agg(F.count("page").cast("int").alias("paginas"))
    out = out.join(rows.groupBy("path").agg(F.count(F.lit(1)).alias("linhas"), *sums), "path", "left").join(printed_totals(parsed), "path", "left")
    out = out.withColumns({"ano": year_from_report_name(F.col("path")), "linhas": F.coalesce("linhas", F.lit(0))})
    adds_up = (F.col("previsao") == F.col("total_previsao")) & (F.col("arrecadacao") == F.col("total_arrecadacao"))
    status = (
        F.when(F.col("paginas") == 0, "ILEGIVEL")
        .when(F.col("ano").isNull(), "SEM_ANO")
        .when(F.col("linhas") == 0, "SEM_TABELA")
        .when(~F.coalesce(adds_up, F.lit(False)), "DIVERGE")
        .otherwise("OK")
    )
    names = ("ano", "paginas", "linhas", "previsao", "arrecadacao", "total_previsao", "total_arrecadacao")
    return out.select("path", path_segment(F.col("path"), 3).alias("ibge_code"), *names, status.alias("status"))
