"""Row-level expense operators: total-row flags, year derivation, amount cells, narrow staging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.sources.expense_exports import AMOUNT_FIELDS, ExpenseExports

# 'total' as a whole word: not preceded or followed by a letter, digit or '_'.
TOTAL_WORD = r"(?i)(?<![\p{L}\p{N}_])total(?![\p{L}\p{N}_])"


def drop_total_rows(exports: ExpenseExports) -> DataFrame:
    """Flag data lines of valid files under each total-row rule; only flagged lines are returned.

    by_year_cell: the bound year cell contains 'total'; by_word: some cell
    holds 'total' as a whole word (so 'Total Engenharia' is flagged);
    by_whole_cell: some trimmed cell equals 'total'. Any case.
    """
    body = exports.parsed(exports.valid_files()).filter(~F.col("is_header") & ~F.col("is_blank"))
    flags = body.select(
        "file_path",
        "line_no",
        F.coalesce(F.lower(F.col("year_cell")).contains("total"), F.lit(False)).alias("by_year_cell"),
        F.exists(F.col("cells"), lambda x: x.rlike(TOTAL_WORD)).alias("by_word"),
        F.exists(F.col("cells"), lambda x: F.lower(x) == "total").alias("by_whole_cell"),
    )
    return flags.filter(F.col("by_year_cell") | F.col("by_word") | F.col("by_whole_cell"))


def derive_year(exports: ExpenseExports) -> DataFrame:
    """Fiscal year of every non-total data line: from the year cell, else the file name."""
    d = exports.data_lines()
    origem = F.when(F.col("ano_celula").isNotNull(), F.lit("celula")).when(F.col("ano_nome").isNotNull(), F.lit("nome"))
    return d.select(
        "file_path",
        "line_no",
        "ano_celula",
        "ano_nome",
        "ano",
        F.coalesce(origem, F.lit("nenhum")).alias("origem"),
    )


def amount_cells(exports: ExpenseExports) -> DataFrame:
    """One row per bound amount cell of every expense row: field, trimmed text and parsed value."""
    rows = exports.data_lines().filter(F.col("ano").isNotNull())
    cells = F.array(
        *[
            F.when(
                F.col(f"pos_{f}").isNotNull(),
                F.struct(F.lit(f).alias("campo"), F.col(f"texto_{f}").alias("texto"), F.col(f).alias("valor")),
            )
            for f in AMOUNT_FIELDS
        ]
    )
    out = rows.select("file_path", "line_no", F.explode(F.filter(cells, lambda c: c.isNotNull())).alias("c"))
    return out.select("file_path", "line_no", "c.campo", "c.texto", "c.valor")


def parse_counts() -> list[Column]:
    """How many amount cells there are, and how many hold text that is no number."""
    return [F.count(F.lit(1)).alias("cells"), F.count_if(F.col("valor").isNull() & F.col("texto").isNotNull()).alias("unparsed")]


def conform_staging(rows: DataFrame) -> DataFrame:
    """Narrow staging form of expense rows: year, entity and net amount."""
    return rows.select("file_path", "line_no", "ibge_code", "tipo", "ano", "entidade", "liquido")
