"""Fact tables: expense execution and revenue, plus their yearly totals.

Both facts are one aggregation each. Map-side partial aggregation keeps a
hot municipality or entity from gathering its rows in one task, and the
shuffle is keyed by the fact's grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.amounts import MONEY_SUM, msum, nz
from erario.sources.expense_exports import STAGES, file_year_in_name

EXPENSE_KEYS = ("ibge_code", "exercicio", "entidade", "orgao", "unidade", "funcao")
REVENUE_KEYS = ("ibge_code", "exercicio", "codigo", "especificacao", "subitem")


def latest_files(status: DataFrame) -> DataFrame:
    """Per (municipality, stage, year in the name), the greatest path among valid files."""
    named = status.filter("valid").withColumn("ano_nome", file_year_in_name(F.col("file_path")))
    named = named.filter(F.col("ano_nome").isNotNull())
    return named.groupBy("ibge_code", "tipo", "ano_nome").agg(F.max("file_path").alias("file_path"))


def stage_amount(tipo: F.Column) -> F.Column:
    """The amount a row contributes to its stage: net for committed, budget + carry-over otherwise."""
    return F.when(tipo == "empenhadas", nz(F.col("liquido"))).otherwise(nz(F.col("bruto")) + nz(F.col("restos")))


def expense_fact(rows: DataFrame, years: list[int] | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Committed, settled and paid per (municipality, year, entity, agency, unit, function), and per ``by``.

    ``rows`` are those of each period's latest file. NULL keys form their own
    group; NULL amounts count as 0; a stage absent from a group gives 0.
    """
    r = rows if years is None else rows.filter(F.col("ano").isin(list(years)))
    amt = stage_amount(F.col("tipo"))
    agg = r.withColumnRenamed("ano", "exercicio").groupBy(*by, *EXPENSE_KEYS).agg(
        *[
            F.sum(F.when(F.col("tipo") == stage, amt).otherwise(F.lit(0))).cast(MONEY_SUM).alias(name)
            for stage, name in zip(STAGES, ("valor_empenhado", "valor_liquidado", "valor_pago"))
        ]
    )
    return agg


def revenue_fact(staging: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Forecast and collected per (municipality, year, code, label, sub-item), NULL as 0."""
    s = staging if years is None else staging.filter(F.col("ano").isin(list(years)))
    return (
        s.withColumnRenamed("ano", "exercicio")
        .groupBy(*REVENUE_KEYS)
        .agg(msum(F.col("previsao")).alias("previsao"), msum(F.col("arrecadacao")).alias("arrecadacao"))
    )


def expense_totals(fact: DataFrame) -> DataFrame:
    """The three stage totals per (municipality, year) present in the expense fact."""
    return fact.groupBy("ibge_code", "exercicio").agg(
        F.sum("valor_empenhado").cast(MONEY_SUM).alias("empenhado"),
        F.sum("valor_liquidado").cast(MONEY_SUM).alias("liquidado"),
        F.sum("valor_pago").cast(MONEY_SUM).alias("pago"),
    )


def revenue_totals(fact: DataFrame) -> DataFrame:
    """Forecast and collected per (municipality, year) present in the revenue fact."""
    return fact.groupBy("ibge_code", "exercicio").agg(
        F.sum("previsao").cast(MONEY_SUM).alias("previsto"),
        F.sum("arrecadacao").cast(MONEY_SUM).alias("arrecadado"),
    )


def available_years(expense_fact_df: DataFrame, revenue_fact_df: DataFrame) -> DataFrame:
    """Distinct (municipality, year) of either fact, with flags for which fact has it."""
    e = expense_fact_df.select("ibge_code", F.col("exercicio").alias("ano")).distinct().withColumn("in_despesa", F.lit(True))
    r = revenue_fact_df.select("ibge_code", F.col("exercicio").alias("ano")).distinct().withColumn("in_receita", F.lit(True))
    j = e.join(r, ["ibge_code", "ano"], "full")
    return j.select(
        "ibge_code",
        "ano",
        F.coalesce("in_despesa", F.lit(False)).alias("in_despesa"),
        F.coalesce("in_receita", F.lit(False)).alias("in_receita"),
    )
