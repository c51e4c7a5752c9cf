"""Yearly indicators over the expense and revenue facts.

Every KPI covers all municipalities and years in one plan; windows are
partitioned by (municipality, year), never global.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from erario.functions.amounts import MONEY_SUM, format_brl, nz
from erario.functions.scale import scale_of

def _z(c: str) -> F.Column:
    """A money column with NULL as 0.00."""
    return F.coalesce(F.col(c), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)


def _spine_join(years: DataFrame, totals: DataFrame) -> DataFrame:
    """Left-join per-(municipality, year) totals onto the year spine."""
    t = totals.withColumnRenamed("exercicio", "ano")
    return years.select("ibge_code", "ano").join(t, ["ibge_code", "ano"], "left")


def execution_global(years: DataFrame, exp_totals: DataFrame) -> DataFrame:
    """Committed, settled and paid for every spine year; 0.00 where a year has no expenses."""
    j = _spine_join(years, exp_totals)
    return j.select("ibge_code", "ano", _z("empenhado").alias("empenhado"), _z("liquidado").alias("liquidado"), _z("pago").alias("pago"))


def _execution_by(fact: DataFrame, dims: list[str]) -> DataFrame:
    return fact.groupBy("ibge_code", F.col("exercicio").alias("ano"), *dims).agg(
        F.sum("valor_empenhado").cast(MONEY_SUM).alias("empenhado"),
        F.sum("valor_liquidado").cast(MONEY_SUM).alias("liquidado"),
        F.sum("valor_pago").cast(MONEY_SUM).alias("pago"),
    )


def execution_by_entity(fact: DataFrame) -> DataFrame:
    """Sums per (municipality, year, entity); NULL entity is its own row."""
    return _execution_by(fact, ["entidade"])


def _pairs_with(fact: DataFrame, cond: F.Column) -> DataFrame:
    """(municipality, year) pairs having at least one fact row satisfying ``cond``."""
    return fact.filter(cond).select("ibge_code", F.col("exercicio").alias("ano")).distinct()


def execution_by_agency_unit(fact: DataFrame) -> DataFrame:
    """Sums per (municipality, year, agency, unit), only for pairs whose exports carry them."""
    pairs = _pairs_with(fact, F.col("orgao").isNotNull() | F.col("unidade").isNotNull())
    return _execution_by(fact, ["orgao", "unidade"]).join(pairs, ["ibge_code", "ano"], "left_semi")


def execution_by_function(fact: DataFrame) -> DataFrame:
    """Sums per (municipality, year, function) with each function's share of the year's paid total."""
    pairs = _pairs_with(fact, F.col("funcao").isNotNull())
    by = _execution_by(fact, ["funcao"]).join(pairs, ["ibge_code", "ano"], "left_semi")
    year_paid = F.sum("pago").over(Window.partitionBy("ibge_code", "ano"))
    share = F.when(year_paid > 0, F.col("pago").cast("double") / year_paid.cast("double")).otherwise(F.lit(0.0))
    return by.withColumn("pago_share", share)


def forecast_vs_collected(years: DataFrame, rev_totals: DataFrame) -> DataFrame:
    """Forecast, collected and gap for every spine year; zeros where a year has no revenue."""
    j = _spine_join(years, rev_totals)
    return j.select(
        "ibge_code",
        "ano",
        _z("previsto").alias("previsto"),
        _z("arrecadado").alias("arrecadado"),
        (_z("previsto") - _z("arrecadado")).cast(MONEY_SUM).alias("gap"),
    )


def _both(years: DataFrame, exp_totals: DataFrame, rev_totals: DataFrame) -> DataFrame:
    e = exp_totals.withColumnRenamed("exercicio", "ano")
    r = rev_totals.withColumnRenamed("exercicio", "ano")
    return years.select("ibge_code", "ano").join(e, ["ibge_code", "ano"], "left").join(r, ["ibge_code", "ano"], "left")


def surplus_deficit(years: DataFrame, exp_totals: DataFrame, rev_totals: DataFrame) -> DataFrame:
    """Collected minus paid per spine year, with the collected-forecast differences."""
    j = _both(years, exp_totals, rev_totals)
    pago, arr, prev = _z("pago"), _z("arrecadado"), _z("previsto")
    return j.select(
        "ibge_code",
        "ano",
        pago.alias("pago"),
        arr.alias("arrecadado"),
        prev.alias("previsto"),
        (arr - pago).cast(MONEY_SUM).alias("resultado"),
        (arr - prev).cast(MONEY_SUM).alias("diff_arrecadado_previsto"),
        (prev - arr).cast(MONEY_SUM).alias("diff_previsto_arrecadado"),
    )


def validation_totals(years: DataFrame, exp_totals: DataFrame, rev_totals: DataFrame) -> DataFrame:
    """The five fact totals side by side per spine year, 0.00 where absent."""
    j = _both(years, exp_totals, rev_totals)
    return j.select(
        "ibge_code",
        "ano",
        _z("empenhado").alias("despesa_empenhado"),
        _z("liquidado").alias("despesa_liquidado"),
        _z("pago").alias("despesa_pago"),
        _z("previsto").alias("receita_previsto"),
        _z("arrecadado").alias("receita_arrecadado"),
    )


def coverage_report(years: DataFrame, exp_totals: DataFrame, rev_totals: DataFrame) -> DataFrame:
    """Both facts' totals as named checks per spine year; NULL values where a fact lacks the year."""
    j = _both(years, exp_totals, rev_totals)

    def m(keys):
        return F.create_map(*[x for k in keys for x in (F.lit(k), F.col(k).cast(MONEY_SUM))])

    checks = F.array(
        F.struct(F.lit("fato_despesa_totais").alias("name"), m(["empenhado", "liquidado", "pago"]).alias("values")),
        F.struct(F.lit("fato_receita_totais").alias("name"), m(["previsto", "arrecadado"]).alias("values")),
    )
    return j.select("ibge_code", "ano", checks.alias("checks"))


def coverage_json(coverage: DataFrame) -> DataFrame:
    """Coverage rows rendered as JSON documents, NULL values written as null."""
    doc = F.to_json(F.struct("ano", "checks"), {"ignoreNullFields": "false"})
    return coverage.select("ibge_code", "ano", doc.alias("json"))


def headline_metrics(years: DataFrame, exp_totals: DataFrame, summary: DataFrame, escala: str = "milhões") -> DataFrame:
    """Five scaled totals and collected minus forecast; revenue comes from the yearly summary."""
    div, label = scale_of(escala)
    s = summary.select(
        "ibge_code", "ano", F.col("previsao_total").alias("previsto"), F.col("arrecadacao_total").alias("arrecadado")
    )
    e = exp_totals.withColumnRenamed("exercicio", "ano")
    j = years.select("ibge_code", "ano").join(e, ["ibge_code", "ano"], "left").join(s, ["ibge_code", "ano"], "left")

    def sc(c):
        return (nz(F.col(c)).cast("double") / F.lit(div)).alias(c)

    out = j.select("ibge_code", "ano", *[sc(c) for c in ("empenhado", "liquidado", "pago", "previsto", "arrecadado")])
    return out.withColumn("delta", F.col("arrecadado") - F.col("previsto")).withColumn("unidade_rotulo", F.lit(label))


def search_entities(fact: DataFrame, pattern: str = "fundo") -> DataFrame:
    """Distinct (municipality, entity) whose name matches ``pattern``, Unicode case ignored, accents kept."""
    pairs = fact.select("ibge_code", "entidade").filter(F.col("entidade").isNotNull()).distinct()
    return pairs.filter(F.col("entidade").rlike("(?iu)" + pattern))


def top_entities(
    by_entity: DataFrame,
    metrica: str = "pago",
    top_n: int = 15,
    escala: str = "milhões",
    search: DataFrame | None = None,
) -> DataFrame:
    """Top ``top_n`` entities per (municipality, year) by a stage, with scaled and pt-BR values."""
    if metrica not in ("empenhado", "liquidado", "pago"):
        raise ValueError(f"unknown metric {metrica!r}")
    div, _ = scale_of(escala)
    src = by_entity if search is None else by_entity.join(search, ["ibge_code", "entidade"], "left_semi")
    w = Window.partitionBy("ibge_code", "ano").orderBy(nz(F.col(metrica)).desc(), F.col("entidade").asc_nulls_last())
    ranked = src.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
    valor = F.col(metrica).cast(MONEY_SUM)
    scaled = nz(valor).cast("double") / F.lit(div)
    return ranked.select(
        "ibge_code",
        "ano",
        F.col("rank").cast("int").alias("rank"),
        "entidade",
        valor.alias("valor"),
        scaled.alias("valor_escala"),
        format_brl(scaled).alias("texto_barra"),
    )


def annual_series(exp_totals: DataFrame, anos: list[int] | None = None, escala: str = "milhões") -> DataFrame:
    """Long-form scaled stage totals per (municipality, year, metric), for a line chart."""
    div, _ = scale_of(escala)
    t = exp_totals if anos is None else exp_totals.filter(F.col("exercicio").isin(list(anos)))
    long = t.select("ibge_code", F.col("exercicio").alias("ano"), "empenhado", "liquidado", "pago").unpivot(
        ["ibge_code", "ano"], ["empenhado", "liquidado", "pago"], "metrica", "v"
    )
    return long.select("ibge_code", "ano", "metrica", (nz(F.col("v")).cast("double") / F.lit(div)).alias("valor"))


def format_amounts(exp_totals: DataFrame) -> DataFrame:
    """Stage totals as pt-BR money text; NULL shows as '0,00'."""
    return exp_totals.select(
        "ibge_code",
        "exercicio",
        *[format_brl(nz(F.col(c))).alias(f"{c}_txt") for c in ("empenhado", "liquidado", "pago")],
    )


def rank_municipalities(exec_global: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Rank municipalities of each state by paid expense per year (dense, no gaps)."""
    m = municipalities.select("ibge_code", "state", "name").dropDuplicates(["ibge_code"])
    j = exec_global.join(m, "ibge_code")
    w = Window.partitionBy("state", "ano").orderBy(F.col("pago").desc(), F.col("ibge_code").asc())
    return j.select(
        "state", "ano", F.row_number().over(w).cast("int").alias("rank"), "ibge_code", "name", "pago"
    )


def execution_rates(years: DataFrame, exp_totals: DataFrame) -> DataFrame:
    """Settlement and payment rates per spine year: settled / committed and paid / settled.

    A rate is NULL when its denominator is zero or the year has no expenses.
    """
    j = _spine_join(years, exp_totals)

    def rate(num: str, den: str) -> F.Column:
        return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))

    return j.select(
        "ibge_code",
        "ano",
        _z("empenhado").alias("empenhado"),
        _z("liquidado").alias("liquidado"),
        _z("pago").alias("pago"),
        rate("liquidado", "empenhado").alias("taxa_liquidacao"),
        rate("pago", "liquidado").alias("taxa_pagamento"),
    )
