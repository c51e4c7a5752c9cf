"""Yearly KPIs, entity lookups and the revenue reconciliation on small inputs made up for the tests, with answers worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from erario.operators import kpis
from erario.operators.revenue import top_revenue_types


def _money(df, *names: str):
    return df.withColumns({n: F.col(n).cast("decimal(28,2)") for n in names})


@pytest.fixture(scope="module")
def totals(spark):
    """2022 has expenses only, 2023 revenue only, 2024 both."""
    years = spark.createDataFrame([("1", y) for y in (2022, 2023, 2024)], "ibge_code string, ano int")
    spent = spark.createDataFrame([("1", 2022, 30, 20, 10), ("1", 2024, 9, 8, 7)], "ibge_code string, exercicio int, empenhado int, liquidado int, pago int")
    earned = spark.createDataFrame([("1", 2023, 50, 40), ("1", 2024, 5, 6)], "ibge_code string, exercicio int, previsto int, arrecadado int")
    return years, _money(spent, "empenhado", "liquidado", "pago"), _money(earned, "previsto", "arrecadado")


def _by_year(df) -> dict[int, tuple]:
    return {r.ano: tuple(r)[2:] for r in df.collect()}


def test_results_of_each_year(totals):
    years, spent, earned = totals
    assert _by_year(kpis.surplus_deficit(*totals)) == {2022: (10, 0, 0, -10, 0, 0), 2023: (0, 40, 50, 40, -10, 10), 2024: (7, 6, 5, -1, 1, -1)}
    assert _by_year(kpis.validation_totals(*totals)) == {2022: (30, 20, 10, 0, 0), 2023: (0, 0, 0, 50, 40), 2024: (9, 8, 7, 5, 6)}
    assert _by_year(kpis.forecast_vs_collected(years, earned)) == {2022: (0, 0, 0), 2023: (50, 40, 10), 2024: (5, 6, -1)}


def test_coverage_names_what_is_missing(totals):
    got = {y: {c.name: c["values"] for c in checks} for y, (checks,) in _by_year(kpis.coverage_report(*totals)).items()}
    nothing = {"empenhado": None, "liquidado": None, "pago": None}, {"previsto": None, "arrecadado": None}
    assert got[2022] == {"fato_despesa_totais": {"empenhado": 30, "liquidado": 20, "pago": 10}, "fato_receita_totais": nothing[1]}
    assert got[2023] == {"fato_despesa_totais": nothing[0], "fato_receita_totais": {"previsto": 50, "arrecadado": 40}}


def test_headlines_are_scaled(totals):
    years, spent, earned = totals
    summary = earned.selectExpr("ibge_code", "exercicio ano", "previsto previsao_total", "arrecadado arrecadacao_total")
    got = _by_year(kpis.headline_metrics(years, spent, summary, "mil"))
    assert got[2024][:5] == (0.009, 0.008, 0.007, 0.005, 0.006) and got[2024][5] == pytest.approx(0.001) and got[2024][6] == "R$ mil"
    assert got[2022] == (0.03, 0.02, 0.01, 0, 0, 0, "R$ mil")


@pytest.fixture(scope="module")
def fact(spark):
    rows = [(2023, "Fundo", None, None, 1), (2024, "FUNDO de Saúde", "A", "u", 2), (2024, "FUNDO de Saúde", "A", None, 3), (2024, None, None, None, 4), (2024, "Câmara", "A", "u", 5)]
    df = spark.createDataFrame([("1", *r) for r in rows], "ibge_code string, exercicio int, entidade string, orgao string, unidade string, valor_pago int")
    return df.withColumns({"valor_empenhado": F.lit(0), "valor_liquidado": F.lit(0)})


def test_agencies_and_names_of_the_fact(fact):
    by_unit = kpis.execution_by_agency_unit(fact).collect()
    assert {(r.ano, r.orgao, r.unidade): r.pago for r in by_unit} == {(2024, "A", "u"): 7, (2024, "A", None): 3, (2024, None, None): 4}
    found = lambda pattern: {r.entidade for r in kpis.search_entities(fact, pattern).collect()}
    assert found("fundo") == {"Fundo", "FUNDO de Saúde"} and found("SAÚDE$") == {"FUNDO de Saúde"} and found("camara") == set()


def test_series_in_long_form(totals):
    got = {(r.ano, r.metrica): r.valor for r in kpis.annual_series(totals[1], [2022], "mil").collect()}
    assert got == {(2022, "empenhado"): 0.03, (2022, "liquidado"): 0.02, (2022, "pago"): 0.01}


def test_municipalities_rank_within_their_state(spark):
    paid = _money(spark.createDataFrame([("1", 2024, 5), ("2", 2024, 9), ("3", 2024, 5), ("4", 2024, 1), ("1", 2023, 0)], "ibge_code string, ano int, pago int"), "pago")
    places = spark.createDataFrame([("1", "SP", "a"), ("2", "SP", "b"), ("3", "SP", "a"), ("4", "RJ", "d")], "ibge_code string, state string, name string")
    got = {(r.state, r.ano, r.rank): r.ibge_code for r in kpis.rank_municipalities(paid, places).collect()}
    assert got == {("SP", 2024, 1): "2", ("SP", 2024, 2): "1", ("SP", 2024, 3): "3", ("RJ", 2024, 1): "4", ("SP", 2023, 1): "1"}


def test_top_revenue_types_break_ties_by_forecast(spark):
    rows = [("1", 2024, "11", "a", 1, 5), ("1", 2024, "12", "b", 2, 5), ("1", 2024, "13", "c", 9, None), ("1", 2024, "14", "d", 0, 8)]
    by_type = spark.createDataFrame(rows, "ibge_code string, ano int, codigo string, especificacao string, previsao int, arrecadacao int")
    assert [r.codigo for r in top_revenue_types(by_type, 3).orderBy("rank").collect()] == ["14", "12", "11"]
