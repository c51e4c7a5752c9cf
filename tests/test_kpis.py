"""KPIs against sums recomputed from the expense fact in plain Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from erario.plans import expense, export, kpis

Z = Decimal("0.00")


def test_execution_global_and_entity(spark, sf001):
    fact = expense.backfill_expense_fact(spark, sf001).collect()
    by_year = defaultdict(lambda: [Z, Z, Z])
    by_ent = defaultdict(lambda: [Z, Z, Z])
    for r in fact:
        for acc in (by_year[(r.ibge_code, r.exercicio)], by_ent[(r.ibge_code, r.exercicio, r.entidade)]):
            acc[0] += r.valor_empenhado
            acc[1] += r.valor_liquidado
            acc[2] += r.valor_pago
    g = {(r.ibge_code, r.ano): [r.empenhado, r.liquidado, r.pago] for r in kpis.execution_global(spark, sf001).collect()}
    for k, v in by_year.items():
        assert g[k] == v
    assert all(v == [Z, Z, Z] for k, v in g.items() if k not in by_year)
    e = {(r.ibge_code, r.ano, r.entidade): [r.empenhado, r.liquidado, r.pago] for r in kpis.execution_by_entity(spark, sf001).collect()}
    assert e == dict(by_ent)


def test_function_shares_sum_to_one(spark, sf001):
    tot = defaultdict(float)
    paid = defaultdict(Decimal)
    for r in kpis.execution_by_function(spark, sf001).collect():
        tot[(r.ibge_code, r.ano)] += r.pago_share
        paid[(r.ibge_code, r.ano)] += r.pago
    for k, s in tot.items():
        assert abs(s - (1.0 if paid[k] > 0 else 0.0)) < 1e-9


def test_top_entities_and_text(spark, sf001):
    top = kpis.top_entities(spark, sf001, top_n=3).collect()
    groups = defaultdict(list)
    for r in top:
        groups[(r.ibge_code, r.ano)].append(r)
    for rows in groups.values():
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert [r.valor for r in rows] == sorted((r.valor for r in rows), reverse=True)
        for r in rows:
            assert r.texto_barra == f"{r.valor_escala:,.2f}".translate(str.maketrans(",.", ".,"))


def test_ptbr_lines_read_back(spark, sf001):
    from erario.functions.amounts import parse_brl
    from erario.sinks.kpi_bundle import ptbr_lines
    from pyspark.sql import functions as F

    by = kpis.execution_by_entity(spark, sf001)
    lines = ptbr_lines(by).filter("line_no > 1")
    cells = lines.select("ibge_code", "ano", F.split("line", ";").alias("c"))
    back = cells.select(parse_brl(F.element_at("c", -1)).alias("pago")).collect()
    assert sorted(r.pago for r in back) == sorted(r.pago for r in by.collect())


def test_bundle_round_trip(spark, sf0001, tmp_path):
    out = str(tmp_path / "bundle")
    rows = export.export_kpi_bundle(spark, sf0001, out)
    assert rows.filter("kpi = 'execution_global'").count() > 0
    series = sorted(tuple(r) for r in export.read_kpi_series(spark, out).collect())
    assert series == sorted(tuple(r) for r in kpis.execution_global(spark, sf0001).collect())


def test_execution_rates(spark, sf001):
    g = {(r.ibge_code, r.ano): r for r in kpis.execution_global(spark, sf001).collect()}
    for r in kpis.execution_rates(spark, sf001).collect():
        e = g[(r.ibge_code, r.ano)]
        assert r.taxa_liquidacao == (float(e.liquidado) / float(e.empenhado) if e.empenhado != 0 else None)
        assert r.taxa_pagamento == (float(e.pago) / float(e.liquidado) if e.liquidado != 0 else None)
