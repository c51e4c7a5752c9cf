"""Ageing of unpaid commitments, year-end projections and snapshot differences on small inputs made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erario.operators.carry_over import age_unpaid, year_balances
from erario.operators.projection import project_year_end
from erario.plans import expense
from erario.sources.expense_exports import ExpenseExports


def _settle(years: list[tuple[int, int, int]]) -> dict[tuple, int]:
    """Pay debts one by one, oldest first: (year, left unpaid, carry-over payment) to (origin, payment year) -> amount."""
    debts, out = [], defaultdict(int)
    for year, unpaid, payment in sorted(years):
        for debt in debts:
            part = min(debt[1], payment)
            debt[1] -= part
            payment -= part
            out[debt[0], year] += part
        out[None, year] += payment
        debts.append([year, unpaid])
    for origin, rest in debts:
        out[origin, None] += rest
    return {k: v for k, v in out.items() if v}


def test_payments_settle_the_oldest_debts_first(spark):
    rng = random.Random(5)
    towns = {str(m): [(y, rng.choice([0, 0, 5, 7, 20]), rng.choice([0, 0, 4, 7, 12, 40])) for y in range(2016, 2026) if rng.random() < 0.8] for m in range(60)}
    rows = [(m, y, Decimal(u), Decimal(p)) for m, years in towns.items() for y, u, p in years]
    balances = spark.createDataFrame(rows, "ibge_code string, ano int, aberto decimal(28,2), pagamento decimal(28,2)")
    got = defaultdict(dict)
    for r in age_unpaid(balances).collect():
        assert (r.ano_origem, r.ano_pagamento) not in got[r.ibge_code]
        got[r.ibge_code][r.ano_origem, r.ano_pagamento] = int(r.valor)
    assert {m: _settle(years) for m, years in towns.items() if _settle(years)} == dict(got)


def test_balances_are_never_negative(spark):
    rows = [
        ("1", 2020, "empenhadas", None, None, None, None, 100),
        ("1", 2020, "pagas", 70, 10, 9, 2, None),
        ("1", 2020, "liquidadas", 999, 0, 999, 0, 999),
        ("1", 2021, "empenhadas", None, None, None, None, 50),  # no payments on record
        ("1", 2022, "pagas", 5, None, 1, 3, None),  # nothing committed; more reversed than paid
        ("1", 2023, "empenhadas", None, None, None, None, 5),
        ("1", 2023, "pagas", 9, None, None, None, None),
    ]
    amounts = ", ".join(f"{c} int" for c in ("bruto", "estornado", "restos", "estornado_restos", "liquido"))
    got = year_balances(spark.createDataFrame(rows, f"ibge_code string, ano int, tipo string, {amounts}"))
    assert {r.ano: (int(r.aberto), int(r.pagamento)) for r in got.collect()} == {2020: (40, 7), 2021: (0, 0), 2022: (0, 0), 2023: (0, 0)}


def test_aged_amounts_add_up(spark, sf0001):
    rows = expense.age_unpaid_commitments(spark, sf0001).collect()
    latest = expense.Landing(spark, sf0001)
    balances = year_balances(latest.exports.rows(latest.latest_files)).collect()
    for column, of in (("ano_origem", "aberto"), ("ano_pagamento", "pagamento")):
        sums = defaultdict(Decimal)
        for r in rows:
            if r[column] is not None:
                sums[r.ibge_code, r[column]] += r.valor
        assert dict(sums) == {(b.ibge_code, b.ano): b[of] for b in balances if b[of]}


def _fetch(year: int, day: str, total, town: str = "1") -> tuple:
    return (f"landing/despesas/{town}/pagas/despesas_pagas_ano{year}_{day}.csv", town, "pagas", None if total is None else Decimal(total))


PROJECTED = [
    _fetch(2024, "20241230", 999),  # before last year ended
    _fetch(2024, "20250105", 700),
    _fetch(2024, "20250301", 730),  # a late correction
    _fetch(2025, "20250130", 60),
    _fetch(2025, "20250410", 200),
    _fetch(2025, "20251231", 740),
    _fetch(2025, "20260110", 750),
    _fetch(2025, "20260210", 760),
    _fetch(2025, "20250130", 60, "2"),  # nothing known of the year before
    _fetch(2025, "20250131", None, "2"),
    _fetch(2025, "20259999", 1, "2"),
]


def test_projections_know_only_their_day(spark):
    def project(rows):
        df = spark.createDataFrame(rows, "file_path string, ibge_code string, stage string, total decimal(28,2)")
        return {(r.ibge_code, r.file_path[-12:-4]): r for r in project_year_end(df).collect()}

    got = project(PROJECTED)
    assert set(got) == {("1", "20241230"), ("1", "20250130"), ("1", "20250410"), ("1", "20251231"), ("2", "20250130"), ("2", "20250131")}
    assert got["1", "20250130"].projecao == pytest.approx((60 * 365 / 30 + 700) / 2)
    assert got["1", "20250410"].projecao == pytest.approx((200 * 365 / 100 * 100 + 730 * 30) / 130)
    assert got["1", "20250410"].total_final == 760 and got["1", "20241230"].total_final == 730
    assert got["2", "20250130"].projecao == pytest.approx(730) and got["2", "20250130"].total_final is None
    assert got["2", "20250131"].projecao is None
    for (town, day), r in got.items():
        early = project([f for f in PROJECTED if f[0][-12:-4] <= day])
        assert early[town, day].projecao == r.projecao


def _export(spark, path: str, lines: list[str]):
    df = spark.createDataFrame([(path, i, s) for i, s in enumerate(lines, 1)], "file_path string, line_no int, line string")
    return ExpenseExports(df.withColumns({"ibge_code": F.lit("1"), "tipo": F.lit("empenhadas")}), tagged=True)
