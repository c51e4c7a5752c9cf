"""Jobs that write: what they store, what a second run changes, and reconciliation against known answers."""

from __future__ import annotations

from datetime import datetime

import pytest

from erario.plans import expense, revenue

# Invented files of one municipality: the header, then entity rows and a total row.
COMMITTED = ["Exercício;Entidade;Empenhado;Estornado;Reversão;Líquido", "2024;A;100,00;0,00;0,00;90,00", "2024;B;x;0,00;0,00;5,00", "2024 total;;100,00;0;0;95,00"]
PAID = [
    "Exercício;Entidade;Pago - Orçamento;Estornado - Orçamento;Pago - Restos a pagar;Estornado - Restos a pagar;Líquido",
    "2024;A;40,00;0,00;2,50;0,00;42,50",
]


def _file(stage, fetched, lines):
    path = f"landing/despesas/1111111/{stage}/despesas_{stage}_ano2024_{fetched}.csv"
    return [(path, i, line) for i, line in enumerate(lines, 1)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("landing"))
    lines = _file("empenhadas", 20250101, COMMITTED[:2]) + _file("empenhadas", 20250201, COMMITTED) + _file("pagas", 20250201, PAID)
    lines += _file("liquidadas", 20250201, ["<html>"]) + _file("pagas", 20250301, PAID[:1])
    spark.createDataFrame(lines, "file_path string, line_no int, line string").write.parquet(f"{d}/export_lines.parquet")
    url = "https://portal.um.example/transparencia/despesas/{}/exportar?ano=2024"
    fetch = lambda path, stage, day, text: (path, url.format(stage), datetime(2025, 4, day), "text/csv", bytearray(text.encode()))
    payloads = [
        fetch("old", "empenhadas", 1, "nothing"),
        fetch("new", "empenhadas", 2, "\r\n".join(COMMITTED).replace("100,00", "101,25")),
        fetch("bad", "pagas", 1, "<html></html>"),
        fetch("only", "liquidadas", 1, PAID[0].replace("Pago", "Liquidado") + "\n2024;A;7,00;0;0,50;0;7,50"),
    ]
    schema = "path string, url string, fetched_at timestamp, content_type string, content binary"
    spark.createDataFrame(payloads, schema).write.parquet(f"{d}/portal_payloads.parquet")
    munis = [(1, "1111111", "https://portal.um.example/")]
    spark.createDataFrame(munis, "muni_id long, ibge_code string, portal_url string").write.parquet(f"{d}/municipalities.parquet")
    stored = [(f"landing/receitas/1111111/receita_prev_arrec_{y}.csv", 2, str(y), "1", "IPTU", None, "10", "9", "0", "1") for y in (2023, 2024)]
    names = ["ano", "codigo", "especificacao", "subitem", "previsao", "arrecadacao", "para_mais", "para_menos"]
    spark.createDataFrame(stored, "file_path string, line_no int, " + ", ".join(f"{n} string" for n in names)).write.parquet(f"{d}/revenue_rows.parquet")
    pages = [("landing/relatorios/1111111/sem_ano.pdf", 1, "")]
    spark.createDataFrame(pages, "path string, page int, text string").write.parquet(f"{d}/revenue_pages.parquet")
    return d


def test_staging_is_stored_with_rejected_files(spark, root, tmp_path):
    out = str(tmp_path / "staging")
    load = lambda: sorted((r.file_path[-12:], r.line_no) for r in expense.load_expense_staging(spark, root, out).collect())
    first = load()
    assert first == [("20250101.csv", 2), ("20250201.csv", 2), ("20250201.csv", 3)]
    assert load() == first
    rejected = {r.reason: r.n_lines for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert rejected == {"html": 1, "no_data": 1}
    assert sum(r.inserted for r in spark.read.parquet(f"{out}/inserted").collect()) == 3


def test_a_late_first_data_line_still_makes_a_file_valid(spark, tmp_path):
    lines = _file("empenhadas", 20250101, [COMMITTED[0], *["2024 total;;1;1;1;1"] * 40, COMMITTED[1]])
    spark.createDataFrame(lines, "file_path string, line_no int, line string").write.parquet(f"{tmp_path}/export_lines.parquet")
    assert [r.line_no for r in expense.read_expense_rows(spark, str(tmp_path)).collect()] == [42]


def test_backfill_replaces_only_chosen_years(spark, root, tmp_path):
    out = str(tmp_path / "fact")
    years = lambda df: sorted(r.exercicio for r in df.collect())
    assert years(revenue.backfill_revenue_fact(spark, root, out=out)) == [2023, 2024]
    assert years(revenue.backfill_revenue_fact(spark, root, [2024, 2020], out)) == [2024]
    assert years(spark.read.parquet(out)) == [2023, 2024]
    paid = {r.entidade: float(r.valor_pago) for r in expense.backfill_expense_fact(spark, root, out=str(tmp_path / "e")).collect()}
    assert paid == {"A": 42.5, "B": 0.0}


def test_revenue_staging_replaces_the_years_loaded(spark, root, tmp_path):
    out = str(tmp_path / "rev")
    assert revenue.load_revenue_staging(spark, root, out=out).count() == 2
    assert [r.ano for r in revenue.load_revenue_staging(spark, root, [2024], out).collect()] == [2024]
    assert spark.read.parquet(out).count() == 2
