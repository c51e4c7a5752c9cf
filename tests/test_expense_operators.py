"""Header and row operators of the expense exports against line-by-line versions."""

from __future__ import annotations

from decimal import Decimal

from erario.plans import expense
from tests import bruteforce


def test_normalize_headers(spark, sf001):
    got = {r.file_path: r.columns for r in expense.normalize_headers(spark, sf001).collect()}
    assert got == bruteforce.normalized_headers(sf001)


def test_derive_year(spark, odd):
    got = {(r.file_path, r.line_no): (r.ano_celula, r.ano_nome, r.ano, r.origem) for r in expense.derive_year(spark, odd).collect()}
    assert got == bruteforce.derived_years(odd)


def _bindings(root):
    out = {}
    for path, lines in bruteforce._files(root).items():
        if not bruteforce._expense_file(path) or lines[0]["line_no"] != 1:
            continue
        h = lines[0]["line"]
        if h.lstrip(bruteforce.EDGE).startswith("<"):
            continue
        sep = ";" if h.count(";") >= h.count(",") else ","
        cells = bruteforce.cells_of(h, sep)
        names = [bruteforce.key(c) if c is not None else None for c in cells]

        def first(pred):
            return next((i for i, n in enumerate(names) if n is not None and pred(n)), None)

        tipo = path.split("/")[3]
        pos = {
            "ano": next(
                (p for p in (first(lambda n: n == "exercicio"), first(lambda n: n == "ano"), first(lambda n: n.startswith("exercicio")), first(lambda n: n.startswith("ano"))) if p is not None),
                None,
            ),
            "entidade": next((p for p in (first(lambda n: n == "entidade"), first(lambda n: n.startswith("entidade"))) if p is not None), None),
        }
        for d in ("orgao", "unidade", "funcao"):
            pos[d] = next((first(lambda n, c=c: n == c) for c in (d, f"nome_{d}", f"{d}_nome", f"descricao_{d}") if first(lambda n, c=c: n == c) is not None), None)
        for f, col in bruteforce.STAGE_COLS[tipo].items():
            pos[f] = first(lambda n, col=col: n == col)
        for campo, p in pos.items():
            if p is not None:
                out[(path, campo)] = (cells[p], p + 1)
    return out


def test_select_canonical(spark, sf001):
    got = {(r.file_path, r.campo): (r.coluna, r.posicao) for r in expense.select_canonical(spark, sf001).collect()}
    assert got == _bindings(sf001)


def test_parse_amount_cells(spark, sf001):
    rows, _ = bruteforce.expense_rows(sf001)
    want = {}
    for r in rows:
        for f in bruteforce.AMOUNTS:
            if r[f] is not None or f in bruteforce.STAGE_COLS[r["tipo"]]:
                want[(r["file_path"], r["line_no"], f)] = r[f]
    cells = expense.parse_amounts(spark, sf001).collect()
    got = {(c.file_path, c.line_no, c.campo): c.valor for c in cells}
    assert got == want
    assert all(c.valor == Decimal("0.00") for c in cells if c.texto is None)


def test_total_flags(spark, sf001):
    flags = expense.drop_total_rows(spark, sf001).collect()
    assert flags
    by_year = [f for f in flags if f.by_year_cell]
    assert all(f.by_word for f in by_year)
    rows = {(r.file_path, r.line_no) for r in expense.read_expense_rows(spark, sf001).collect()}
    assert not any((f.file_path, f.line_no) in rows for f in by_year)
    assert any(f.by_word and not f.by_year_cell and (f.file_path, f.line_no) in rows for f in flags)
