"""The Spark expense parser and fact against a line-by-line version of the same rules."""

from __future__ import annotations

import pytest

from erario.plans import expense
from tests import bruteforce

AMOUNTS = bruteforce.AMOUNTS


def _spark_rows(df):
    return {(r["file_path"], r["line_no"]): r.asDict() for r in df.collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rows_match_line_by_line_parse(spark, which, request):
    root = request.getfixturevalue(which)
    want, status = bruteforce.expense_rows(root)
    got = _spark_rows(expense.read_expense_rows(spark, root))
    assert len(got) == len(want)
    for w in want:
        g = got[(w["file_path"], w["line_no"])]
        assert g == w, (w, g)


def test_quarantine_matches(spark, sf001):
    _, status = bruteforce.expense_rows(sf001)
    want = {p: r for p, r in status.items() if r is not None}
    got = {r["file_path"]: r["reason"] for r in expense.quarantine_files(spark, sf001).collect()}
    assert got == want


def test_fact_matches_line_by_line_sum(spark, sf001):
    want = bruteforce.expense_fact(sf001)
    got = {
        (r["ibge_code"], r["exercicio"], r["entidade"], r["orgao"], r["unidade"], r["funcao"]): [
            r["valor_empenhado"],
            r["valor_liquidado"],
            r["valor_pago"],
        ]
        for r in expense.backfill_expense_fact(spark, sf001).collect()
    }
    assert got == want
