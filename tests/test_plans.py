"""Plan checks: pruning and filters reach the Parquet scan, and the parse stays in the JVM."""

from __future__ import annotations

from erario.plans import expense, export, kpis, revenue
from erario.plans.context import Landing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_expense_scan_reads_only_its_columns(spark, sf001):
    plan = _plan(expense.read_expense_rows(spark, sf001))
    assert "ReadSchema: struct<file_path:string,line_no:int,line:string>" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stored_years_are_pruned(spark, sf0001):
    plan = _plan(revenue.load_revenue_staging(spark, sf0001, years=[2020]))
    assert "ano_arquivo" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "PythonUDF" not in plan


def test_fact_uses_partial_aggregation(spark, sf0001):
    plan = _plan(Landing(spark, sf0001).expense_fact)
    assert "partial_sum" in plan


def test_each_expense_line_is_split_once(spark, sf0001):
    """Filters on cells must not carry copies of the split below it: one for each separator is all there is."""
    for rows in (expense.read_expense_rows(spark, sf0001), expense.derive_year(spark, sf0001)):
        assert _plan(rows).count("regexp_extract_all") == 2


def test_results_read_a_stored_kpi(spark, tmp_path):
    """What is returned beside written files, or joined from several totals, must not parse the exports once more."""
    lines = ["ano;entidade;empenhado;estornado;reversao;liquido", "2020;Camara;10,00;0,00;0,00;10,00"]
    path = "landing/despesas/1/empenhadas/despesas_empenhadas_ano2020_20210101.csv"
    spark.createDataFrame([(path, i + 1, x) for i, x in enumerate(lines)], "file_path string, line_no int, line string").write.parquet(
        f"{tmp_path}/export_lines.parquet"
    )
    columns = ("ano", "codigo", "especificacao", "subitem", "previsao", "arrecadacao", "para_mais", "para_menos")
    spark.createDataFrame([], "file_path string, line_no int, " + ", ".join(f"{c} string" for c in columns)).write.parquet(
        f"{tmp_path}/revenue_rows.parquet"
    )
    for job in (export.write_ptbr_csv, export.kpi_manifest, kpis.validation_totals, kpis.surplus_deficit):
        df = job(spark, str(tmp_path))
        assert df.count() and "export_lines" not in _plan(df)
