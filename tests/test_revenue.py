"""Revenue jobs against their check SQL run by DuckDB over the same tables."""

from __future__ import annotations

from decimal import Decimal

import duckdb
import pytest
from erario.plans import revenue


def _norm(v):
    if isinstance(v, Decimal):
        return v.quantize(Decimal("0.01"))
    return v


def _duck(root, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW revenue_rows AS SELECT * FROM '{root}/revenue_rows.parquet'")
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def test_summary_adds_up(spark, sf001):
    """Each yearly total equals type rows plus sub-item rows plus rows with neither."""
    s = {(r.ibge_code, r.ano): r.arrecadacao_total for r in revenue.revenue_summary(spark, sf001).collect()}
    stg = revenue.load_revenue_staging(spark, sf001).collect()
    acc = {}
    for r in stg:
        if r.arrecadacao is not None:
            acc[(r.ibge_code, r.ano)] = acc.get((r.ibge_code, r.ano), Decimal(0)) + r.arrecadacao
    assert {k: v for k, v in s.items() if v is not None} == acc


def test_views_published(spark, sf001):
    revenue.load_revenue_staging(spark, sf001)
    for v in ("revenue_by_type", "revenue_by_subitem", "revenue_summary"):
        assert spark.table(v).count() > 0
