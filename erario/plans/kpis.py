"""Yearly KPI jobs over both facts, for the export bundle and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.operators import kpis, peers
from erario.plans.context import Landing
from erario.session import run_dir
from erario.sinks.kpi_bundle import write_coverage


def available_years(spark: SparkSession, root: str) -> DataFrame:
    """Fiscal years each municipality has in either fact."""
    return Landing(spark, root).available_years


def execution_global(spark: SparkSession, root: str) -> DataFrame:
    """Committed, settled and paid per municipality and available year."""
    L = Landing(spark, root)
    L.materialize_facts()
    return kpis.execution_global(L.available_years, L.expense_totals)


def execution_by_entity(spark: SparkSession, root: str) -> DataFrame:
    """Budget execution per municipality, year and entity."""
    return kpis.execution_by_entity(Landing(spark, root).expense_fact)


def execution_by_agency_unit(spark: SparkSession, root: str) -> DataFrame:
    """Budget execution per municipality, year, agency and unit."""
    return kpis.execution_by_agency_unit(Landing(spark, root).expense_fact)


def execution_by_function(spark: SparkSession, root: str) -> DataFrame:
    """Budget execution per municipality, year and function, with paid shares."""
    return kpis.execution_by_function(Landing(spark, root).expense_fact)


def forecast_vs_collected(spark: SparkSession, root: str) -> DataFrame:
    """Forecast, collected and gap per municipality and available year."""
    L = Landing(spark, root)
    L.materialize_facts()
    return kpis.forecast_vs_collected(L.available_years, L.revenue_totals)


def surplus_deficit(spark: SparkSession, root: str) -> DataFrame:
    """Collected revenue minus paid expense per municipality and available year."""
    L = Landing(spark, root)
    L.materialize_facts()
    return kpis.surplus_deficit(L.available_years, L.expense_totals, L.revenue_totals)


def validation_totals(spark: SparkSession, root: str) -> DataFrame:
    """The five fact totals side by side per municipality and available year."""
    L = Landing(spark, root)
    L.materialize_facts()
    return kpis.validation_totals(L.available_years, L.expense_totals, L.revenue_totals)


def coverage_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Both facts' totals as named checks per municipality and available year, each written as a JSON document."""
    L = Landing(spark, root)
    L.materialize_facts()
    report = kpis.coverage_report(L.available_years, L.expense_totals, L.revenue_totals)
    write_coverage(kpis.coverage_json(report), out or run_dir(spark, "coverage"))
    return report


def headline_metrics(spark: SparkSession, root: str, escala: str = "milhões") -> DataFrame:
    """Dashboard headline figures per municipality and available year."""
    L = Landing(spark, root)
    L.materialize_facts()
    return kpis.headline_metrics(L.available_years, L.expense_totals, L.revenue_summary, escala)


def search_entities(spark: SparkSession, root: str, pattern: str = "fundo") -> DataFrame:
    """Entities whose name matches a regular expression (case ignored, accents kept)."""
    return kpis.search_entities(Landing(spark, root).expense_fact, pattern)


def top_entities(
    spark: SparkSession,
    root: str,
    metrica: str = "pago",
    top_n: int = 15,
    escala: str = "milhões",
    pattern: str | None = None,
) -> DataFrame:
    """Top spending entities per municipality and year, optionally filtered by a name search."""
    L = Landing(spark, root)
    search = None if pattern is None else kpis.search_entities(L.expense_fact, pattern)
    return kpis.top_entities(kpis.execution_by_entity(L.expense_fact), metrica, top_n, escala, search)


def annual_series(spark: SparkSession, root: str, anos: list[int] | None = None, escala: str = "milhões") -> DataFrame:
    """Scaled stage totals in long form for the dashboard line chart."""
    return kpis.annual_series(Landing(spark, root).expense_totals, anos, escala)


def format_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Yearly expense totals as pt-BR money text."""
    return kpis.format_amounts(Landing(spark, root).expense_totals)


def rank_municipalities(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities of each state ranked by paid expense per year."""
    L = Landing(spark, root)
    return kpis.rank_municipalities(kpis.execution_global(L.available_years, L.expense_totals), L.table("municipalities"))


def execution_rates(spark: SparkSession, root: str) -> DataFrame:
    """Settlement (settled / committed) and payment (paid / settled) rates per municipality and year."""
    L = Landing(spark, root)
    return kpis.execution_rates(L.available_years, L.expense_totals)


def function_spending_peers(spark: SparkSession, root: str) -> DataFrame:
    """What each municipality pays per inhabitant for each national function, against the median of all."""
    L = Landing(spark, root)
    return peers.function_spending_peers(L.expense_fact, L.table("municipalities"), L.table("budget_functions"))


def similar_municipalities(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each municipality and year, the k others that divide their spending most alike over government functions."""
    L = Landing(spark, root)
    paid = peers.paid_by_function(L.expense_fact, L.table("budget_functions"))
    return peers.similar_municipalities(peers.spending_profiles(paid), k)
